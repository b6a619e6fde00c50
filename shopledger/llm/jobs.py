"""Runnable jobs: each applies one operator of this package to a table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (byte_bpe, decontamination, lexical_search, line_runs, mixing, passages, similarity_join,
                            token_alignment, token_codes, toxicity, vector_dedup, warc)
from shopledger.session import scratch_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document: its ids as decimal text, and the bytes they decode to."""
    tokens = byte_bpe.read_ranks(spark, byte_bpe.rank_file())
    encoded = byte_bpe.encode_column(_table(spark, data_dir, "documents"), tokens)
    decoded = byte_bpe.decode_column(encoded, tokens)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back gives."""
    path = scratch_folder(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                               "whole")


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in directly addressable codes and list what reading them back gives."""
    path = scratch_folder(spark, "token-codes")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    token_codes.write_codes(_table(spark, data_dir, "documents"), path, tokenizer_json, end_id=2)
    return token_codes.read_documents(spark, path)


def link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors: links, component and whether the vector stays."""
    return vector_dedup.link_vectors(_table(spark, data_dir, "embeddings"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: class, links and whether the document stays."""
    return similarity_join.link_documents(_table(spark, data_dir, "documents")).drop("text_key")


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that stand in an earlier document or earlier in the same one."""
    return passages.repeated_passages(_table(spark, data_dir, "documents")).drop("text_key")


def find_repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of lines of documents that occurred earlier."""
    return line_runs.repeated_runs(_table(spark, data_dir, "documents")).drop("text_key")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  One in five documents, chosen by checksum of the id, is held out from fitting."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(documents, labels.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        "found.passages")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")) \
        .drop("text_key")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "pieces")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align_tokens(_table(spark, data_dir, "documents"), tokenizer_json, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
                          "n_best", "count_sum", digest.alias("groups_sha256"))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    path = scratch_folder(spark, "search-index")
    lexical_search.write_index(_table(spark, data_dir, "documents"), path)
    return lexical_search.search(spark, path, _table(spark, data_dir, "benchmark"))
