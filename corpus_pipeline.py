"""From raw documents to token ids: filter, remove repeats, decontaminate, encode.

Every stage takes (spark, docs, sf_dir), with documents as rows (doc_id, text,
lang, source, n_chars) and ``sf_dir`` as the folder of the other tables.
Stages are separated by Parquet files, so each starts from what the one before
it kept, and a stopped run loses at most one stage.  Further columns of the
documents are passed on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import byte_bpe, decontamination, line_runs, passages, similarity_join, toxicity
from shopledger.llm.joins import join_measured, kept, text_key
from shopledger.session import scratch_folder

#: Workers still hold memory from the stages before encoding, so they remember fewer pieces than for encoding alone.
REMEMBERED_PIECES = 150_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents (doc_id, text_key) of ``dropped``."""
    gone = kept(dropped.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct())
    return join_measured(docs, gone, [docs["doc_id"].eqNullSafe(gone["_doc_id"]),
                                      text_key(docs["text"]) == gone["_text_key"]], "left_anti")


def _once(docs: DataFrame) -> DataFrame:
    """One row of each document (doc_id and text).  Only documents with several rows are shuffled."""
    several = kept(docs.groupBy(F.col("doc_id").alias("_doc_id"), text_key("text").alias("_text_key"))
                   .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"))
    same = [docs["doc_id"].eqNullSafe(several["_doc_id"]), text_key(docs["text"]) == several["_text_key"]]
    copies = join_measured(docs, several, same, "left_semi")
    return join_measured(docs, several, same, "left_anti").union(copies.dropDuplicates(["doc_id", "text"]))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not.  NULL and empty texts stay, repeated rows are judged alike."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, "text")["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out runs of lines that occurred earlier, and leave out documents of which nothing else remains.

    Texts that were NULL or blank before stay as they are.
    """
    runs = line_runs.repeated_runs(docs)
    blank = F.trim(F.translate(F.coalesce("text", F.lit("")), "\n\r\t", "   ")) == ""
    cut = passages.remove_spans(docs.withColumn("_blank", blank), runs)
    return cut.where(~blank | F.col("_blank")) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).drop("_blank")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each document that was delivered repeatedly.

    Texts without words, NULL included, are no copies of each other.
    """
    linked = similarity_join.link_documents(docs)
    return _once(_without(docs, linked.where(~F.col("kept"))))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item or an edited copy of one; an empty benchmark drops none."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, ends): token ids of the remaining documents; none for NULL and empty texts."""
    return byte_bpe.encode_column(docs, byte_bpe.read_ranks(spark, byte_bpe.rank_file()), remembered_pieces=REMEMBERED_PIECES)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
