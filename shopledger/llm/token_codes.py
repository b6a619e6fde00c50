"""Token ids in directly addressable codes.

An id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every
token; a bitmap tells which tokens continue, and level 1 holds the next chunk
of those only, and so on.  Small ids take one byte, and a directory of running
bit counts leads from a token to its chunk on the next level, so any token can
be read without decoding what stands before it.

A file set is a Parquet folder with one row per shard (about a million tokens
of consecutive documents).  Shards are in ascending order of document id; the
writer's commit protocol makes the folder complete or absent.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import PieceMemory, encode_texts
from shopledger.llm.joins import text_key

#: Bits between two entries of a rank directory.
RANK_STEP = 512
#: A shard is closed once it holds so many tokens.
SHARD_TOKENS = 1 << 20

LEVEL = "struct<chunks:binary,more:binary,ranks:binary>"


class Level:
    """Chunks of one level, the bitmap of tokens that continue, and its rank directory."""

    def __init__(self, chunks: bytes, more: bytes, ranks: bytes):
        self.chunks = np.frombuffer(chunks, np.uint8)
        self.more = np.frombuffer(more, np.uint8)
        self.ranks = np.frombuffer(ranks, "<u4")

    def rank(self, position: int) -> int:
        """Tokens before ``position`` that continue on the next level."""
        block = position // RANK_STEP
        bits = np.unpackbits(self.more[block * RANK_STEP // 8:-(-position // 8)], bitorder="little")
        return int(self.ranks[block]) + int(bits[:position - block * RANK_STEP].sum())

    def bits(self, start: int, stop: int) -> np.ndarray:
        first = start // 8
        found = np.unpackbits(self.more[first:-(-stop // 8)], bitorder="little")
        return found[start - first * 8:stop - first * 8].astype(bool)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of non-negative ids below 2**32; one empty level for no ids."""
    rest, levels = np.asarray(ids, np.uint32), []
    while True:
        chunks, rest = (rest & 255).astype(np.uint8), rest >> 8
        more = rest > 0
        before = np.concatenate([[0], np.cumsum(more)])[::RANK_STEP].astype("<u4")
        levels.append({"chunks": chunks.tobytes(), "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": before.tobytes()})
        rest = rest[more]
        if not len(rest):
            return levels


def read_slice(levels: list[Level], start: int, stop: int) -> np.ndarray:
    """Ids at positions start to stop - 1; reads only their own chunks and two directory entries a level."""
    ids = np.zeros(max(0, stop - start), np.uint32)
    where = np.arange(len(ids))
    for number, level in enumerate(levels):
        if not len(where):
            break
        ids[where] |= level.chunks[start:stop].astype(np.uint32) << np.uint32(8 * number)
        more = level.bits(start, stop)
        start, stop = level.rank(start), level.rank(stop)
        where = where[more]
    return ids


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one above 255."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


_memories: dict[tuple, PieceMemory] = {}


def _memory_for(tokenizer_json: str) -> PieceMemory:
    key = (len(tokenizer_json), hash(tokenizer_json))
    if key not in _memories:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        model, letters = Tokenizer.from_str(tokenizer_json).model, byte_letters()
        _memories.clear()
        _memories[key] = PieceMemory(
            lambda piece: [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(letters))])
    return _memories[key]


def write_codes(documents: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id",
                text: str = "text", partitions: int | None = None) -> None:
    """Tokenise every text, append ``end_id``, and write the codes in ascending order of ``key``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.
    Each distinct piece of a worker's texts goes through that tokenizer once.
    NULL texts count as empty (only ``end_id``), NULL keys come first, rows
    that share a key follow each other in an order set by their texts.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    kind = documents.schema[key].dataType.simpleString()
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int64())),
                        ("levels", pa.list_(pa.struct([(n, pa.binary()) for n in ("chunks", "more", "ranks")])))])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, part, shard = _memory_for(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4")
        keys: list = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            row = {"part": part, "shard": shard, "n_tokens": sum(map(len, ids)), "keys": keys,
                   "counts": [len(x) for x in ids], "levels": encode_levels(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                rows = batch.slice(low, 200)
                flat, counts = encode_texts(rows.column(1).to_pylist(), memory)
                for k, own in zip(rows.column(0).to_pylist(), np.split(flat, np.cumsum(counts)[:-1])):
                    keys.append(k)
                    ids.append(np.concatenate([own, end]))
                    size += len(own) + 1
                    if size >= SHARD_TOKENS:
                        yield close()
                        keys, ids, size, shard = [], [], 0, shard + 1
        if ids:
            yield close()

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    order = [F.col("key").asc_nulls_first(), text_key().asc()]
    rows.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .mapInArrow(encode, f"part int, shard int, n_tokens bigint, keys array<bigint>, counts array<bigint>, "
                            f"levels array<{LEVEL}>") \
        .write.option("compression", "uncompressed").parquet(path)
    assert kind in ("bigint", "int", "smallint", "tinyint"), f"{key} must be an integer"


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a file set with ``start``, the number of tokens in all earlier shards."""
    shards = spark.read.parquet(path)
    # One number per writing task reaches the driver.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    before, offsets = 0, []
    for row in sorted(totals):
        offsets.append((row.part, before))
        before += row.n
    parts = spark.createDataFrame(offsets, "part int, part_start bigint")
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", "n_tokens") \
        .withColumn("in_part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))) \
        .join(F.broadcast(parts), "part") \
        .select("part", "shard", (F.col("part_start") + F.col("in_part")).alias("start"))
    return shards.join(starts, ["part", "shard"])


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every document, decoded from the files.

    ``start`` is the number of tokens of all documents before it, and
    ``ids_crc32`` the checksum of its ids as little-endian 32-bit integers.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, counts, levels = (batch.column(i)[row].as_py() for i in range(4))
                codes, at, sums = [Level(**x) for x in levels], 0, []
                for count in counts:
                    sums.append(zlib.crc32(read_slice(codes, at, at + count).astype("<u4").tobytes()))
                    at += count
                starts = start + np.concatenate([[0], np.cumsum(counts)])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(starts.astype(np.int64)), pa.array(counts, pa.int64()),
                     pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    rows = read_shards(spark, path).select("start", "keys", "counts", "levels") \
        .mapInArrow(decode, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.withColumnRenamed("key", key)


def read_tokens(spark: SparkSession, path: str, start: int, length: int) -> list[int]:
    """Up to ``length`` ids from position ``start`` of the whole file set; only the shards that hold them are opened."""
    found = []
    held = read_shards(spark, path).where((F.col("start") < start + length)
                                          & (F.col("start") + F.col("n_tokens") > start)).orderBy("start")
    for row in held.select("start", "n_tokens", "levels").toLocalIterator():
        codes = [Level(x.chunks, x.more, x.ranks) for x in row.levels]
        low, high = max(0, start - row.start), min(row.n_tokens, start + length - row.start)
        found += read_slice(codes, low, high).tolist()
    return found
