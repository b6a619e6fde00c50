"""Ranked lexical search with hashed sketches of maxima.

The index keeps for every document its terms with their frequencies, and a
sketch: terms are hashed to coordinates, and each coordinate holds the highest
frequency among its terms.  A term weighs more the more often it occurs, so a
query's score can't exceed what the sketch gives for the coordinates of its
terms.  One matrix product bounds a batch of documents for all queries.  Exact
scores are then worked out in descending order of the bounds, until no bound
reaches the lowest of the best scores found so far.

Scores are whole numbers: a term counts its weight, which falls with the number
of documents that hold it, times a share that rises with its frequency and
falls with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import in_chunks
from shopledger.llm.joins import kept

#: Coordinates of a sketch, one byte each.
COORDINATES = 4096
#: Different terms of the queries that are answered in one pass over the index.
TERMS_AT_ONCE = 1 << 15
#: Documents whose bounds are worked out together, and whose exact scores are.
BOUNDED_AT_ONCE, SCORED_AT_ONCE = 1024, 64

#: Every byte of a text as part of a term: A to Z as a to z, other ASCII characters but letters and digits as blanks.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

_INDEX = pa.schema([("id", pa.int64()), ("n_terms", pa.int64()), ("sketch", pa.binary()),
                    ("terms", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters above ASCII, in lower case as far as they are ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _hashed(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending hashes of the different terms, and the place of each term among them."""
    codes, different = pd.factorize(np.array(terms, object))
    hashes, place = np.unique(pd.util.hash_array(different, categorize=False).view(np.int64), return_inverse=True)
    return hashes, place[codes]


def _index_rows(texts: list[str | None]) -> tuple:
    """Number of terms, sketches, and different terms with their frequencies, of all texts one after the other."""
    split = [terms_of(text) for text in texts]
    lengths = np.array([len(s) for s in split], np.int64)
    sketches = np.zeros((len(texts), COORDINATES), np.uint8)
    if not lengths.sum():
        return lengths, sketches, np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    hashes, place = _hashed(list(chain.from_iterable(split)))
    found, times = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(hashes) + place, return_counts=True)
    row, terms = found // len(hashes), hashes[found % len(hashes)]
    rising = np.argsort(times, kind="stable")  # the last value that is assigned stays
    sketches[row[rising], terms[rising] % COORDINATES] = np.minimum(times[rising], 255)
    return lengths, sketches, terms, times.astype(np.int32), np.bincount(row, minlength=len(texts))


def write_index(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the index of all documents.

    NULL and empty texts have no terms and are never found.  Each repeated row
    is a document of its own.
    """
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_chunks(batch.column(1).to_pylist()):
                lengths, sketches, terms, times, counts = _index_rows(texts)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(lengths), pa.array([s.tobytes() for s in sketches], pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(terms)), pa.ListArray.from_arrays(offsets, pa.array(times))],
                    schema=_INDEX)
                at += len(texts)

    documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(index, "id bigint, n_terms bigint, sketch binary, terms array<bigint>, times array<int>") \
        .write.option("compression", "zstd").parquet(path)


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the ascending ``terms``; one number a term reaches the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            held = batch.column(0).flatten().to_numpy()
            at = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
            total += np.bincount(at[terms[at] == held], minlength=len(terms))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "documents"])

    counts = np.zeros(len(terms), np.int64)
    for row in index.select("terms").mapInArrow(count, "term bigint, documents bigint") \
            .groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        counts[row.term] = row.documents
    return counts


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Queries with their terms, as many at a time as hold about TERMS_AT_ONCE terms."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        terms = terms_of(row.text)
        if block and size + len(terms) > TERMS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((row.query, terms))
        size += len(terms)
    if block:
        yield block


def _frequencies(terms: np.ndarray, times: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Frequency of each wanted term, [document, term]; a document's ascending terms are terms[low:high]."""
    low, end = np.repeat(low[:, None], len(wanted), 1), high[:, None]
    high = np.repeat(end, len(wanted), 1)
    while (low < high).any():  # binary search in all documents at once
        middle = (low + high) // 2
        behind = (low < high) & (terms[np.minimum(middle, len(terms) - 1)] < wanted)
        high = np.where(behind | (low >= high), high, middle)
        low = np.where(behind, middle + 1, low)
    at = np.minimum(low, len(terms) - 1)
    return np.where((low < end) & (terms[at] == wanted), times[at], 0).astype(np.int64)


class _Best:
    """The k highest scores of one query; of equal ones those with the smallest ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores[scores > 0]), np.append(self.ids, ids[scores > 0])
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]


#: Stands for a NULL id, which comes last.
_NO_ID = np.iinfo(np.int64).max


def _search_block(index: DataFrame, block: list[tuple[int, list[bytes]]], n_documents: int, all_terms: int, k: int) -> DataFrame:
    """(query, id, score): the best documents of every task for each query of the block."""
    terms, _ = _hashed(list(chain.from_iterable(own for _, own in block)))
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in _document_counts(index, terms)]
    columns, column = np.unique(terms % COORDINATES, return_inverse=True)
    limits = np.zeros((len(columns), len(block)), np.float32)
    wanted = []
    for number, (_, own) in enumerate(block):
        hashes, place = _hashed(own)
        at = np.searchsorted(terms, hashes)
        weight = np.bincount(place, minlength=len(hashes)) * np.array(weights, np.int64)[at]
        np.add.at(limits, (column[at], number), weight)
        wanted.append((hashes, weight))
    shared = index.sparkSession.sparkContext.broadcast((columns, limits, wanted, [query for query, _ in block]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, limits, wanted, names = shared.value
        best = [_Best(k) for _ in wanted]
        for batch in batches:
            for low in range(0, batch.num_rows, BOUNDED_AT_ONCE):
                _search_batch(batch.slice(low, BOUNDED_AT_ONCE), best, columns, limits, wanted, n_documents, all_terms)
        found = [(name, b.ids, b.scores) for name, b in zip(names, best)]
        ids = np.concatenate([f[1] for f in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
             pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([f[2] for f in found]))], ["query", "id", "score"])

    return index.mapInArrow(search, "query bigint, id bigint, score bigint")


def _search_batch(rows: pa.RecordBatch, best: list[_Best], columns: np.ndarray, limits: np.ndarray, wanted: list,
                  n_documents: int, all_terms: int) -> None:
    ids = rows.column(0).fill_null(_NO_ID).to_numpy()
    length = 100 - 75 + 75 * rows.column(1).to_numpy() * n_documents // all_terms
    sketches = np.stack([np.frombuffer(s.as_buffer(), np.uint8)[columns] for s in rows.column(2)]).astype(np.float32)
    share = 1e9 * sketches / (1000 * sketches + 8 * length[:, None].astype(np.float32))
    share[sketches == 255] = 1e6  # such a frequency may be higher
    bounds = (share @ limits) * 1.0001 + 1  # whatever rounding took
    offsets = rows.column(3).offsets.to_numpy()
    terms, times = rows.column(3).values.to_numpy(), rows.column(4).values.to_numpy()
    times = times[rows.column(4).offsets[0].as_py():]
    terms, offsets = terms[offsets[0]:], offsets - offsets[0]
    if not len(terms):
        return
    for number in np.flatnonzero((bounds >= [b.least() for b in best]).any(0)).tolist():
        mine, (hashes, weight), bound = best[number], wanted[number], bounds[:, number]
        order = np.argsort(-bound, kind="stable")
        for low in range(0, len(order), SCORED_AT_ONCE):
            at = order[low:low + SCORED_AT_ONCE]
            at = at[bound[at] >= mine.least()]
            if not len(at):
                break
            tf = _frequencies(terms, times, offsets[at].astype(np.int64), offsets[at + 1].astype(np.int64), hashes)
            mine.add((weight * (1_000_000_000 * tf // (1000 * tf + 8 * length[at][:, None]))).sum(1), ids[at])


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, key: str = "doc_id", query_key: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """(query_key, rank, key, score): the k documents of the index at ``path`` with the highest scores for each query.

    Fewer if not so many documents hold a term of the query.  Equal scores
    rank by ascending id, NULL ids last.  Repeated query rows count once; one
    id with several texts names several queries, ranked each.  The queries are
    answered in blocks, each by one pass over the index.
    """
    index = spark.read.parquet(path)
    n_documents, all_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    asked = queries.select(F.col(query_key).alias("name"), F.col(query_text).cast("string").alias("text")).distinct()
    asked = kept(asked.withColumn("query", F.monotonically_increasing_id()))
    schema = "query bigint, id bigint, score bigint"
    found = spark.createDataFrame([], schema)
    for block in _blocks(asked.where("text IS NOT NULL")):
        if n_documents and any(own for _, own in block):
            found = found.union(_search_block(index, [b for b in block if b[1]], n_documents, all_terms, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.drop("text"), "query").select(F.col("name").alias(query_key), "rank", F.col("id").alias(key), "score")
