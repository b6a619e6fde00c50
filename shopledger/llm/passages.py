"""Repeated passages, found by hashing lines and, where lines differ, by words.

The unit is a line: its words without case and punctuation.  Digests of all lines
are grouped over the corpus, the earliest occurrence stays, and neighbouring lines
that were neighbours there too make one passage.

What repeats within lines or across their ends is left to a comparison of words,
which skips the passages that lines have settled.  A passage is repeated where
every run of ``min_words`` words in it occurred earlier.  Comparing all such runs
would take a row for each word.  So runs of half the length are sampled first, by
a rule that picks one in every ``min_words`` words and the same one wherever those
words stand.  Only runs whose sample occurs twice are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.groups import map_groups
from shopledger.llm.joins import join_measured, kept, text_key
from shopledger.llm.words import hash_words, mix, word_spans, words_of
from shopledger.session import scratch_folder

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Texts are cut into words in portions of so many bytes, which bounds a worker's memory.
PORTION_BYTES = 2_000_000
_LINES = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("line", pa.int32()), ("first", pa.int32()),
                    ("stop", pa.int32()), ("digest", pa.int64())])
_SPANS = "id bigint, text_key bigint, first int, stop int, first_key bigint"


def _runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Digests of all runs of ``n`` words, each from two shorter runs that may share words."""
    held = 1
    while held < n:
        step = min(held, n - held)
        hashes = mix((hashes[:-step] + _ODD) * _ODD + hashes[step:])
        held += step
    return hashes


def _portions(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``PORTION_BYTES`` of text, or one longer text."""
    read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(read // PORTION_BYTES)) + 1).tolist(), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if low < high:
            yield batch.slice(low, high - low)


class _Words:
    """The words of several texts in one row, and which run of half the length stands for each run of ``min_words`` words."""

    def __init__(self, texts: list[str | None], min_words: int):
        words = [words_of(text) for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.hashes = hash_words(list(chain.from_iterable(words)))
        half = (min_words + 1) // 2
        self.grams = _runs(self.hashes, half) if len(self.hashes) >= min_words else self.hashes[:0]
        near = min_words - half + 1
        self.sample = np.lib.stride_tricks.sliding_window_view(self.grams, near).argmin(1) if len(self.grams) else np.zeros(0, np.int64)
        self.sample += np.arange(len(self.sample))
        # Runs that would reach into the next text don't count.
        self.whole = np.arange(len(self.sample)) + min_words <= np.repeat(self.starts + sizes, sizes)[:len(self.sample)]

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, word in the text) of places in the row."""
        text = np.searchsorted(self.starts, at, "right") - 1
        return text, at - self.starts[text]


def samples(texts: list[str | None], settled: list, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, digest) of the samples of all runs but those within the ``settled`` spans of words."""
    words = _Words(texts, min_words)
    for start, spans in zip(words.starts.tolist(), settled):
        for span in spans or ():
            words.whole[start + span["first"]:start + span["stop"] - min_words + 1] = False
    at = np.unique(words.sample[words.whole])
    return *words.places(at), words.grams[at].view(np.int64)


def runs_of(texts: list[str], sampled: list, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, digest) of all runs of ``min_words`` words whose sample is one of ``sampled``, a list for each text."""
    words = _Words(texts, min_words)
    chosen = np.zeros(len(words.hashes), bool)
    for start, own in zip(words.starts.tolist(), sampled):
        chosen[start + np.asarray(own)] = True
    at = np.flatnonzero(words.whole & chosen[words.sample])
    return *words.places(at), _runs(words.hashes, min_words)[at].view(np.int64)


def _cut_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            rows, lines = [], []
            for doc, same, text in zip(*(c.to_pylist() for c in batch.slice(low, 1000).columns)):
                at, number = 0, 0
                for line in (text or "").split("\n"):
                    if words := words_of(line):
                        rows.append((doc, same, number, at, at + len(words)))
                        lines.append(" ".join(words))
                        at, number = at + len(words), number + 1
            if rows:
                columns = [*zip(*rows), hash_words(lines).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _LINES.types)], schema=_LINES)


def _repeated_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """Spans of at least ``min_words`` words whose lines stand in the same order in an earlier place."""
    path = scratch_folder(texts.sparkSession, "lines")
    texts.mapInArrow(_cut_lines, "id bigint, text_key bigint, line int, first int, stop int, digest bigint").write.parquet(path)
    lines = texts.sparkSession.read.parquet(path)
    place = F.struct(F.col("id").isNull().alias("last"), F.coalesce("id", F.lit(0)).alias("id"), "text_key", "first", "line")
    earliest = kept(lines.groupBy("digest").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                    .where("earliest < latest").select("digest", "earliest"))
    later = join_measured(lines, earliest, "digest").where(place > F.col("earliest")).select(
        "id", "text_key", "line", "first", "stop", F.when(~F.col("earliest.last"), F.col("earliest.id")).alias("first_key"),
        F.col("earliest.text_key").alias("source"), F.col("earliest.line").alias("source_line"))

    def neighbours(rows: pa.RecordBatch) -> pa.RecordBatch | None:
        _, at = np.unique(rows.column(2).to_numpy(), return_index=True)  # once, however often the document is repeated
        rows = rows.take(pa.array(at))
        line, first, stop, source, source_line = (rows.column(i).to_numpy() for i in (2, 3, 4, 6, 7))
        ids = rows.column(5).dictionary_encode(null_encoding="encode").indices.to_numpy()
        new = np.flatnonzero((np.diff(line) != 1) | (np.diff(source_line) != 1) | (source[1:] != source[:-1]) | (ids[1:] != ids[:-1])) + 1
        low, high = np.append(0, new), np.append(new, len(line)) - 1
        enough = stop[high] - first[low] >= min_words
        low, high = low[enough], high[enough]
        if not len(low):
            return None
        return pa.RecordBatch.from_arrays([*(rows.column(i).take(pa.array(low)) for i in (0, 1, 3)), pa.array(stop[high]),
                                           rows.column(5).take(pa.array(low))], ["id", "text_key", "first", "stop", "first_key"])

    return kept(map_groups(later, ["id", "text_key"], neighbours, _SPANS))


def _numbered(found: DataFrame) -> tuple[DataFrame, int]:
    """Documents with a ``number`` that ascends with id and text_key, NULL ids last, and one more than the last word in ``words``."""
    ordered = kept(found.withColumn("last", F.col("id").isNull()).repartitionByRange("last", "id", "text_key")
                   .sortWithinPartitions("last", "id", "text_key").withColumn("at", F.monotonically_increasing_id()))
    row = F.col("at").bitwiseAND((1 << 33) - 1)
    rows, words = ordered.agg(F.max(row), F.max(F.array_max("words"))).first()
    number = F.shiftright("at", 33) * F.lit((rows or 0) + 1) + row
    return ordered.select("id", "text_key", "words", number.alias("number")), (words or 0) + 1


def _with_texts(texts: DataFrame, found: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """``columns`` of the documents of ``found``, which ``kept`` returned, and their texts."""
    named = found.withColumnsRenamed({"id": "_id", "text_key": "_text_key"})
    return join_measured(texts, named, [F.col("id").eqNullSafe(F.col("_id")), F.col("text_key") == F.col("_text_key")], how) \
        .select(*columns, "text")


def _spans_of(passages: DataFrame) -> DataFrame:
    """One row per document with its passages in ``spans``."""
    return kept(passages.groupBy("id", "text_key").agg(F.collect_list(F.struct("first", "stop", "first_key")).alias("spans")))


def _joined(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Spans (first, stop) of one document, with those that overlap or touch made one."""
    rows = rows.take(pa.array(np.lexsort((-rows.column(3).to_numpy(), rows.column(2).to_numpy()))))
    first, reached = rows.column(2).to_numpy(), np.maximum.accumulate(rows.column(3).to_numpy())
    new = np.flatnonzero(first[1:] > reached[:-1]) + 1
    low, high = pa.array(np.append(0, new)), np.append(new, len(first)) - 1
    return pa.RecordBatch.from_arrays([*(rows.column(i).take(low) for i in range(3)), pa.array(reached[high]),
                                       rows.column(4).take(low)], ["id", "text_key", "first", "stop", "first_key"])


def _repeated_words(texts: DataFrame, settled: DataFrame, min_words: int) -> DataFrame:
    """Spans in which every run of ``min_words`` words occurred earlier; ``settled`` spans need not be among them."""
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (portion for batch in batches for portion in _portions(batch, 3)):
            text, word, digest = samples(part.column(3).to_pylist(), part.column(2).to_pylist(), min_words)
            text = pa.array(text)
            yield pa.RecordBatch.from_arrays([part.column(0).take(text), part.column(1).take(text), pa.array(word.astype(np.int32)),
                                              pa.array(digest)], ["id", "text_key", "word", "digest"])

    spark = texts.sparkSession
    path = scratch_folder(spark, "samples")
    _with_texts(texts, _spans_of(settled), ["id", "text_key", "spans"], "left") \
        .mapInArrow(sample, "id bigint, text_key bigint, word int, digest bigint").write.parquet(path)
    sampled = spark.read.parquet(path)
    place = F.xxhash64("id", "text_key", "word")  # the same for rows that repeat a document
    twice = kept(sampled.groupBy("digest").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("digest"))
    numbered, room = _numbered(join_measured(sampled, twice, "digest").groupBy("id", "text_key")
                               .agg(F.collect_set("word").alias("words")))
    numbered = kept(numbered)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (portion for batch in batches for portion in _portions(batch, 2)):
            text, word, digest = runs_of(part.column(2).to_pylist(), part.column(1).to_pylist(), min_words)
            yield pa.RecordBatch.from_arrays([pa.array(part.column(0).to_numpy()[text] * room + word), pa.array(digest)],
                                             ["place", "digest"])

    path = scratch_folder(spark, "runs")
    _with_texts(texts, numbered, ["number", "words"]).mapInArrow(compare, "place bigint, digest bigint").write.parquet(path)
    runs = spark.read.parquet(path)
    earliest = kept(runs.groupBy("digest").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))
                    .where("earliest < latest").select("digest", "earliest"))
    later = join_measured(runs, earliest, "digest").where("place > earliest").select(
        F.expr(f"place div {room}").alias("number"), (F.col("place") % room).cast("int").alias("word"),
        F.expr(f"earliest div {room}").alias("source"))

    def merge(rows: pa.RecordBatch) -> pa.RecordBatch:
        word, at = np.unique(rows.column(1).to_numpy(), return_index=True)
        new = np.flatnonzero(np.diff(word) > min_words) + 1
        first, last = np.append(0, new), np.append(new, len(word)) - 1
        return pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(first)), pa.array(word[first]), pa.array((word[last] + min_words).astype(np.int32)),
             rows.column(2).take(pa.array(at[first]))], ["number", "first", "stop", "source"])

    merged = map_groups(later, ["number"], merge, "number bigint, first int, stop int, source bigint")
    sources = numbered.select(F.col("number").alias("source"), F.col("id").alias("first_key"))
    return merged.join(sources, "source").join(numbered.drop("words"), "number").select("id", "text_key", "first", "stop", "first_key")


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """Passages of at least ``min_words`` words that occurred earlier, in ascending order of key and position.

    Returns (key, text_key, start, stop, n_words, first_key): character
    offsets in the original text, and an earlier document (or the same one)
    that holds the passage's first ``min_words`` words.  Repeated passages
    that touch are one.  Texts that are NULL or hold fewer words have none.
    Rows that repeat key and text are one document; NULL keys rank last.
    """
    texts = documents.select(F.col(key).cast("bigint").alias("id"), text_key(F.col(text)).alias("text_key"),
                             F.col(text).cast("string").alias("text"))
    settled = _repeated_lines(texts, min_words)
    found = _spans_of(map_groups(settled.union(_repeated_words(texts, settled, min_words)), ["id", "text_key"], _joined, _SPANS))

    def offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, same, parts, value in zip(*(c.to_pylist() for c in batch.columns)):
                at = word_spans(value)
                rows += [(doc, same, int(at[p["first"], 0]), int(at[p["stop"] - 1, 1]), p["stop"] - p["first"], p["first_key"])
                         for p in parts]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["id", "text_key", "start", "stop", "n_words", "first_key"])

    return _with_texts(texts, found, ["_id", "_text_key", "spans"]) \
        .mapInArrow(offsets, "id bigint, text_key bigint, start int, stop int, n_words bigint, first_key bigint") \
        .dropDuplicates(["id", "text_key", "start"]).withColumnRenamed("id", key)


def without_spans(text: str | None, spans: Iterable) -> str | None:
    """The text without the given (start, stop) spans, which may overlap."""
    if text is None:
        return None
    parts, at = [], 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        parts.append(text[at:max(at, start)])
        at = max(at, stop)
    return "".join(parts) + text[at:]


def remove_spans(documents: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the spans (key, text_key, start, stop) cut out of their texts; all rows and columns stay."""
    held = kept(spans.groupBy(F.col(key).alias("_id"), F.col("text_key").alias("_text_key"))
                .agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))

    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_spans(t, r) for t, r in zip(texts, removed)], dtype=object)

    marked = join_measured(documents, held, [documents[key].eqNullSafe(held["_id"]),
                                             text_key(documents[text]) == held["_text_key"]], "left")
    columns = [F.pandas_udf(cut, "string")(documents[text], "_spans").alias(text) if c == text else documents[c]
               for c in documents.columns]
    return marked.select(columns)
