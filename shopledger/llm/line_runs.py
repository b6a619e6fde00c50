"""Repeated runs of lines, from a suffix array over line ids.

Suffixes of the texts' line sequences are sorted by prefix doubling: once they
are ordered by their first h lines, the order of the suffixes that start h
lines further on gives their order by 2h lines.  Suffixes with equal first h
lines are neighbours in the array and form an interval in which the longest
common prefix is at least h.  Only such intervals are kept and sorted further;
a suffix that occurs once has no repeated run ahead.

The longest prefix that a suffix shares with an earlier one lies between the
last h at which it has one and 2h.  It is found by trying several lengths at a
time: the first h lines and the last h lines of a longer prefix tell whether two
suffixes share it.
Prefixes that reach further than those of all lines before them are the maximal
repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.joins import kept, text_key
from shopledger.operators.keys import number_rows

_LINES = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("line", pa.int32()), ("start", pa.int32()),
                    ("stop", pa.int32()), ("before", pa.int64()), ("through", pa.int64()), ("digest", pa.binary())])


def lines_of(text: str | None) -> list[tuple[int, int, int, int, int, bytes]]:
    """(line, start, stop, words before, words through, digest) of the lines that hold more than white space.

    They are numbered without the blank lines between them, and compared
    without case and surplus white space.
    """
    found, at, words = [], 0, 0
    for line in (text or "").split("\n"):
        if own := line.lower().split():
            digest = blake2b(" ".join(own).encode(), digest_size=16).digest()
            found.append((len(found), at, at + len(line), words, words + len(own), digest))
            words += len(own)
        at += len(line) + 1
    return found


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            rows = [(doc, same, *line) for doc, same, text in zip(*(c.to_pylist() for c in part.columns))
                    for line in lines_of(text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _LINES.types)], schema=_LINES)


#: Lengths of a suffix's repeat that are tried in one round; a power of two.
LENGTHS_AT_ONCE = 8
#: A document: texts that share an id are told apart, and NULL ids come last.
_DOCUMENT = ["unnamed", "id", "text_key"]
_SUFFIX = [*_DOCUMENT, "line"]


def _place() -> Column:
    """Orders suffixes: by document, then by line."""
    return F.struct(*_SUFFIX)


def _intervals(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that several suffixes share, and the first of these."""
    return suffixes.groupBy(keys).agg(F.count(F.lit(1)).alias("size"), F.min(_place()).alias("earliest")).where("size > 1").drop("size")


def _join(rows: DataFrame, others: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join by shuffle: there are several in every round, and each broadcast would take the Spark driver's memory."""
    return rows.join(others.hint("merge"), keys, how)


def _double(array: DataFrame, height: int) -> DataFrame | None:
    """Sort the suffixes of each interval by twice as many lines; None if no run of so many lines repeats."""
    # What stands ``height`` lines further on is in the same document, so one shuffle by document finds it.
    ahead = Window.partitionBy(_DOCUMENT).orderBy("line").rangeBetween(height, height)
    pairs = array.select(*_SUFFIX, "rank", F.first("rank").over(ahead).alias("next")).where("next IS NOT NULL")
    split = number_rows(_intervals(pairs, ["rank", "next"]), ["rank", "next"], id_col="new_rank")
    if split.isEmpty():
        return None
    return kept(_join(pairs, split, ["rank", "next"]).select(*_SUFFIX, F.col("new_rank").alias("rank"), "earliest"))


def _longest_repeats(levels: list[DataFrame]) -> DataFrame:
    """(suffix, length, earliest): the longest prefix of each suffix that an earlier one shares, and the first such.

    Level i of the array holds the intervals of 2**i lines.
    """
    whole = levels[0].withColumn("height", F.lit(1))
    for i, level in enumerate(levels[1:], 1):
        whole = whole.union(level.withColumn("height", F.lit(1 << i)))
    repeats = kept(whole.where(_place() > F.col("earliest")).groupBy(_SUFFIX)
                   .agg(F.max(F.struct("height", "rank", "earliest")).alias("top"))
                   .select(*_SUFFIX, "top.*", F.col("top.height").alias("length")))
    part = 1
    while part < 1 << (len(levels) - 1):  # the length is known but for height / part lines
        tall = F.col("height") > part
        step = F.greatest(F.lit(1), F.expr(f"height div {part * LENGTHS_AT_ONCE}"))
        # Suffixes of one interval mostly ask for the same lengths, so few are tried for each.
        most = F.least(F.col("length") + F.expr(f"height div {part}"), 2 * F.col("height")) - 1
        lengths = repeats.where(tall & (F.col("length") < most)) \
            .select("height", "rank", F.explode(F.sequence(F.col("length") + step, F.greatest(most, F.col("length") + step), step))
                    .alias("tried")).where(F.col("tried") < 2 * F.col("height")).distinct()
        ends = whole.where(tall).select(*_DOCUMENT, "height", F.col("line").alias("end"), F.col("rank").alias("last"))
        longer = _join(whole.where(tall).drop("earliest"), lengths, ["height", "rank"]) \
            .withColumn("end", F.col("line") + F.col("tried") - F.col("height"))
        longer = _join(longer, ends, [*_DOCUMENT, "height", "end"])
        keys = ["height", "rank", "tried", "last"]
        shared = kept(_intervals(longer, keys).withColumnRenamed("earliest", "first"))
        found = _join(longer, shared, keys).where(_place() > F.col("first")).groupBy(_SUFFIX) \
            .agg(F.max(F.struct(F.col("tried").alias("length"), F.col("first").alias("earliest"))).alias("found"))
        better = F.coalesce(F.col("found.length") > F.col("length"), F.lit(False))
        repeats = kept(_join(repeats, found, _SUFFIX, "left").select(
            *_SUFFIX, "height", "rank", *[F.when(better, F.col("found")[c]).otherwise(F.col(c)).alias(c) for c in ("length", "earliest")]))
        part *= LENGTHS_AT_ONCE
    return repeats.select(*_SUFFIX, "length", "earliest")


def repeated_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 5) -> DataFrame:
    """Maximal runs of lines that occurred earlier, in ascending order of key and line.

    Returns (key, text_key, start, stop, n_lines, n_words, first_key): the
    characters of the run with its last line break, and the document in which
    these lines stay.  A run is maximal if it can't be longer on either side;
    such runs may overlap.  Blank lines don't end a run.  Runs of fewer than
    ``min_words`` words are left alone.  Rows that repeat key and text are one
    document; NULL keys rank last; NULL and blank texts have no runs.
    """
    texts = documents.select(F.col(key).cast("bigint").alias("id"), text_key(F.col(text)).alias("text_key"),
                             F.col(text).cast("string").alias("text")).where("text IS NOT NULL")
    lines = texts.mapInArrow(_cut, "id bigint, text_key bigint, line int, start int, stop int, before bigint, "
                                   "through bigint, digest binary") \
        .withColumn("unnamed", F.col("id").isNull()).withColumn("id", F.coalesce("id", F.lit(0)))
    # A suffix's place in the array is the number of its interval.
    intervals = number_rows(_intervals(lines, ["digest"]), ["digest"], id_col="rank")
    repeated = kept(_join(lines, intervals, ["digest"]).drop("digest").distinct())
    levels = [repeated.select(*_SUFFIX, "rank", "earliest")]
    while (longer := _double(levels[-1], 1 << (len(levels) - 1))) is not None:
        levels.append(longer)

    found = _longest_repeats(levels).withColumn("end", F.col("line") + F.col("length"))
    earlier = Window.partitionBy(_DOCUMENT).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(-1))).where("end > reached")
    # A run's first and last line are repeated lines themselves.
    first = repeated.select(*_SUFFIX, "start", "before")
    last = repeated.select(*_DOCUMENT, (F.col("line") + 1).alias("end"), "stop", "through")
    runs = _join(_join(found, first, _SUFFIX), last, [*_DOCUMENT, "end"]).withColumn("n_words", F.col("through") - F.col("before"))
    return runs.where(F.col("n_words") >= min_words).select(
        F.when(~F.col("unnamed"), F.col("id")).alias(key), "text_key", "start", (F.col("stop") + 1).alias("stop"),
        F.col("length").alias("n_lines"), "n_words", F.when(~F.col("earliest.unnamed"), F.col("earliest.id")).alias("first_key"))
