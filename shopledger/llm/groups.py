"""Groups of rows as Arrow tables, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.joins import join_measured, kept


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each row but the first differs from the one before it."""
    codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return codes[1:] != codes[:-1]


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by their first ``keys`` columns, handed on with the bounds of whole groups."""
    held: list[pa.RecordBatch] = []

    def ready(last: bool):
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        new = np.zeros(rows.num_rows - 1, bool)
        for i in range(keys):
            new |= _changes(rows.column(i))
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        return rows, np.append(starts, rows.num_rows) if last else starts

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows, bounds = ready(last=False)
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
            held[:] = [rows.slice(bounds[-1])]
        else:
            held[:] = [rows]
    if held:
        yield ready(last=True)


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each key.  Cheaper than ``applyInArrow`` where most groups are tiny."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, len(keys)):
            for low, high in zip(bounds.tolist(), bounds[1:].tolist()):
                if (found := work(table.slice(low, high - low))) is not None:
                    yield found

    columns = keys + [c for c in rows.columns if c not in keys]
    return rows.select(columns).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def deal_blocks(rows: DataFrame, key: str, size: str, spread: str, block_rows: int) -> DataFrame:
    """Deal the rows of each key into blocks and repeat each row for every pair of blocks that it belongs to.

    ``size`` holds the number of rows of the key.  In the pair (first, second)
    rows of the first block have ``left`` true.  All pairs of rows of a key
    meet in exactly one pair of blocks, and no task holds more than about two
    blocks, however many rows a key has.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(F.col(spread)), blocks).cast("int")
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")) \
        .withColumn("left", F.col("own") == F.col("first")).drop("own", "other", size)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that links (a, b) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node among them and itself.

    The larger neighbours are moved if ``larger``, else the smaller ones and the node itself.
    """
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if larger:
        ends = ends.union(edges.select("b", "a"))
    low = kept(ends.groupBy("node").agg(F.min("next").alias("low"))
               .withColumn("low", F.least("low", "node")))
    if larger:
        ends = ends.where("next > node")
    moved = join_measured(ends, low, "node").select(F.col("next").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(low.select("node", "low"))
    return kept(moved.where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node that can be reached.

    Neighbours are tied to ever smaller nodes by turns until nothing changes,
    which takes about as many rounds as the logarithm of the longest chain.
    Only a count and a checksum reach the Spark driver.
    """
    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    seen = None
    while True:
        state = edges.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _star(_star(edges, larger=True), larger=False)
    # Every node but the smallest of its component now has one link, to that one.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
