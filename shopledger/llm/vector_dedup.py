"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs and hashed to
the nearest of the 2d signed axes; two such hashes make a bucket.  Each vector
also probes the next best buckets.  Vectors that share a bucket are compared
by exact cosine in double precision.

Links are counted, not listed: a group of near copies yields one row for each
vector and bucket, never one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.groups import components, deal_blocks, map_groups, roots
from shopledger.llm.joins import join_measured, kept

BLOCK_ROWS = 2048
#: Pairs that are looked at together, for bounded memory.
PAIRS_AT_ONCE = 1 << 18


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of rows whose length is a power of two."""
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, n)
        half *= 2
    return x / np.sqrt(n)


def bucket_codes(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """Codes [vector, table, 1 + probes]: the own bucket first, then the next best ones."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    unit = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    random, codes = np.random.default_rng(seed), []
    for _ in range(tables):
        best = []
        for _ in range(2):
            turned = unit
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            axes = np.concatenate([turned, -turned], 1)
            order = np.argsort(-axes, axis=1, kind="stable")[:, :min(4, 2 * width)]
            best.append((order, np.take_along_axis(axes, order, 1)))
        (one, high), (two, tall) = best
        options = [(i, j) for i in range(one.shape[1]) for j in range(two.shape[1])]
        loss = np.stack([(high[:, 0] - high[:, i]) ** 2 + (tall[:, 0] - tall[:, j]) ** 2 for i, j in options], 1)
        loss[:, 0] = -1  # the own bucket
        code = np.stack([one[:, i] * 2 * width + two[:, j] for i, j in options], 1)
        codes.append(np.take_along_axis(code, np.argsort(loss, axis=1, kind="stable")[:, :1 + probes], 1))
    return np.stack(codes, 1).astype(np.int32)


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table and bucket in which each pair of vectors, given by all their codes, is counted."""
    one = np.where((a[:, :, :1] == b).any(2), a[:, :, 0], np.iinfo(np.int32).max)
    two = np.where((b[:, :, :1] == a).any(2), b[:, :, 0], np.iinfo(np.int32).max)
    code = np.minimum(one, two)
    table = (code < np.iinfo(np.int32).max).argmax(1)
    return table, code[np.arange(len(code)), table]


def _compare(rows: pa.RecordBatch, threshold: float, shape: tuple[int, int]) -> pa.RecordBatch | None:
    """Links among the vectors of one bucket, or between two of its blocks."""
    n = rows.num_rows
    if n < 2:
        return None
    column = {name: rows.column(i) for i, name in enumerate(rows.schema.names)}
    left = column["left"].to_numpy(zero_copy_only=False)
    within = column["first"][0].as_py() == column["second"][0].as_py()
    table, bucket = column["table"][0].as_py(), column["bucket"][0].as_py()
    home, ids = column["home"].to_numpy(zero_copy_only=False), column["id"].to_numpy()
    weight, codes = column["copies"].to_numpy(), column["codes"].flatten().to_numpy().reshape(n, *shape)
    x = column["vector"].flatten().to_numpy().reshape(n, -1)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    one, two = (np.arange(n),) * 2 if within else (np.flatnonzero(left), np.flatnonzero(~left))
    links, a_all, b_all = np.zeros(n, np.int64), [], []
    step = max(1, PAIRS_AT_ONCE // max(1, len(two)))
    for low in range(0, len(one), step):
        part = one[low:low + step]
        close = (x[part] @ x[two].T >= threshold) & (home[part][:, None] | home[two][None, :])
        if within:
            close &= part[:, None] < two[None, :]
        i, j = np.nonzero(close)
        a, b = part[i], two[j]
        if not len(a):
            continue
        tree = roots(n, a, b)
        a_all.append(np.flatnonzero(tree != np.arange(n)))
        b_all.append(tree[a_all[-1]])
        where, code = _first_meeting(codes[a], codes[b])
        own = (where == table) & (code == bucket)
        links += np.bincount(a[own], weight[b[own]], n).astype(np.int64)
        links += np.bincount(b[own], weight[a[own]], n).astype(np.int64)
    if not a_all:
        return None
    tree = roots(n, np.concatenate(a_all), np.concatenate(b_all))
    some = (links > 0) | (tree != np.arange(n))
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[tree[some]])],
                                      ["id", "links", "root"])


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 tables: int = 8, probes: int = 4, seed: int = 7) -> DataFrame:
    """(key, n_links, component_id, kept): vectors whose cosine is at least ``threshold`` are linked.

    n_links counts the other vectors linked directly, component_id is the
    smallest key reachable by links, and ``kept`` marks that vector.  Vectors
    that are NULL, empty, zero or hold NULL or non-finite components link with
    nothing; so do vectors of different length, and rows without a key.  Rows
    that repeat key and vector count as one.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("same", F.when(usable, F.md5(F.concat_ws(" ", F.col("vector").cast("array<string>")))))
    # Equal vectors are compared once, for all their copies.
    classes = kept(rows.where("same IS NOT NULL").groupBy("same")
                   .agg(F.min("id").alias("rep"), F.count_distinct("id").alias("copies"), F.first("vector").alias("vector")))

    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            flat = batch.column(2)
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size))) if len(np.unique(sizes)) > 1 else batch
                flat = own.column(2).flatten().to_numpy().reshape(own.num_rows, size)
                codes = bucket_codes(flat, tables, probes, seed).reshape(own.num_rows, -1)
                offsets = np.arange(own.num_rows + 1, dtype=np.int32) * codes.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], ["id", "copies", "vector", "codes"])

    coded = classes.select(F.col("rep").alias("id"), "copies", "vector") \
        .mapInArrow(buckets, "id bigint, copies bigint, vector array<double>, codes array<int>")
    width = 1 + probes
    placed = coded.select("*", F.posexplode("codes").alias("at", "bucket")).select(
        F.size("vector").alias("dim"), F.floor(F.col("at") / width).cast("int").alias("table"), "bucket",
        (F.col("at") % width == 0).alias("home"), "id", "copies", "vector", "codes")
    place = ["dim", "table", "bucket"]
    sizes = kept(placed.groupBy(place).agg(F.count(F.lit(1)).alias("size"), F.max("home").alias("used"))
                 .where("size > 1 AND used").drop("used"))
    dealt = deal_blocks(join_measured(placed, sizes, place), "bucket", "size", "id", BLOCK_ROWS)
    found = kept(map_groups(dealt, [*place, "first", "second"],
                            lambda group: _compare(group, threshold, (tables, width)),
                            "id bigint, links bigint, root bigint"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = kept(classes.select("same", F.col("rep").alias("id"), "copies")
                  .join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
                  .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "id").alias("component_id")))
    out = join_measured(rows.select("id", "same").distinct(), linked, "same", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
