"""Join of similar documents on the Jaccard similarity of their word n-grams.

1. Documents with equal n-gram sets become one class.
2. Classes that share a band of MinHash values fall into one candidate group.
3. Within a group, MinHash values are compared a few at a time.  A pair is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold is below a tolerance; the rest is compared exactly.

Groups of any size are compared in blocks.  Links are counted, not listed, so
a group of near copies yields rows in proportion to its members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.groups import components, deal_blocks, map_groups, roots
from shopledger.llm.joins import join_measured, kept, text_key
from shopledger.llm.words import hash_words, mix, ngrams, words_of

BANDS, BAND_ROWS = 36, 6
#: MinHash values that are compared before a pair is judged again.
STEP = 24
#: A pair is dropped below this probability of reaching the threshold.
TOLERANCE = 1e-6
BLOCK_ROWS = 512
#: Columns of the exact comparison that are held at once.
COLUMNS_AT_ONCE = 1 << 14

_SEEDS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, np.uint64)


def shingles(text: str | None, n: int) -> np.ndarray:
    return np.unique(ngrams(hash_words(words_of(text)), n))


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set."""
    low = np.full(len(_SEEDS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(grams), 2048):
        keyed = (grams[at:at + 2048] ^ _SEEDS[:, None]) * np.uint64(0x9E3779B97F4A7C15)
        low = np.minimum(low, (keyed >> np.uint64(32)).astype(np.uint32).min(1))
    return low


def bands_of(values: np.ndarray) -> np.ndarray:
    """One hash for each band of MinHash values; bands do not meet those of another number."""
    out = np.arange(BANDS, dtype=np.uint64)
    for row in values.reshape(BANDS, BAND_ROWS).T.astype(np.uint64):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + row)
    return out.view(np.int64)


@cache
def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of compared values, STEP apart, the matches below which a pair is dropped.

    Similarity has a uniform prior, so after m matches of n it follows a Beta(m + 1, n - m + 1) law.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(STEP, len(_SEEDS) + 1, STEP):
        for m in range(n + 1):
            density = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(density - density.max())
            if density[s >= threshold].sum() >= tolerance * density.sum():
                needed.append(m)
                break
    return needed


def _candidates(values: np.ndarray, one: np.ndarray, two: np.ndarray, within: bool, needed: list[int]):
    """Pairs that no step drops."""
    same = np.zeros((len(one), len(two)), np.int16)
    for k in range(STEP):
        same += values[one, k][:, None] == values[two, k][None, :]
    alive = same >= needed[0]
    if within:
        alive &= one[:, None] < two[None, :]
    i, j = np.nonzero(alive)
    a, b, matches = one[i], two[j], same[i, j].astype(np.int32)
    for step, least in enumerate(needed[1:], 1):
        part = slice(step * STEP, (step + 1) * STEP)
        for low in range(0, len(a), 1 << 17):
            at = slice(low, low + (1 << 17))
            matches[at] += (values[a[at], part] == values[b[at], part]).sum(1)
        alive = matches >= least
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b


def _common(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of common elements of each pair of sets."""
    used, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    row = np.repeat(np.arange(len(used)), [len(sets[i]) for i in used])
    _, column, times = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    shared = times > 1  # others are in no intersection
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    product = np.zeros((len(used), len(used)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS_AT_ONCE]))
        if part.start == part.stop:
            continue
        held = np.zeros((len(used), int(column[part].max()) - low + 1), np.float32)
        held[row[part], column[part] - low] = 1
        product += held @ held.T
    return product[where[:len(a)], where[len(a):]]


def _compare(rows: pa.RecordBatch, n: int, threshold: float, tolerance: float) -> pa.RecordBatch | None:
    """Links among the classes of one candidate group, or between two of its blocks."""
    size = rows.num_rows
    if size < 2:
        return None
    column = {name: rows.column(i) for i, name in enumerate(rows.schema.names)}
    left = column["left"].to_numpy(zero_copy_only=False)
    within = column["first"][0].as_py() == column["second"][0].as_py()
    one, two = (np.arange(size),) * 2 if within else (np.flatnonzero(left), np.flatnonzero(~left))
    if not len(one) or not len(two):
        return None
    sets = [shingles(text.as_py(), n) for text in column["text"]]
    values = np.stack([signature(s) for s in sets])
    a, b = _candidates(values, one, two, within, least_matches(threshold, tolerance))
    if not len(a):
        return None
    sizes = np.array([len(s) for s in sets])
    common = _common(sets, a, b)
    close = common >= threshold * (sizes[a] + sizes[b] - common) - 1e-6
    a, b = a[close], b[close]
    weight, names = column["copies"].to_numpy(), column["node"]
    links = (np.bincount(a, weight[b], size) + np.bincount(b, weight[a], size)).astype(np.int64)
    tree, some = roots(size, a, b), np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([names.take(pa.array(some)), pa.array(links[some]), names.take(pa.array(tree[some]))],
                                      ["node", "links", "root"])


def link_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """(key, text_key, class_id, n_links, kept): documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    n_links counts the other documents that are this similar, class_id is the
    smallest key reachable by such links, and ``kept`` marks one document of
    each class.  A text of fewer than ``n`` words is one n-gram.  Texts
    without words, NULL included, link with nothing.  Rows that repeat key and
    text are one document; ``text_key`` tells apart texts that share a key.
    """
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                nodes, bands = [], []
                for value in part.column(2):
                    grams = shingles(value.as_py(), n)
                    nodes.append(blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                    bands.append(bands_of(signature(grams)) if len(grams) else None)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(nodes, pa.binary()),
                                                  pa.array(bands, pa.list_(pa.int64()))], ["id", "text_key", "node", "bands"])

    texts = documents.select(F.col(key).cast("bigint").alias("id"), text_key(F.col(text)).alias("text_key"),
                             F.col(text).cast("string").alias("text"))
    hashed = kept(texts.mapInArrow(hash_texts, "id bigint, text_key bigint, node binary, bands array<bigint>"))
    members = hashed.select("id", "text_key", "node").distinct()
    # Of the documents of a class, the smallest stands for all.
    classes = kept(members.where("node IS NOT NULL").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("least")))
    bands = hashed.where("node IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands")) \
        .select("node", F.explode("bands").alias("band"))
    shared = kept(bands.groupBy("band").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("size"))
                  .where("size > 1").drop("size"))
    candidates = join_measured(bands, shared, "band").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    groups = components(candidates)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    chosen = kept(groups.join(sizes, "component").join(classes, "node").select(
        F.col("least.id").alias("id"), F.col("least.text_key").alias("text_key"), "node", "component", "size", "copies"))
    # Only documents with a candidate are read again with their texts.
    chosen_texts = join_measured(texts, chosen, [texts["id"].eqNullSafe(chosen["id"]),
                                                 texts["text_key"] == chosen["text_key"]]) \
        .groupBy("component", "size", "node", "copies").agg(F.first("text").alias("text"))  # rows can repeat
    dealt = deal_blocks(chosen_texts, "component", "size", "node", BLOCK_ROWS)
    found = kept(map_groups(dealt, ["component", "first", "second"],
                            lambda group: _compare(group, n, threshold, tolerance),
                            "node binary, links bigint, root binary"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = kept(classes.join(counts, "node", "left").join(parts, "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
    least = placed.groupBy("component").agg(F.min("least").alias("keeper"))
    linked = kept(placed.join(least, "component")
                  .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "keeper"))
    out = join_measured(members, linked, "node", "left")
    kept_one = F.col("keeper").isNull() | (F.col("keeper.id").eqNullSafe(F.col("id"))
                                           & (F.col("keeper.text_key") == F.col("text_key")))
    return out.select(F.col("id").alias(key), "text_key", F.when(F.col("keeper").isNull(), F.col("id"))
                      .otherwise(F.col("keeper.id")).alias("class_id"),
                      F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), kept_one.alias("kept"))
