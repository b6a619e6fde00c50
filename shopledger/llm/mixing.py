"""Mixing sources to target weights, in equal blocks of words.

1. Every source has a weight.  Targets share a number of words by weight; no
   source is repeated more often than allowed, and what it can't give is
   shared again among the others.
2. The mix consists of equal blocks.  They go to the sources by highest
   quotient target / (2k - 1) for a source's k-th block (Sainte-Lague), which
   gives each source a whole number of blocks near its target.
3. Each source's documents are put in a seeded order and read round and round
   until its blocks are full.  Each shard of the mix gets a whole number of
   consecutive blocks of every source, in proportion.

Sources are rows of a table like documents: only sums over them reach the
Spark driver, and a source of any size is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.joins import join_measured, kept, text_key
from shopledger.operators.keys import number_rows

#: Characters that separate words: space and ASCII control characters 9 to 13.
BLANKS = r"\x20\x09-\x0D"

_SOURCE = ["unnamed", "name"]  # NULL sources come last


def _in_order(documents: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """Sizes of the documents in the seeded order of their source, each with its partition and place in it."""
    rows = documents.select(
        F.col(key).alias("id"), text_key(F.col(text)).alias("text_key"), F.col(source).isNull().alias("unnamed"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"),
        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("bigint").alias("size")) \
        .withColumn("draw", F.xxhash64(F.lit(seed), "id", "text_key")) \
        .withColumn("row", F.monotonically_increasing_id())  # lets thousands of equal rows be spread
    order = [*_SOURCE, "draw", "id", "row"]
    # Kept first, as range partitioning reads its input twice: texts are only read once.
    return kept(kept(rows).repartitionByRange(*order).sortWithinPartitions(*order).drop("draw", "row")) \
        .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())


def _with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: words by weight, but at most ``most`` times the source's own."""
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    limit, level, full = F.col("source_size") * F.lit(float(most)), 0.0, -1
    while True:
        # Sources that reach their limit give what they have; the level of the others rises until no more reach it.
        reached = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(F.count_if(reached), F.sum(F.when(reached, limit)), F.sum(F.when(~reached, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            return sources.withColumn("target", F.when(reached, limit).otherwise(F.col("weight") * F.lit(level)))
        full, level = row[0], (wanted - (row[1] or 0.0)) / row[2]


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks``: the seats that each source wins when all blocks go to the highest quotients.

    Dividing the targets by the size of a block gives almost the right number.
    All sources together are wrong by half a block each at most, so only that
    many seats around it, dealt by share, have to be ranked.
    """
    n, total = sources.agg(F.count(F.lit(1)), F.round(F.sum("target"), 3)).first()  # the order of adding must not show
    exact = F.col("target") / F.lit(float(block_words))
    slack = F.col("target") * F.lit((n + 1) / 2 / total if total else 0.0) + F.lit(0.5)
    sources = kept(sources.withColumn("sure", F.greatest(F.floor(exact - slack), F.lit(0)).cast("bigint"))
                   .withColumn("possible", F.ceil(exact + slack).cast("bigint")))
    open_seats = round((total or 0.0) / block_words) - (sources.agg(F.sum("sure")).first()[0] or 0)
    seats = sources.where("target > 0 AND possible > sure") \
        .select("position", "target", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))).alias("seat")) \
        .withColumn("behind", (2 * F.col("seat") - 1) / F.col("target"))
    won = number_rows(seats, ["behind", "position"], id_col="rank").where(F.col("rank") <= open_seats) \
        .groupBy("position").agg(F.count(F.lit(1)).alias("won"))
    return sources.join(won, "position", "left") \
        .withColumn("blocks", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "possible", "won")


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = 64, shards: int = 64,
        seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    Returns (key, text_key, source, size, source_size, target, taken, pieces).
    ``size`` counts words between blanks.  The sources in ascending order,
    NULL last, have the ``weights`` in turn, and share ``share`` times all
    words.  ``taken`` counts repeats; a source's sum is within half a block of
    its target.  ``pieces`` lists (shard, first, stop): words first to stop - 1
    of the document, counted from 0, stand in that shard.

    NULL and blank texts have size 0 and no pieces.  Rows that repeat are
    documents of their own.  An empty table gives an empty mix.
    """
    if not 0 <= share <= most:
        raise ValueError(f"sources can't give {share} times their words if each is taken {most} times at most")
    placed = _in_order(documents, key, text, source, seed)
    parts = kept(placed.groupBy("part", *_SOURCE).agg(F.sum("size").alias("words")))
    sources = number_rows(parts.groupBy(*_SOURCE).agg(F.sum("words").alias("source_size")), _SOURCE, id_col="position")
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    sources = _with_blocks(kept(_with_targets(kept(sources), share, most)), block_words)

    earlier = Window.partitionBy(*_SOURCE).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept(parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
                  .join(sources.select(*_SOURCE, "source_size", "target", "blocks"), _SOURCE))
    in_part = Window.partitionBy("part", *_SOURCE).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    found = join_measured(placed.withColumn("ahead", F.coalesce(F.sum("size").over(in_part), F.lit(0))), starts,
                          ["part", *_SOURCE]).withColumn("start", F.col("before") + F.col("ahead"))
    # The source is read round after round; ``words`` is where reading ends.
    found = found.withColumn("words", F.least(F.col("blocks") * block_words, F.floor(F.col("source_size") * F.lit(float(most)))))
    rounds = f"""transform(sequence(0, {math.ceil(most)}), r -> named_struct(
        'low', r * source_size + start, 'high', least(r * source_size + start + size, words)))"""

    def shard_of(word: str) -> str:
        return f"((2 * ({word} div {block_words}) + 1) * {shards} - 1) div (2 * blocks)"

    def first_word(shard: str) -> str:
        return f"(2 * blocks * ({shard}) + {shards}) div {2 * shards} * {block_words}"

    pieces = f"""flatten(transform(filter({rounds}, x -> x.low < x.high), x -> transform(
        sequence({shard_of('x.low')}, {shard_of('(x.high - 1)')}), s -> named_struct(
            'shard', cast(s AS int),
            'first', greatest(x.low, {first_word('s')}) - x.low,
            'stop', least(x.high, {first_word('s + 1')}) - x.low))))"""
    found = found.withColumn("pieces", F.expr(pieces))
    return found.select(
        F.col("id").alias(key), "text_key", F.when(~F.col("unnamed"), F.col("name")).alias("source"), "size", "source_size",
        "target", F.expr("aggregate(pieces, 0L, (n, p) -> n + p.stop - p.first)").alias("taken"), "pieces")


def mixed_texts(documents: DataFrame, mixed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(shard, source, key, text): the pieces that ``mix`` took, with the blanks behind their words."""
    named = mixed.where(F.size("pieces") > 0).select(
        F.col(key).alias("_id"), F.col("text_key").alias("_text_key"), F.col("source").alias("_source"), "pieces")
    # Repeated rows of a document hold the same text, so all their pieces are cut from one copy.
    taken = kept(named.groupBy("_id", "_text_key").agg(F.first("_source").alias("_source"),
                                                       F.flatten(F.collect_list("pieces")).alias("_pieces")))
    texts = documents.select(F.col(key).alias("_own"), text_key(F.col(text)).alias("_key"), F.col(text).alias("_text"))
    words = F.regexp_extract_all("_text", F.lit(f"[^{BLANKS}]+[{BLANKS}]*"), F.lit(0))
    return join_measured(texts, taken, [F.col("_own").eqNullSafe(F.col("_id")), F.col("_key") == F.col("_text_key")]) \
        .dropDuplicates(["_own", "_key"]).withColumn("_words", words) \
        .select("_id", "_source", "_words", F.explode("_pieces").alias("_piece")) \
        .select(F.col("_piece.shard").alias("shard"), F.col("_source").alias("source"), F.col("_id").alias(key),
                F.array_join(F.slice("_words", F.col("_piece.first").cast("int") + 1,
                                     (F.col("_piece.stop") - F.col("_piece.first")).cast("int")), "").alias("text"))
