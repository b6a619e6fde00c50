"""Customers beside each other: likely second accounts, and who brings most of the revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.columns import city_label, display_name
from shopledger.operators.keys import number_rows
from shopledger.operators.places import folded_text
from shopledger.operators.reports import customer_revenue

#: Rows of a ranking whose running totals one task works out.
RANKING_BLOCK = 100_000


def _piece_places(edits: int) -> list[tuple[int, int, int]]:
    """(piece, difference in length, shift) under which one of two names holds an unchanged piece of the other.

    Of a name cut into edits + 1 pieces, the first that has fewer changes up
    to its end than pieces is unchanged.  As many changes as pieces stand
    before it, so no more than the others after it.  A shift before the piece
    and the rest of the difference after it each cost at least as many changes.
    """
    return [(piece, longer, shift) for piece in range(edits + 1) for longer in range(-edits, edits + 1)
            for shift in range(-edits, edits + 1) if abs(shift) <= piece and abs(longer - shift) <= edits - piece]


def _piece_key(length: Column, piece: Column, start: Column, size: Column, period: Column) -> Column:
    return F.xxhash64("city", length, piece, F.col("name").substr(start + 1, size), period)


def duplicate_customers(customers: DataFrame, days: int = 30, edits: int = 2) -> DataFrame:
    """(id, duplicate_of, edits): customers with an account of nearly the same name in the same city, opened shortly before.

    Names and cities are compared without case, surrounding spaces and Unicode
    form.  Of several earlier accounts the one with the fewest edits counts,
    then the earliest.  Only customers that share a piece of their name, the
    city and the period are compared, so no city is compared as a whole.
    """
    people = customers.select("id", "created_at", folded_text(display_name()).alias("name"), folded_text(city_label()).alias("city")) \
        .withColumn("period", F.floor(F.unix_date(F.col("created_at").cast("date")) / days))
    pieces, size = edits + 1, F.length("name")

    def cut(length: Column, piece: Column) -> Column:
        return F.floor(length * piece / pieces).cast("int")

    piece = F.col("piece")
    # An earlier account is found from its own period and the next.
    earlier = people.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")) \
        .select("*", F.explode(F.array(F.col("period"), F.col("period") + 1)).alias("seen")) \
        .select(_piece_key(size, piece, cut(size, piece), cut(size, piece + 1) - cut(size, piece), F.col("seen")).alias("key"),
                F.col("id").alias("duplicate_of"), F.col("created_at").alias("opened"), F.col("name").alias("other"), F.col("city").alias("place"))
    places = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("piece", "longer", "shift"), place)]) for place in _piece_places(edits)])
    length = size - F.col("longer")
    start, width = cut(length, piece) + F.col("shift"), cut(length, piece + 1) - cut(length, piece)
    later = people.select("*", F.inline(places)).where((length >= 0) & (start >= 0) & (start + width <= size)) \
        .select("id", "created_at", "name", "city", _piece_key(length, piece, start, width, F.col("period")).alias("key"))
    before = (F.col("opened") < F.col("created_at")) | ((F.col("opened") == F.col("created_at")) & (F.col("duplicate_of") < F.col("id")))
    # Neither side is ever sent to all tasks: the files are small beside the rows that are made from them.
    pairs = later.join(earlier.hint("merge"), "key").where(before & (F.col("city") == F.col("place"))
                                             & (F.col("opened") >= F.col("created_at") - F.expr(f"INTERVAL {int(days)} DAYS")))
    return pairs.withColumn("edits", F.levenshtein("name", "other", edits)).where("edits >= 0") \
        .groupBy("id").agg(F.min(F.struct("edits", "opened", "duplicate_of")).alias("best")) \
        .select("id", "best.duplicate_of", "best.edits")


def customer_abc_classes(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(id, revenue, position, revenue_before, class): customers by revenue, and who brings 80 % (A) and the next 15 % (B) of it.

    Ties go by id.  A customer without revenue is in class C.
    """
    ranked = number_rows(customer_revenue(customers, orders).select("id", "revenue", (-F.col("revenue")).alias("order")),
                         ["order", "id"], id_col="position").withColumn("block", F.expr(f"(position - 1) div {RANKING_BLOCK}"))
    # One row per block: few enough for a single running total.
    blocks = ranked.groupBy("block").agg(F.sum("revenue").alias("sum"))
    totals = blocks.select("block", F.sum("sum").over(Window.orderBy("block")).alias("through"), "sum",
                           F.sum("sum").over(Window.partitionBy()).alias("total"))
    within = F.sum("revenue").over(Window.partitionBy("block").orderBy("position"))
    before = (F.col("through") - F.col("sum") + F.col("within") - F.col("revenue")).cast("decimal(20,2)")
    share = F.col("revenue_before") * 100
    return ranked.withColumn("within", within).join(F.broadcast(totals), "block").withColumn("revenue_before", before).select(
        "id", "revenue", "position", "revenue_before",
        F.when(F.col("revenue") <= 0, "C").when(share < F.col("total") * 80, "A").when(share < F.col("total") * 95, "B")
        .otherwise("C").alias("class"))
