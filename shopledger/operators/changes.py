"""Bringing a stored order table up to date: from a newer full export, or from a feed of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.quality import FOREIGN_KEY, NOT_NULL, STATUS, tagged_rules
from shopledger.schemas import ORDERS, STATUS_LABELS
from shopledger.session import materialised

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def order_changes(copy: DataFrame, export: DataFrame) -> DataFrame:
    """Orders that differ between an older copy and a newer export, both with one row per id.

    Columns: id, change, customer_id, amount, order_date, old_status,
    new_status.  ``change`` is 'insert' for orders that only the export has,
    'delete' for those that only the copy has, else 'update'.  Values come from
    the export, for deletes from the copy.  Text is compared exactly; NULL
    equals NULL.
    """
    columns = [c for c in ORDERS.fieldNames() if c != "id"]
    old = copy.select("id", F.struct(*columns).alias("old"))
    new = export.select("id", F.struct(*columns).alias("new"))
    change = F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE).otherwise(UPDATE)
    row = F.coalesce("new", "old")
    return old.join(new, "id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change.alias("change"), *[row[c].alias(c) for c in ("customer_id", "amount", "order_date")],
        F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"))


def apply_order_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """The copy after ``order_changes``."""
    written = changes.where(F.col("change") != DELETE).withColumnRenamed("new_status", "status")
    return copy.join(changes.select("id"), "id", "left_anti").select(*ORDERS.fieldNames()) \
        .unionByName(written.select(*ORDERS.fieldNames()))


def latest_statuses(changes: DataFrame) -> DataFrame:
    """(id, new_status): the label that each order has after its changes (order_id, status, received_at, seq).

    The latest change wins, of equally late ones that with the larger seq, in
    whatever order they arrive.  Changes to an unknown label don't count, so
    they never hide an earlier valid one.  Each task sends one row per order
    at most, however often an order changes.
    """
    return changes.where(F.col("order_id").isNotNull() & F.col("status").isin(*STATUS_LABELS)).groupBy("order_id").agg(
        F.max_by("status", F.struct("received_at", "seq")).alias("new_status")).withColumnRenamed("order_id", "id")


def with_statuses(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders with the labels of ``latest_statuses``; nothing else changes."""
    return orders.join(latest, "id", "left").withColumn("status", F.coalesce("new_status", "status")) \
        .select(*ORDERS.fieldNames())


def invalid_status_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """(seq, order_id, status, rules): changes that name no stored order or no label of the shop."""
    # Only ids that changes name are looked up, and they are kept, so that an order with very many changes can be split.
    named = changes.select(F.col("order_id").alias("id")).distinct()
    known = materialised(orders.select("id").join(named, "id", "left_semi")).select(F.col("id").alias("_id"))
    judged = changes.join(known, F.col("order_id") == F.col("_id"), "left")
    c = F.col
    return judged.select("seq", "order_id", "status", tagged_rules({
        NOT_NULL: c("order_id").isNull() | c("status").isNull(),
        STATUS: ~c("status").isin(*STATUS_LABELS),
        FOREIGN_KEY: c("order_id").isNotNull() & c("_id").isNull(),
    }).alias("rules")).where(F.size("rules") > 0)
