"""Jobs that correct stored tables: from an export, from status changes, by repairing rejected orders, by unifying cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import changes, places, quality, repair
from shopledger.operators.keys import number_rows
from shopledger.plans.write_jobs import load_order_drops, open_store, write_side
from shopledger.sources.store import TableStore
from shopledger.sources.tables import ShopData

ORDER_CHANGES = "id bigint, change string, customer_id bigint, amount decimal(10,2), order_date date, old_status string, " \
                "new_status string"


def sync_orders(spark: SparkSession, store: TableStore, export: DataFrame) -> DataFrame:
    """Make the stored orders equal to a new full export (one row per id); returns every order that differed.

    Nothing is committed if nothing differs.  The changes are kept in the
    store next to the tables they led to.
    """
    snap = store.snapshot()
    folder = write_side(store, "changes/orders", changes.order_changes(store.orders(snap), export))
    found = spark.read.schema(ORDER_CHANGES).parquet(folder)
    if not found.isEmpty():
        new = store.write_folder("orders", changes.apply_order_changes(store.orders(snap), found))
        store.commit(replace={"orders": [new]}, order_high=found.agg(F.max("id")).first()[0],
                     sides={"changes/orders": [folder]}, note="sync orders", base=snap)
    return found


def apply_status_changes(spark: SparkSession, store: TableStore, feed: DataFrame) -> DataFrame:
    """Give stored orders the status of their latest valid change; returns the order table.

    ``feed`` holds (seq, order_id, status, received_at), one row per seq.
    Changes that name an unknown order or label are stored with the rules they
    break, under ``rejected/status_changes``.
    """
    snap = store.snapshot()
    orders = store.orders(snap)
    rejected = write_side(store, "rejected/status_changes", changes.invalid_status_changes(feed, orders))
    new = store.write_folder("orders", changes.with_statuses(orders, changes.latest_statuses(feed)))
    return store.orders(store.commit(replace={"orders": [new]}, sides={"rejected/status_changes": [rejected]},
                                     note="status changes", base=snap))


def repair_rejected_orders(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Recover orders of drops that failed to load, row by row; returns every row of those drops.

    Known writing variants are repaired (surrounding spaces, upper case,
    D.M.YYYY, decimal commas).  Rows that then pass all rules are appended,
    numbered in (batch_id, seq) order after the last order.  The others go to
    ``quarantine/order_batch`` with the rules they still break.
    """
    store = open_store(spark, data_dir, store_root)
    feed = ShopData(spark, data_dir).feed("order_batch")
    load_order_drops(spark, store, feed)
    snap = store.snapshot()
    failed = store.side("rejected/order_batch", "batch_id bigint, seq bigint, rules array<string>", snap)
    # One row per rejected drop.
    rows = feed.join(failed.select("batch_id").distinct(), "batch_id", "left_semi")
    judged = write_side(store, "repaired/order_batch", quality.order_batch_rules(repair.repaired_orders(rows), store.customers(snap))
                        .select("seq", "batch_id", F.col("customer_key").alias("customer_id"), F.col("amount_value").alias("amount"),
                                "status", F.col("order_day").alias("order_date"), "rules"))
    ruled = spark.read.parquet(judged)
    loaded = write_side(store, "receipts/repaired_orders",
                        number_rows(ruled.where(F.size("rules") == 0), ["batch_id", "seq"], snap.order_high))
    quarantined = write_side(store, "quarantine/order_batch", ruled.where(F.size("rules") > 0).select("seq", "batch_id", "rules"))
    receipt = spark.read.parquet(loaded)
    store.commit(append={"orders": [loaded]}, order_high=receipt.agg(F.max("id")).first()[0],
                 sides={"receipts/repaired_orders": [loaded], "quarantine/order_batch": [quarantined]},
                 note="repair rejected orders", base=snap)
    columns = ["seq", "batch_id", "id", "customer_id", "amount", "status", "order_date", "rules"]
    return receipt.select(columns).unionByName(spark.read.parquet(quarantined), allowMissingColumns=True)


def unify_city_spellings(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Give every place one label in the stored customers; returns all spellings with their labels."""
    store = open_store(spark, data_dir, store_root)
    snap = store.snapshot()
    folder = write_side(store, "cities", places.city_spellings(store.customers(snap)))
    spellings = spark.read.parquet(folder)
    new = store.write_folder("customers", places.with_unified_cities(store.customers(snap), spellings))
    store.commit(replace={"customers": [new]}, sides={"cities": [folder]}, note="unify cities", base=snap)
    return spellings
