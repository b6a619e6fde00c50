"""Jobs that change the stored tables: loads, new orders, sign-ups, deletes, resets.

Every job works on a ``TableStore``.  Without ``store_root`` it creates a
new store below the session's shared checkpoint folder whose first version
is the exported snapshot in ``data_dir`` (taken in place, read with one row
per id), so each run starts from that snapshot.  Every job validates
everything first, writes new folders, and only then commits; it returns the
rows it wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import ingest, keys, quality
from shopledger.schemas import DEFAULT_CLOCK, STATUS_LABELS, TABLES
from shopledger.session import numbered_folders, scratch_folder
from shopledger.sources.store import TableStore
from shopledger.sources.tables import ShopData, check_file_schema, table_path


class RejectedLoad(ValueError):
    """A load that must not change the tables; carries a sample of its violations."""


def clock_column(clock: str = DEFAULT_CLOCK):
    """The job clock as a literal: read once, so every row and table agrees."""
    return F.lit(clock).cast("timestamp_ntz")


def open_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> TableStore:
    """The store at ``store_root``, created from the data folder's tables if it is new.

    The data folder's stored tables become the store's first version in
    place; they must not change while the store is in use.
    """
    root = store_root or scratch_folder(spark, "shop-store")
    store = TableStore(spark, root)
    if store.snapshot() is None:
        # Check the exported files' schemas, then take them in place as the first version.
        for name in ("shop_customers", "shop_orders"):
            check_file_schema(spark, table_path(data_dir, name), TABLES[name])
        TableStore.create(spark, root, table_path(data_dir, "shop_customers"), table_path(data_dir, "shop_orders"))
    return store


def write_side(store: TableStore, kind: str, df: DataFrame) -> str:
    """Write a side output (receipts, rejections) to a new folder; it counts once committed."""
    folder = f"{store.root}/{kind}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def _side(spark: SparkSession, store: TableStore, kind: str, df: DataFrame) -> tuple[str, DataFrame]:
    folder = write_side(store, kind, df)
    return folder, spark.read.parquet(folder)


def _drop_ids(*frames: DataFrame) -> list[int]:
    """Distinct batch ids of the given rows, in one job: one number per daily drop."""
    ids = frames[0].select("batch_id")
    for df in frames[1:]:
        ids = ids.union(df.select("batch_id"))
    return sorted(r["batch_id"] for r in ids.distinct().collect())


def _pending(feed: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Feed rows of drops not yet committed, so a restarted load skips finished drops."""
    return feed.join(store.committed_drops(name), "batch_id", "left_anti")


def load_customer_drops(spark: SparkSession, store: TableStore, customer_batch: DataFrame,
                        clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Append accepted customer drops; record every judged drop.  Returns the appended rows."""
    snap = store.snapshot()
    feed = _pending(customer_batch, store, "customer_batch")
    result = ingest.load_customers(feed, snap.customer_high, clock_column(clock))
    # The receipt folder is also the table's new folder: table reads take only the table's columns.
    rf, receipt = _side(spark, store, "receipts/customer_batch", result.accepted)
    xf, rejected = _side(spark, store, "rejected/customer_batch", result.rejected)
    result.release()
    high = receipt.agg(F.max("id")).first()[0]
    store.commit(append={"customers": [rf]}, customer_high=high,
                 drops={"customer_batch": _drop_ids(receipt, rejected)},
                 sides={"receipts/customer_batch": [rf], "rejected/customer_batch": [xf]},
                 note="load customers", base=snap)
    return receipt


def load_order_drops(spark: SparkSession, store: TableStore, order_batch: DataFrame,
                     batch_ids: list[int] | None = None, fail_before_commit: bool = False) -> DataFrame:
    """Append accepted raw-order drops (all pending ones, or ``batch_ids``); returns the appended rows.

    ``fail_before_commit`` is for recovery drills: everything is written but
    nothing committed, exactly as if the job had stopped at that point.
    """
    snap = store.snapshot()
    feed = _pending(order_batch, store, "order_batch")
    if batch_ids is not None:
        feed = feed.where(F.col("batch_id").isin(*batch_ids))
    result = ingest.load_orders(feed, store.customers(snap), snap.order_high)
    # The receipt folder is also the table's new folder: table reads take only the table's columns.
    rf, receipt = _side(spark, store, "receipts/order_batch", result.accepted)
    xf, rejected = _side(spark, store, "rejected/order_batch", result.rejected)
    result.release()
    if fail_before_commit:
        raise RuntimeError("stopped before commit")
    high = receipt.agg(F.max("id")).first()[0]
    judged = batch_ids if batch_ids is not None else _drop_ids(receipt, rejected)
    store.commit(append={"orders": [rf]}, order_high=high, drops={"order_batch": judged},
                 sides={"receipts/order_batch": [rf], "rejected/order_batch": [xf]},
                 note="load orders", base=snap)
    return receipt


def committed_receipts(store: TableStore, feed: str, schema: str) -> DataFrame:
    """Rows appended by every committed load of a feed; uncommitted attempts are not listed."""
    return store.side(f"receipts/{feed}", schema)


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, id): each distinct customer request numbered after the largest stored customer id."""
    d = ShopData(spark, data_dir)
    high = d.raw("shop_customers").agg(F.max("id")).first()[0] or 0
    return keys.assign_ids(d.raw("customer_batch"), high)


def load_customers(spark: SparkSession, data_dir: str, store_root: str | None = None,
                   clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Append each clean daily drop of new customers, with consecutive ids."""
    store = open_store(spark, data_dir, store_root)
    return load_customer_drops(spark, store, ShopData(spark, data_dir).feed("customer_batch"), clock)


def load_orders(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Append each clean daily drop of raw orders after type, range, label, date and key checks."""
    store = open_store(spark, data_dir, store_root)
    return load_order_drops(spark, store, ShopData(spark, data_dir).feed("order_batch"))


ORDER_RECEIPT = "seq bigint, batch_id bigint, id bigint, customer_id bigint, amount decimal(10,2), " \
                "status string, order_date date"


def restartable_order_load(spark: SparkSession, data_dir: str, store_root: str | None = None,
                           drops_per_commit: int = 64, stop_after_commits: int | None = None) -> DataFrame:
    """Load raw-order drops in batch_id order, a few drops per atomic commit.

    All pending drops are judged, numbered and written at once, in one folder
    per commit; then the commits follow in order.  A run may stop anywhere:
    data written without a commit stays invisible, and a restart reads the
    log, skips committed drops and continues with the same ids.
    ``stop_after_commits`` stops early, as a stopped run would.
    """
    store = open_store(spark, data_dir, store_root)
    snap = store.snapshot()
    feed = _pending(ShopData(spark, data_dir).feed("order_batch"), store, "order_batch")
    pending = _drop_ids(feed)
    groups = [pending[i:i + drops_per_commit] for i in range(0, len(pending), drops_per_commit)][:stop_after_commits]
    if groups:
        turns = F.broadcast(spark.createDataFrame([(drop, turn) for turn, drops in enumerate(groups) for drop in drops],
                                                  "batch_id bigint, turn int"))
        result = ingest.load_orders(feed.join(turns.select("batch_id"), "batch_id", "left_semi"), store.customers(snap), snap.order_high)
        folders, highs = {}, {}
        for kind, rows in (("receipts/order_batch", result.accepted), ("rejected/order_batch", result.rejected)):
            folders[kind] = f"{store.root}/{kind}/{uuid.uuid4().hex}"
            # Sorted by commit, so that each task writes few files.
            rows.join(turns, "batch_id").repartitionByRange("turn", "seq").write.partitionBy("turn").parquet(folders[kind])
        result.release()
        written = {kind: set(numbered_folders(spark, folder, "turn")) for kind, folder in folders.items()}
        if written["receipts/order_batch"]:
            highs = dict(spark.read.parquet(folders["receipts/order_batch"]).groupBy("turn").agg(F.max("id")).collect())
        for turn, drops in enumerate(groups):
            new = {kind: [f"{folder}/turn={turn}"] for kind, folder in folders.items() if turn in written[kind]}
            snap = store.commit(append={"orders": new.get("receipts/order_batch", [])}, order_high=highs.get(turn),
                                drops={"order_batch": drops}, sides=new, note="load orders", base=snap)
    return committed_receipts(store, "order_batch", ORDER_RECEIPT)


def add_orders(spark: SparkSession, data_dir: str, store_root: str | None = None,
               clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Turn single order requests into pending orders dated today; each succeeds or fails alone."""
    store = open_store(spark, data_dir, store_root)
    return add_order_requests(spark, store, ShopData(spark, data_dir).feed("order_requests"), clock)


def add_order_requests(spark: SparkSession, store: TableStore, requests: DataFrame,
                       clock: str = DEFAULT_CLOCK, feed_name: str | None = None) -> DataFrame:
    """Add each valid request as an order; with ``feed_name``, record the requests' drops."""
    snap = store.snapshot()
    result = ingest.add_orders(requests, store.customers(snap), snap.order_high, clock_column(clock))
    rf, receipt = _side(spark, store, "receipts/order_requests", result.accepted)
    xf = write_side(store, "rejected/order_requests", result.rejected)
    result.release()
    high = receipt.agg(F.max("id")).first()[0]
    store.commit(append={"orders": [rf]}, order_high=high, drops={feed_name: _drop_ids(requests)} if feed_name else None,
                 sides={"receipts/order_requests": [rf], "rejected/order_requests": [xf]},
                 note="add orders", base=snap)
    return receipt


def new_order_notices(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      clock: str = DEFAULT_CLOCK) -> DataFrame:
    """For each added order, its new id and the customer's display name."""
    store = open_store(spark, data_dir, store_root)
    added = add_order_requests(spark, store, ShopData(spark, data_dir).feed("order_requests"), clock)
    return ingest.new_order_notices(added, store.customers())


def onboard_signups(spark: SparkSession, store: TableStore, signups: DataFrame, clock: str = DEFAULT_CLOCK,
                    order_by: list[str] | None = None, feed_name: str | None = None) -> DataFrame:
    """Onboard sign-ups, numbered in ``order_by`` order; with ``feed_name``, record their drops."""
    snap = store.snapshot()
    result = ingest.onboard_customers(signups, snap.customer_high, snap.order_high, clock_column(clock),
                                      order_by=order_by or ["seq"])
    rf, receipt = _side(spark, store, "receipts/signup_batch", result.accepted)
    xf = write_side(store, "rejected/signup_batch", result.rejected)
    result.release()
    new_customers, new_orders = ingest.signup_tables(receipt)
    # Customers are written before their orders, and both become visible in one commit.
    cf = store.write_folder("customers", new_customers)
    of = store.write_folder("orders", new_orders)
    highs = receipt.agg(F.max("customer_id"), F.max("order_id")).first()
    drops = {feed_name: _drop_ids(signups)} if feed_name else None
    store.commit(append={"customers": [cf], "orders": [of]}, customer_high=highs[0], order_high=highs[1],
                 drops=drops, sides={"receipts/signup_batch": [rf], "rejected/signup_batch": [xf]},
                 note="onboard sign-ups", base=snap)
    return receipt


def onboard_customers(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      clock: str = DEFAULT_CLOCK) -> DataFrame:
    """A new customer and first pending order for each valid sign-up."""
    store = open_store(spark, data_dir, store_root)
    receipt = onboard_signups(spark, store, ShopData(spark, data_dir).feed("signup_batch"), clock)
    return receipt.select("seq", "customer_id", "order_id", "first_name", "middle_name", "last_name", "city",
                          "amount", "status", "order_date")


def returning_ids(spark: SparkSession, data_dir: str, store_root: str | None = None,
                  clock: str = DEFAULT_CLOCK) -> DataFrame:
    """For each accepted sign-up, the customer id and order id it received."""
    return onboard_customers(spark, data_dir, store_root, clock).select("seq", "customer_id", "order_id")


def delete_customers(spark: SparkSession, store: TableStore, deletions: DataFrame,
                     rewrite: bool = True, feed_name: str | None = None) -> DataFrame:
    """Remove requested customers and their orders from both tables in one commit.

    With ``rewrite`` both tables are written anew without them.  Without it
    only the deleted ids are written and readers leave those rows out: on a
    very large order table this avoids rewriting the orders of every other
    customer, until ``TableStore.compact`` folds the deletions in.  Either
    way, high-water ids are carried over, so deleted ids are never handed
    out again.  With ``feed_name`` the requests' ``batch_id`` are recorded as
    applied drops.
    """
    snap = store.snapshot()
    result = ingest.delete_customers_cascade(deletions, store.customers(snap), store.orders(snap))
    rf, report = _side(spark, store, "receipts/customer_deletions", result.report)
    sides = {"receipts/customer_deletions": [rf]}
    drops = {feed_name: _drop_ids(deletions)} if feed_name else None
    if not rewrite:
        store.mark_deleted(report.select("customer_id"), sides=sides, drops=drops, base=snap)
        return report
    cf = store.write_folder("customers", result.customers)
    of = store.write_folder("orders", result.orders)
    store.commit(replace={"customers": [cf], "orders": [of]}, sides=sides, clear_deleted=True,
                 drops=drops, note="delete customers", base=snap)
    return report


def delete_customers_cascade(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Delete requested customers with all their orders from both tables together."""
    store = open_store(spark, data_dir, store_root)
    return delete_customers(spark, store, ShopData(spark, data_dir).raw("customer_deletions"))


def reset_store(spark: SparkSession, store: TableStore, customer_list: DataFrame, order_list: DataFrame,
                clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Replace both tables with renumbered lists, or change nothing if any row breaks a rule."""
    snap = store.snapshot()
    result = ingest.reset_tables(customer_list, order_list, clock_column(clock))
    sample = result.violations.limit(20).collect()
    if sample:
        raise RejectedLoad(f"reset rejected; first violations: {[tuple(r) for r in sample]}")
    cf = store.write_folder("customers", result.customers)
    of = store.write_folder("orders", result.orders)
    # Ids restart: the next customer and order ids follow the renumbered lists.
    n, m = spark.read.parquet(cf).count(), spark.read.parquet(of).count()
    # Deleted-id files named the old numbering; the new tables need none of them.
    new = store.commit(replace={"customers": [cf], "orders": [of]}, customer_high=n, order_high=m,
                       restart_ids=True, clear_deleted=True, note="reset", base=snap)
    return store.orders(new)


def reset_tables(spark: SparkSession, data_dir: str, store_root: str | None = None,
                 clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Full refresh from the stored tables as lists: renumber customers and orders from 1.

    The customer list is the distinct stored customers in id order; the order
    list is the distinct stored orders of known customers with one of the
    four labels, in id order.  Returns the new order table, or nothing if a
    row broke a rule (the old tables stay as they were).
    """
    store = open_store(spark, data_dir, store_root)
    snap = store.snapshot()
    customers = store.customers(snap)
    customer_list = customers.select(F.col("id").alias("seq"), "first_name", "middle_name", "last_name", "city")
    # Known ids are kept first, so that the join can be split where a customer has very many orders.
    orders = quality.with_known_customer(store.orders(snap).where(F.col("status").isin(*STATUS_LABELS)), "customer_id", customers) \
        .where("known")
    order_list = orders.select(F.col("id").alias("seq"), F.col("customer_id").alias("customer_seq"),
                               "amount", "status", "order_date")
    try:
        return reset_store(spark, store, customer_list, order_list, clock)
    except RejectedLoad:
        return spark.createDataFrame([], "id bigint, customer_id bigint, amount decimal(10,2), status string, "
                                         "order_date date")
