"""Streaming loads, reports and dedupe over the shop's feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger.functions import parsing as P
from shopledger.functions.columns import city_label
from shopledger.operators import reports
from shopledger.plans import write_jobs
from shopledger.schemas import (CUSTOMER_BATCH, CUSTOMER_DELETIONS, DEFAULT_CLOCK, MONEY_TYPE, ORDER_BATCH,
                                ORDER_REQUESTS, SIGNUP_BATCH)
from shopledger.session import path_exists
from shopledger.sources.report_table import ReportTable
from shopledger.sources.store import TableStore


def _read_landing(spark: SparkSession, landing_dir: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(landing_dir)


def _start(df: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).start()


# ---------------------------------------------------------------------------
# Order drops: load, and keep the status and city reports current
# ---------------------------------------------------------------------------

STATUS_KEY = "status"
CITY_KEY = "city"


class OrderIngest:
    """Loads raw-order drops from a stream into a store and keeps two reports current.

    Each report version is numbered by the store commit it reflects.  Every
    micro-batch first loads its pending drops, then brings each report up to
    the store's newest commit from the receipts committed since the report's
    version; so a stop between a load's commit and the report update is made
    good by the next micro-batch, and no receipt is counted twice.
    """

    def __init__(self, spark: SparkSession, store: TableStore, report_root: str):
        self.spark = spark
        self.store = store
        self.status_table = ReportTable(spark, f"{report_root}/status_report", key=STATUS_KEY)
        self.city_table = ReportTable(spark, f"{report_root}/city_report", key=CITY_KEY)

    def start_reports(self) -> None:
        """Base reports over the stored tables, written once before the stream starts."""
        snap = self.store.snapshot()
        customers, orders = self.store.customers(snap), self.store.orders(snap)
        if self.status_table.latest_version() is None:
            self.status_table.write_base(reports.status_report(orders), version=snap.version)
        if self.city_table.latest_version() is None:
            self.city_table.write_base(reports.city_report(customers, orders), version=snap.version)

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        feed = batch.dropDuplicates(["seq"])
        pending = feed.join(self.store.committed_drops("order_batch"), "batch_id", "left_anti")
        if not pending.isEmpty():
            write_jobs.load_order_drops(self.spark, self.store, pending)
        self.catch_up()

    def catch_up(self) -> None:
        """Bring both reports to the store's newest commit."""
        snap = self.store.snapshot()
        for table, update in ((self.status_table, self._status_update), (self.city_table, self._city_update)):
            reflected = table.latest_version()
            if reflected is None or reflected >= snap.version:
                continue
            before = self.store.snapshot(reflected)
            seen = set(before.sides.get("receipts/order_batch", [])) if before else set()
            new = [f for f in snap.sides.get("receipts/order_batch", []) if f not in seen]
            added = (self.spark.read.schema(write_jobs.ORDER_RECEIPT).parquet(*new) if new
                     else self.spark.createDataFrame([], write_jobs.ORDER_RECEIPT))
            table.upsert(update(added, table), version=snap.version)

    def _status_update(self, added: DataFrame, table: ReportTable) -> DataFrame:
        # Deltas are one row per status.
        delta = added.groupBy("status").agg(F.sum("amount").alias("d_rev"), F.count(F.lit(1)).alias("d_n"))
        return (delta.join(table.read(), "status", "left")
                .select("status",
                        (F.coalesce("status_revenue", F.lit(0)) + F.col("d_rev")).cast(MONEY_TYPE)
                        .alias("status_revenue"),
                        (F.coalesce("status_orders", F.lit(0)) + F.col("d_n")).cast("bigint")
                        .alias("status_orders")))

    def _city_update(self, added: DataFrame, table: ReportTable) -> DataFrame:
        # Completed orders are reduced per customer, then per city label.
        customers = self.store.customers().select(F.col("id").alias("customer_id"),
                                                  city_label("city").alias("city"))
        done = added.where(reports.is_completed("status")).groupBy("customer_id").agg(
            F.sum("amount").alias("rev"), F.count(F.lit(1)).alias("n"))
        delta = done.join(customers, "customer_id").groupBy("city").agg(
            F.sum("rev").alias("d_rev"), F.sum("n").alias("d_n"))
        return (delta.join(table.read(), "city", "left")
                .select("city",
                        (F.coalesce("city_orders", F.lit(0)) + F.col("d_n")).cast("bigint").alias("city_orders"),
                        (F.coalesce("city_revenue", F.lit(0)) + F.col("d_rev")).cast(MONEY_TYPE)
                        .alias("city_revenue")))

    def start(self, landing_dir: str, checkpoint: str) -> StreamingQuery:
        self.start_reports()
        return _start(_read_landing(self.spark, landing_dir, ORDER_BATCH), self.apply, checkpoint)


def order_receipts(store: TableStore) -> DataFrame:
    """Rows appended by every committed order drop of the stream."""
    return write_jobs.committed_receipts(store, "order_batch", write_jobs.ORDER_RECEIPT)


# ---------------------------------------------------------------------------
# Customer drops and sign-ups
# ---------------------------------------------------------------------------

CUSTOMER_RECEIPT = ("seq bigint, batch_id bigint, id bigint, first_name string, middle_name string, "
                    "last_name string, city string, created_at timestamp_ntz")


def start_customer_load(spark: SparkSession, store: TableStore, landing_dir: str, checkpoint: str,
                        clock: str = DEFAULT_CLOCK) -> StreamingQuery:
    """Load customer drops as they land, all-or-nothing per drop, ids consecutive across the stream."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        feed = batch.dropDuplicates(["seq"])
        if not feed.join(store.committed_drops("customer_batch"), "batch_id", "left_anti").isEmpty():
            write_jobs.load_customer_drops(spark, store, feed, clock)

    return _start(_read_landing(spark, landing_dir, CUSTOMER_BATCH), apply, checkpoint)


def customer_receipts(store: TableStore) -> DataFrame:
    """Rows appended by every committed customer drop."""
    return write_jobs.committed_receipts(store, "customer_batch", CUSTOMER_RECEIPT)


SIGNUP_RECEIPT = ("seq bigint, batch_id bigint, customer_id bigint, order_id bigint, first_name string, "
                  "middle_name string, last_name string, city string, amount decimal(10,2), status string, "
                  "order_date date, created_at timestamp_ntz")


def start_signup_onboarding(spark: SparkSession, store: TableStore, landing_dir: str, checkpoint: str,
                            clock: str = DEFAULT_CLOCK) -> StreamingQuery:
    """Onboard sign-ups as their drops land: a customer and a first order for each valid one.

    Ids continue across micro-batches in (batch_id, seq) order.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        feed = batch.dropDuplicates(["seq"]).join(store.committed_drops("signup_batch"), "batch_id", "left_anti")
        if feed.isEmpty():
            return
        write_jobs.onboard_signups(spark, store, feed, clock, order_by=["batch_id", "seq"], feed_name="signup_batch")

    return _start(_read_landing(spark, landing_dir, SIGNUP_BATCH), apply, checkpoint)


def signup_receipts(store: TableStore) -> DataFrame:
    """(seq, customer_id, order_id, amount, status, order_date) for every onboarded sign-up."""
    return store.side("receipts/signup_batch", SIGNUP_RECEIPT).select(
        "seq", "customer_id", "order_id", "amount", "status", "order_date")


# ---------------------------------------------------------------------------
# Deletions
# ---------------------------------------------------------------------------

DELETION_REPORT = "customer_id bigint, found boolean, orders_deleted bigint"


#: The tables are rewritten once so many folders of deleted ids have gathered.
COMPACT_AFTER = 50


def start_deletion_cascade(spark: SparkSession, store: TableStore, landing_dir: str, checkpoint: str,
                           compact_after: int = COMPACT_AFTER) -> StreamingQuery:
    """Apply deletion requests as they land, removing each customer and their orders together.

    A micro-batch only records the deleted ids; the tables are rewritten
    without them after every ``compact_after`` micro-batches.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        # Requests already reported were applied by an earlier micro-batch: a
        # repeated request deletes nothing more.
        done = deletion_report(store).select("customer_id")
        write_jobs.delete_customers(spark, store, batch.join(done, "customer_id", "left_anti"), rewrite=False)
        if len(store.snapshot().deleted) >= compact_after:
            store.compact()

    return _start(_read_landing(spark, landing_dir, CUSTOMER_DELETIONS), apply, checkpoint)


def deletion_report(store: TableStore) -> DataFrame:
    """(customer_id, found, orders_deleted) for every customer deleted so far."""
    return store.side("receipts/customer_deletions", DELETION_REPORT)


# ---------------------------------------------------------------------------
# Redelivered requests, and daily revenue with a watermark
# ---------------------------------------------------------------------------

#: Consecutive drops whose requests are stored in one folder.
DROPS_PER_FOLDER = 64


def start_request_dedup(spark: SparkSession, landing_dir: str, out: str, checkpoint: str) -> StreamingQuery:
    """Write each distinct order request once, as requests land, however late its copies come.

    Copies share seq and drop number.  The output is partitioned by spans of
    drops, so new requests are only compared with what is stored of their own
    spans, and many small drops don't become as many small files.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        new = batch.dropDuplicates(["seq"]).withColumn("span", F.expr(f"batch_id div {DROPS_PER_FOLDER}"))
        if path_exists(spark, out):
            spans = new.select("span").distinct()
            stored = spark.read.schema("seq bigint, span bigint").parquet(out).join(spans, "span", "left_semi").select("seq")
            new = new.join(stored, "seq", "left_anti")
        # In the order of drops, so that each task writes to few folders.
        new.select(*batch.columns, "span").repartitionByRange("batch_id", "seq").write.mode("append").partitionBy("span").parquet(out)

    return _start(_read_landing(spark, landing_dir, ORDER_REQUESTS), apply, checkpoint)


def read_requests(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ORDER_REQUESTS).parquet(out).select(*ORDER_REQUESTS.fieldNames())


def daily_revenue_with_watermark(stream: DataFrame, lag_days: int = 7) -> DataFrame:
    """Revenue per order date over raw orders, each day closed ``lag_days`` after the newest order date.

    Redelivered copies count once.  Only rows whose date and amount parse count.  Rows dated after the day
    they arrive are left out: an order dated in the future would move the
    watermark past every day still open.  A row whose day is already closed
    when it arrives is dropped by the watermark.
    """
    parsed = stream.select("seq", P.date_from_text("order_date").alias("order_date"),
                           P.amount_from_text("amount").alias("amount"), "received_at")
    events = parsed.where(F.col("order_date").isNotNull() & F.col("amount").isNotNull()
                          & (F.col("order_date") <= F.to_date("received_at")))
    events = events.withColumn("event_time", F.col("order_date").cast("timestamp"))
    # Copies share their order date, so state for a seq goes when its day is closed.
    return (events.withWatermark("event_time", f"{lag_days} days").dropDuplicates(["seq", "event_time"])
            .groupBy(F.window("event_time", "1 day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY_TYPE).alias("revenue"))
            .select(F.to_date(F.col("window.start")).alias("order_date"), "orders", "revenue"))


DAILY = "order_date date, orders bigint, revenue decimal(20,2)"


def start_daily_revenue(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                        lag_days: int = 7) -> StreamingQuery:
    """Write each closed day's revenue once to a Parquet sink, as raw orders land."""
    daily = daily_revenue_with_watermark(_read_landing(spark, landing_dir, ORDER_BATCH), lag_days)
    return (daily.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def read_daily(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(DAILY).parquet(out)


# ---------------------------------------------------------------------------
# Order requests of customers who soon afterwards ask to be deleted
# ---------------------------------------------------------------------------

PAIRS = "request_seq bigint, deletion_seq bigint, customer_id bigint, amount double, received_at timestamp_ntz, requested_at timestamp_ntz"


def requests_before_deletion(requests: DataFrame, deletions: DataFrame, days: int = 90, lag_days: int = 7) -> DataFrame:
    """Each order request with each deletion request of its customer at the same time or up to ``days`` days later.

    Works on streams and tables.  Either stream may run ahead: the watermark
    follows the slower one.  A row that comes more than ``lag_days`` days
    after newer ones of both streams may be left out.  A request is held until
    no deletion can match it any more, redelivered copies as long as a copy
    could still come.
    """
    asked = requests.where("customer_id IS NOT NULL") \
        .select(F.col("seq").alias("request_seq"), "customer_id", "amount", "received_at", F.col("received_at").cast("timestamp").alias("asked")) \
        .withWatermark("asked", f"{lag_days} days").dropDuplicates(["request_seq", "asked"])
    left = deletions.where("customer_id IS NOT NULL") \
        .select(F.col("seq").alias("deletion_seq"), F.col("customer_id").alias("leaver"), "requested_at",
                F.col("requested_at").cast("timestamp").alias("left")).withWatermark("left", f"{lag_days} days")
    # The exact limits are on wall-clock times; those on event times only bound the state, with room for a change of clocks.
    return asked.join(left, F.expr(f"""customer_id = leaver AND received_at <= requested_at
        AND received_at >= requested_at - INTERVAL {int(days) * 24} HOURS
        AND asked <= left + INTERVAL 2 HOURS AND asked >= left - INTERVAL {int(days) * 24 + 2} HOURS""")) \
        .select("request_seq", "deletion_seq", "customer_id", "amount", "received_at", "requested_at")


def start_requests_before_deletion(spark: SparkSession, requests_dir: str, deletions_dir: str, out: str, checkpoint: str,
                                   days: int = 90, lag_days: int = 7) -> StreamingQuery:
    """Write each pair once to a Parquet sink, as soon as both its rows have landed."""
    pairs = requests_before_deletion(_read_landing(spark, requests_dir, ORDER_REQUESTS),
                                     _read_landing(spark, deletions_dir, CUSTOMER_DELETIONS), days, lag_days)
    return (pairs.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PAIRS).parquet(out)
