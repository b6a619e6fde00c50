"""The daily entry point: apply every feed's drops in order, then publish the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import ingest, reports
from shopledger.plans import write_jobs
from shopledger.plans.report_jobs import DEFAULT_END, DEFAULT_START
from shopledger.schemas import DEFAULT_CLOCK
from shopledger.session import scratch_folder
from shopledger.sources.store import TableStore
from shopledger.sources.tables import ShopData

#: Rows of a feed are numbered by day first.
BY_DAY = ("day", "batch_id", "seq")


def _pending_by_day(store: TableStore, feed: DataFrame, name: str) -> DataFrame:
    """Rows of drops not yet committed, with the ``day`` their drop was delivered (its latest arrival)."""
    new = feed.join(store.committed_drops(name), "batch_id", "left_anti")
    return new.join(new.groupBy("batch_id").agg(F.max(F.to_date("received_at")).alias("day")), "batch_id")


def _drops(feed: DataFrame) -> list[int]:
    """Distinct drops of a feed: one number per daily drop."""
    return sorted(r["batch_id"] for r in feed.select("batch_id").distinct().collect())


def _numbered_together(parts: list[tuple[DataFrame, str]], high: int) -> tuple[list[DataFrame], int]:
    """Give rows of several feeds common ids after ``high``: day by day, and within a day feed by feed.

    Each part is a feed's rows with a column of ids that count from 1 by day.
    Returns the parts with new ids, and the last id.  One number per day and
    feed reaches the driver.
    """
    counts = [{r["day"]: r["count"] for r in rows.groupBy("day").count().collect()} for rows, _ in parts]
    shifts, own = [[] for _ in parts], [0] * len(parts)
    for day in sorted(set().union(*counts)):
        for part, count in enumerate(counts):
            if day in count:
                shifts[part].append((day, high - own[part]))
                own[part] += count[day]
                high += count[day]
    spark = parts[0][0].sparkSession
    return [rows.join(F.broadcast(spark.createDataFrame(shift, "day date, _shift bigint")), "day")
            .withColumn(column, F.col(column) + F.col("_shift")).drop("_shift")
            for (rows, column), shift in zip(parts, shifts)], high


def _known_periods(customers: DataFrame, deletions: DataFrame) -> DataFrame:
    """(id, known_from, known_until): when each customer (id, day, known_from) can be named by orders.

    A customer goes with the first deletion on a later day than the one they came on.
    """
    asked = deletions.where("customer_id IS NOT NULL").groupBy(F.col("customer_id").alias("_asked")).agg(
        F.collect_set("day").alias("_days"))
    later = F.filter("_days", lambda asked_on: F.col("day").isNull() | (asked_on > F.col("day")))
    return customers.join(asked, customers["id"] == asked["_asked"], "left") \
        .select("id", "known_from", F.array_min(later).alias("known_until"))


def apply_feeds(spark: SparkSession, store: TableStore, data_dir: str, clock: str = DEFAULT_CLOCK) -> None:
    """Apply all pending drops with the result of applying them day by day, in one commit.

    Nothing decides whether a customer is created but their own drop or
    sign-up, so new customers are numbered first.  Then it is known from when
    to when each customer exists, and every order is judged by its own day.
    """
    snap, d, now = store.snapshot(), ShopData(spark, data_dir), write_jobs.clock_column(clock)
    feeds = {name: _pending_by_day(store, d.feed(name), name)
             for name in ("customer_batch", "order_batch", "order_requests", "signup_batch")}
    # A day's deletions are one drop, numbered by the days since 1970.
    deletions = d.raw("customer_deletions").withColumn("day", F.to_date("requested_at")).where("day IS NOT NULL") \
        .withColumn("batch_id", F.unix_date("day").cast("bigint")) \
        .join(store.committed_drops("customer_deletions"), "batch_id", "left_anti")
    drops = {name: found for name, feed in [*feeds.items(), ("customer_deletions", deletions)] if (found := _drops(feed))}
    if not drops:
        return
    sides: dict[str, list[str]] = {}

    def written(kind: str, rows: DataFrame) -> DataFrame:
        sides[kind] = [write_jobs.write_side(store, kind, rows)]
        return spark.read.parquet(*sides[kind])

    loaded = ingest.load_customers(feeds["customer_batch"], 0, now, BY_DAY)
    signed = ingest.onboard_customers(feeds["signup_batch"], 0, 0, now, list(BY_DAY))
    (new_customers, signups), customer_high = _numbered_together(
        [(loaded.accepted, "id"), (signed.accepted, "customer_id")], snap.customer_high)
    new_customers = written("receipts/customer_batch", new_customers)

    no_day = F.lit(None).cast("date")
    stored = store.customers(snap)
    # Sign-ups are a day's last step, so orders can name those customers from the next day on.
    periods = _known_periods(
        stored.select("id", no_day.alias("day"), no_day.alias("known_from"))
        .union(new_customers.select("id", "day", F.col("day").alias("known_from")))
        .union(signups.select("customer_id", "day", F.date_add("day", 1))), deletions)
    ordered = ingest.load_orders(feeds["order_batch"], periods, 0, BY_DAY)
    requested = ingest.add_orders(feeds["order_requests"], periods, 0, now, BY_DAY)
    (batch_orders, request_orders, signups), order_high = _numbered_together(
        [(ordered.accepted, "id"), (requested.accepted, "id"), (signups, "order_id")], snap.order_high)
    new_orders = [written("receipts/order_batch", batch_orders), written("receipts/order_requests", request_orders)]
    signups = written("receipts/signup_batch", signups)
    for name, result in (("customer_batch", loaded), ("order_batch", ordered), ("order_requests", requested), ("signup_batch", signed)):
        written(f"rejected/{name}", result.rejected)
        result.release()

    signed_customers, signed_orders = ingest.signup_tables(signups)

    def with_stored(table: DataFrame, new: list[DataFrame]) -> DataFrame:
        rows = table.withColumn("day", no_day)
        for part in new:
            rows = rows.unionByName(part.select(*rows.columns))
        return rows

    left = ingest.delete_customers_cascade(deletions, with_stored(stored, [new_customers, signed_customers]),
                                           with_stored(store.orders(snap), [*new_orders, signed_orders]))
    written("receipts/customer_deletions", left.report)
    store.commit(replace={"customers": [store.write_folder("customers", left.customers)],
                          "orders": [store.write_folder("orders", left.orders)]},
                 customer_high=customer_high, order_high=order_high, drops=drops, sides=sides, clear_deleted=True,
                 note="daily drops", base=snap)


def apply_daily_drops(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      report_root: str | None = None, clock: str = DEFAULT_CLOCK,
                      start_date: str = DEFAULT_START, end_date: str = DEFAULT_END) -> DataFrame:
    """Apply the landing feeds to the stored tables in day order, then publish the four reports.

    Each day's order is: deletions, customer loads, order loads, order
    requests, sign-ups; so orders may name customers loaded the same day.
    All pending days are committed together with their drops, so a stopped run
    can be started again and a second run changes nothing.  The customer, city
    and status reports and the date-range revenue are written under
    ``report_root``; the status report is returned.
    """
    store = write_jobs.open_store(spark, data_dir, store_root)
    report_root = report_root or scratch_folder(spark, "daily-reports")
    apply_feeds(spark, store, data_dir, clock)

    customers, orders = store.customers(), store.orders()
    published = {
        "customer_report": reports.customer_report(customers, orders),
        "city_report": reports.city_report(customers, orders),
        "status_report": reports.status_report(orders),
        "revenue_between": reports.revenue_between(orders, start_date, end_date),
    }
    for name, df in published.items():
        df.write.mode("errorifexists").parquet(f"{report_root}/{name}")
    return spark.read.parquet(f"{report_root}/status_report").orderBy(
        F.col("status_revenue").desc(), F.col("status").asc())
