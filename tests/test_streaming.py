"""Streaming loads and reports: final results equal the batch results, also across a restart."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from shopledger.plans import write_jobs
from shopledger.sources.tables import ShopData
from shopledger.streaming import stream_jobs as S
from tests.conftest import data_root
from tests.oracle import assert_same_rows, rows_of_spark


def deliver(spark, feed, key, start, work, parts=3, stop_after=None):
    """Land a feed in ``parts`` ordered slices of ``key``, letting the stream catch up after each."""
    values = sorted(r[0] for r in feed.select(key).distinct().collect())
    size = -(-len(values) // parts)
    slices = [(values[i], values[min(i + size, len(values)) - 1]) for i in range(0, len(values), size)]
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    done = set()
    if os.path.exists(f"{work}/delivered"):
        done = set(open(f"{work}/delivered").read().split())
    query = None
    try:
        for i, (lo, hi) in enumerate(slices[:stop_after] if stop_after else slices):
            if str(i) not in done:
                feed.where(F.col(key).between(lo, hi)).write.mode("append").parquet(landing)
                with open(f"{work}/delivered", "a") as marks:
                    marks.write(f"{i}\n")
            if query is None:
                query = start(landing, checkpoint)
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()


def _same_as_batch_load(spark, receipts, folder, scratch):
    batch = write_jobs.load_orders(spark, folder, f"{scratch}/batch-store")
    assert_same_rows(rows_of_spark(receipts), rows_of_spark(batch))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_stream_matches_batch_load(spark, scale, scratch):
    folder = os.path.join(data_root(), scale)
    store = write_jobs.open_store(spark, folder, f"{scratch}/store")
    job = S.OrderIngest(spark, store, f"{scratch}/reports")
    deliver(spark, ShopData(spark, folder).feed("order_batch"), "batch_id", job.start, scratch)
    _same_as_batch_load(spark, S.order_receipts(store), folder, scratch)
    assert_same_rows(rows_of_spark(job.status_table.read()),
                     rows_of_spark(_batch_status(spark, store)))


def _batch_status(spark, store):
    from shopledger.operators import reports
    return reports.status_report(store.orders())


def test_order_stream_restart_changes_nothing(spark, small_dir, scratch):
    feed = ShopData(spark, small_dir).feed("order_batch")
    store = write_jobs.open_store(spark, small_dir, f"{scratch}/store")
    job = S.OrderIngest(spark, store, f"{scratch}/reports")
    deliver(spark, feed, "batch_id", job.start, scratch, parts=5, stop_after=2)
    partial = store.orders().count()
    # Restart from the same checkpoint: the rest of the drops arrive.
    deliver(spark, feed, "batch_id", job.start, scratch, parts=5)
    assert store.orders().count() > partial
    _same_as_batch_load(spark, S.order_receipts(store), small_dir, scratch)
    assert_same_rows(rows_of_spark(job.status_table.read()), rows_of_spark(_batch_status(spark, store)))
    from shopledger.operators import reports
    assert_same_rows(rows_of_spark(job.city_table.read()),
                     rows_of_spark(reports.city_report(store.customers(), store.orders())))


def test_customer_stream_matches_batch_load(spark, odd_dir, scratch):
    store = write_jobs.open_store(spark, odd_dir, f"{scratch}/store")
    deliver(spark, ShopData(spark, odd_dir).feed("customer_batch"), "batch_id",
            lambda land, ck: S.start_customer_load(spark, store, land, ck), scratch)
    batch = write_jobs.load_customers(spark, odd_dir, f"{scratch}/batch-store")
    assert_same_rows(rows_of_spark(S.customer_receipts(store)), rows_of_spark(batch))


def test_deletion_stream_matches_batch_delete(spark, odd_dir, scratch):
    store = write_jobs.open_store(spark, odd_dir, f"{scratch}/store")
    feed = ShopData(spark, odd_dir).raw("customer_deletions").withColumn("day", F.to_date("requested_at"))
    deliver(spark, feed, "day", lambda land, ck: S.start_deletion_cascade(spark, store, land, ck), scratch)
    batch = write_jobs.delete_customers_cascade(spark, odd_dir, f"{scratch}/batch-store")
    assert_same_rows(rows_of_spark(S.deletion_report(store)), rows_of_spark(batch))


def test_request_dedup_keeps_each_seq_once(spark, odd_dir, scratch):
    out = f"{scratch}/out"
    feed = ShopData(spark, odd_dir).raw("order_requests")
    deliver(spark, feed, "batch_id", lambda land, ck: S.start_request_dedup(spark, land, out, ck), scratch)
    assert_same_rows(rows_of_spark(S.read_requests(spark, out)), rows_of_spark(feed.distinct()))


def test_request_dedup_stores_many_drops_in_few_folders(spark, small_dir, scratch):
    out = f"{scratch}/out"
    feed = ShopData(spark, small_dir).raw("order_requests")
    deliver(spark, feed, "batch_id", lambda land, ck: S.start_request_dedup(spark, land, out, ck), scratch)
    drops = {r.batch_id for r in feed.select("batch_id").distinct().collect()}
    assert {f.name for f in os.scandir(out) if f.is_dir()} == {f"span={drop // 64}" for drop in drops}


def test_signup_stream_numbers_in_drop_order(spark, odd_dir, scratch):
    store = write_jobs.open_store(spark, odd_dir, f"{scratch}/store")
    high_c, high_o = store.snapshot().customer_high, store.snapshot().order_high
    deliver(spark, ShopData(spark, odd_dir).feed("signup_batch"), "batch_id",
            lambda land, ck: S.start_signup_onboarding(spark, store, land, ck), scratch)
    got = S.signup_receipts(store).join(ShopData(spark, odd_dir).feed("signup_batch").select("seq", "batch_id"), "seq")
    rows = sorted(got.collect(), key=lambda r: (r.batch_id, r.seq))
    assert [r.customer_id for r in rows] == list(range(high_c + 1, high_c + 1 + len(rows)))
    assert [r.order_id for r in rows] == list(range(high_o + 1, high_o + 1 + len(rows)))
    batch = write_jobs.returning_ids(spark, odd_dir, f"{scratch}/batch-store")
    assert batch.count() == len(rows)


def test_daily_revenue_closes_days_and_drops_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    schema = S.ORDER_BATCH

    def rows(batch, received, items):
        return [(seq, batch, dt.datetime.fromisoformat(received), "1", amount, "pending", day)
                for seq, day, amount in items]

    # Made-up raw orders in three drops: the third brings a row for a day that is already closed.
    drops = [
        rows(1, "2026-01-10 12:00:00", [(1, "2026-01-01", "10.00"), (1, "2026-01-01", "10.00"), (2, "2026-01-02", "5.00")]),
        rows(2, "2026-01-20 12:00:00", [(3, "2026-01-15", "1.00"), (4, "2026-01-02", "2.50")]),
        rows(3, "2026-01-30 12:00:00", [(5, "2026-01-01", "100.00"), (6, "2026-01-25", "3.00"),
                                        (7, "2030-01-01", "9.00")]),
    ]
    spark.createDataFrame(drops[0], schema).write.parquet(landing)
    q = S.start_daily_revenue(spark, landing, out, f"{scratch}/ck", lag_days=7)
    try:
        q.processAllAvailable()
        for d in drops[1:]:
            spark.createDataFrame(d, schema).write.mode("append").parquet(landing)
            q.processAllAvailable()
    finally:
        q.stop()
    got = {r.order_date.isoformat(): (r.orders, r.revenue) for r in S.read_daily(spark, out).collect()}
    # 2026-01-01 and 01-02 closed once the watermark passed them; the late 100.00 row was dropped.
    assert got["2026-01-01"] == (1, decimal.Decimal("10.00"))
    assert got["2026-01-02"] == (2, decimal.Decimal("7.50"))
    assert "2030-01-01" not in got


def test_reports_catch_up_after_a_stop_between_load_and_report(spark, small_dir, scratch):
    from shopledger.operators import reports

    store = write_jobs.open_store(spark, small_dir, f"{scratch}/store")
    job = S.OrderIngest(spark, store, f"{scratch}/reports")
    job.start_reports()
    feed = ShopData(spark, small_dir).feed("order_batch")
    # A load committed, then the process stopped before the reports were updated.
    write_jobs.load_order_drops(spark, store, feed, batch_ids=list(range(1, 50)))
    # The next micro-batch brings nothing new for the loads but repairs the reports.
    job.apply(feed.where("batch_id < 50"), epoch_id=7)
    job.apply(feed.where("batch_id < 50"), epoch_id=7)
    assert_same_rows(rows_of_spark(job.status_table.read()), rows_of_spark(reports.status_report(store.orders())))
    assert_same_rows(rows_of_spark(job.city_table.read()),
                     rows_of_spark(reports.city_report(store.customers(), store.orders())))


@pytest.mark.parametrize("ahead", ["requests", "deletions", None])
def test_requests_before_deletion_match_whichever_stream_runs_ahead(spark, odd_dir, scratch, ahead):
    d = ShopData(spark, odd_dir)
    feeds = {"requests": (d.raw("order_requests"), "received_at"), "deletions": (d.raw("customer_deletions"), "requested_at")}
    middle = F.lit("2026-07-01").cast("timestamp_ntz")
    for step in range(3):
        for name, (feed, time) in feeds.items():
            # The stream that runs ahead lands whole at first; the first half comes once more at the end.
            part = feed if name == ahead else feed.where(F.col(time) < middle) if step == 0 else feed.where(F.col(time) >= middle)
            if step == 2:
                part = feed.where(F.col(time) < middle) if name == "requests" else feed.limit(0)
            if step == 0 or name != ahead or step == 2:
                part.write.mode("append").parquet(f"{scratch}/{name}")
        query = S.start_requests_before_deletion(spark, f"{scratch}/requests", f"{scratch}/deletions", f"{scratch}/pairs", f"{scratch}/ck")
        query.processAllAvailable()
        query.stop()
    expected = S.requests_before_deletion(d.raw("order_requests"), d.raw("customer_deletions"))
    assert expected.count() > 0
    assert_same_rows(rows_of_spark(S.read_pairs(spark, f"{scratch}/pairs")), rows_of_spark(expected))
