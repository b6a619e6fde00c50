"""Loads and table changes: results against SQL restatements, and what ends up stored."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from shopledger.schemas import CUSTOMERS, ORDERS, TABLES
from shopledger.session import publish
import os

import pytest
from pyspark.sql import functions as F

from shopledger.operators.keys import number_rows
from shopledger.plans import write_jobs
from shopledger.sources.store import CommitConflict, TableStore
from shopledger.sources.tables import ShopData

WRITE_JOBS = [
    "assign_ids", "load_customers", "load_orders", "add_orders", "new_order_notices", "onboard_customers",
    "returning_ids", "delete_customers_cascade", "reset_tables",
]


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("(id * 37) % 5003 AS seq", "id % 3 AS batch_id")
    one = number_rows(df.repartition(1), ["batch_id", "seq"], 10, partitions=1).orderBy("batch_id", "seq")
    many = number_rows(df.repartition(7), ["batch_id", "seq"], 10, partitions=7).orderBy("batch_id", "seq")
    a, b = one.collect(), many.collect()
    assert [r.id for r in a] == list(range(11, 11 + 5000))
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_load_is_visible_only_after_commit(spark, small_dir, scratch):
    root = f"{scratch}/store"
    store = write_jobs.open_store(spark, small_dir, root)
    before = store.orders().count()
    feed = ShopData(spark, small_dir).feed("order_batch")
    with pytest.raises(RuntimeError):
        write_jobs.load_order_drops(spark, store, feed, batch_ids=[1, 2, 3], fail_before_commit=True)
    assert store.orders().count() == before
    # A later load of the same drops numbers them exactly as if nothing had happened.
    got = write_jobs.load_order_drops(spark, store, feed, batch_ids=[1, 2, 3])
    assert store.orders().count() == before + got.count()


def test_restart_gives_the_uninterrupted_result(spark, small_dir, scratch):
    whole = write_jobs.restartable_order_load(spark, small_dir, f"{scratch}/a", drops_per_commit=40)
    root = f"{scratch}/b"
    write_jobs.restartable_order_load(spark, small_dir, root, drops_per_commit=40, stop_after_commits=2)
    store = TableStore(spark, root)
    feed = ShopData(spark, small_dir).feed("order_batch")
    with pytest.raises(RuntimeError):
        write_jobs.load_order_drops(spark, store, feed, batch_ids=list(range(100, 140)), fail_before_commit=True)
    resumed = write_jobs.restartable_order_load(spark, small_dir, root, drops_per_commit=40)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, resumed.collect()))
    assert store.orders().count() == store.orders().select("id").distinct().count()


def test_drops_are_judged_once_whatever_the_number_of_commits(spark, small_dir, scratch, monkeypatch):
    judged, load = [], write_jobs.ingest.load_orders
    monkeypatch.setattr(write_jobs.ingest, "load_orders", lambda *args: judged.append(1) or load(*args))
    rows = write_jobs.restartable_order_load(spark, small_dir, f"{scratch}/store", drops_per_commit=40)
    assert len(judged) == 1 and TableStore(spark, f"{scratch}/store").snapshot().version > 3
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, write_jobs.load_orders(spark, small_dir).collect()))


def test_cascade_removes_orders_and_keeps_high_water(spark, small_dir, scratch):
    root = f"{scratch}/store"
    report = write_jobs.delete_customers_cascade(spark, small_dir, root)
    store = TableStore(spark, root)
    gone = report.select("customer_id")
    assert store.customers().join(gone.withColumnRenamed("customer_id", "id"), "id").count() == 0
    assert store.orders().join(gone, "customer_id").count() == 0
    d = ShopData(spark, small_dir)
    assert store.snapshot().order_high == d.raw("shop_orders").agg(F.max("id")).first()[0]
    removed = report.agg(F.sum("orders_deleted")).first()[0]
    assert store.orders().count() == d.orders().count() - removed


def test_rejected_reset_changes_nothing(spark, small_dir, scratch):
    root = f"{scratch}/store"
    store = write_jobs.open_store(spark, small_dir, root)
    before = store.snapshot().version
    customers = spark.createDataFrame([(1, "A", None, "B", None)],
                                      "seq bigint, first_name string, middle_name string, last_name string, city string")
    # An order that names a customer position not on the list.
    orders = spark.createDataFrame([(1, 9, 5, "pending", None)],
                                   "seq bigint, customer_seq bigint, amount int, status string, order_date date")
    orders = orders.withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    with pytest.raises(write_jobs.RejectedLoad):
        write_jobs.reset_store(spark, store, customers, orders)
    assert store.snapshot().version == before


def test_identical_signups_become_separate_customers(spark, small_dir, scratch):
    root = f"{scratch}/store"
    store = write_jobs.open_store(spark, small_dir, root)
    high_c, high_o = store.snapshot().customer_high, store.snapshot().order_high
    # Two made-up sign-ups with identical content.
    rows = [(s, 1, None, "Ada", None, "Muster", None, 45.97) for s in (10, 11)]
    signups = spark.createDataFrame(rows, "seq bigint, batch_id bigint, received_at timestamp_ntz, "
                                          "first_name string, middle_name string, last_name string, city string, "
                                          "amount double")
    got = write_jobs.onboard_signups(spark, store, signups).orderBy("seq").collect()
    assert [(r.customer_id, r.order_id) for r in got] == [(high_c + 1, high_o + 1), (high_c + 2, high_o + 2)]
    assert store.customers().where(F.col("id") > high_c).count() == 2


def small_shop(spark, folder: str, orders: list[tuple], deletions: list[tuple]) -> str:
    """A data folder with three made-up customers and feeds of (day, rows); other feeds are empty."""
    def write(name: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")

    created = dt.datetime(2020, 1, 1)
    write("shop_customers", [(i, "Ada", None, f"Test{i}", "Ulm", created) for i in (1, 2, 3)])
    write("shop_orders", [(1, 3, Decimal("1.00"), "arrived", dt.date(2025, 1, 1))])
    write("order_batch", [(seq, day, dt.datetime(2026, 3, day), str(customer), amount, "shipped", "2026-02-01")
                          for seq, day, customer, amount in orders])
    write("customer_deletions", [(seq, customer, dt.datetime(2026, 3, day)) for seq, day, customer in deletions])
    for name in ("customer_batch", "order_requests", "signup_batch"):
        write(name, [])
    return folder


def test_daily_drops_follow_the_days(spark, scratch):
    from shopledger.plans import daily_jobs

    # Customer 1 goes after their order came, so the drop of day 1 loads and the order of customer 2 stays.
    # The drop of day 5 names a customer who is gone by then and is refused as a whole.
    folder = small_shop(spark, f"{scratch}/shop", [(1, 1, 1, "5.00"), (2, 1, 2, "10.00"), (3, 5, 1, "7.00"), (4, 5, 2, "7.00")],
                        [(1, 3, 1), (2, 4, 99), (3, 6, 3)])
    first = daily_jobs.apply_daily_drops(spark, folder, f"{scratch}/store", f"{scratch}/first").collect()
    assert [tuple(r) for r in first] == [("shipped", Decimal("10.00"), 1)]
    version = TableStore(spark, f"{scratch}/store").snapshot().version
    again = daily_jobs.apply_daily_drops(spark, folder, f"{scratch}/store", f"{scratch}/again").collect()
    assert again == first and TableStore(spark, f"{scratch}/store").snapshot().version == version


def test_daily_drops_at_once_equal_day_by_day(spark, scratch):
    from shopledger.plans import daily_jobs

    # Made-up feeds: customers 4 to 7 come on the way, are named before and after that, and some are deleted again.
    folder = small_shop(spark, f"{scratch}/old", [], [])
    at = {day: dt.datetime(2026, 3, day) for day in range(1, 6)}
    feeds = {
        "shop_customers": spark.read.parquet(f"{folder}/shop_customers.parquet").collect(),
        "shop_orders": [(i, customer, Decimal(i), "arrived", dt.date(2025, 1, 1)) for i, customer in enumerate((1, 2, 3, 5, 9), 1)],
        "customer_batch": [(1, 2, at[2], "Bea", None, "Test4", "Ulm"), (2, 4, at[4], "Cem", None, "Test6", None),
                           (3, 3, at[3], None, None, "Test", None)],
        "signup_batch": [(1, 2, at[2], "Dan", None, "Test5", "Bonn", 3.5), (2, 1, at[1], "Eva", None, "Test", "Bonn", -1.0),
                         (3, 4, at[4], "Fay", None, "Test7", "Bonn", 4.5)],
        "order_batch": [(seq, day, at[day], str(customer), f"{seq}.50", "shipped", "2026-02-01")
                        for seq, (day, customer) in enumerate([(1, 1), (1, 3), (2, 4), (3, 5), (3, 2), (4, 4), (4, 1), (5, 6), (5, 7)], 1)],
        "order_requests": [(seq, day, at[day], customer, float(seq))
                           for seq, (day, customer) in enumerate([(1, 4), (2, 5), (2, 4), (3, 5), (4, 5), (4, 1), (5, 7), (5, 1)], 1)],
        "customer_deletions": [(seq, customer, at[day]) for seq, (day, customer) in enumerate(
            [(2, 1), (2, 5), (3, 99), (4, 4), (4, 4), (5, 5), (5, 1), (5, 9), (5, None)], 1)],
    }
    folder = f"{scratch}/shop"
    for name, rows in feeds.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    daily_jobs.apply_daily_drops(spark, folder, f"{scratch}/once")
    once, plain, d = TableStore(spark, f"{scratch}/once"), write_jobs.open_store(spark, folder, f"{scratch}/plain"), ShopData(spark, folder)
    for day in at:
        drop = {name: d.feed(name).where(f"batch_id = {day}") for name in feeds if name.endswith(("batch", "requests"))}
        write_jobs.delete_customers(spark, plain, d.raw("customer_deletions").where(f"day(requested_at) = {day}"))
        write_jobs.load_customer_drops(spark, plain, drop["customer_batch"])
        write_jobs.load_order_drops(spark, plain, drop["order_batch"])
        write_jobs.add_order_requests(spark, plain, drop["order_requests"])
        write_jobs.onboard_signups(spark, plain, drop["signup_batch"])
    for table in ("customers", "orders"):
        assert sorted(map(str, once.table(table).collect())) == sorted(map(str, plain.table(table).collect()))
    report = "customer_id bigint, found boolean, orders_deleted bigint"
    assert sorted(once.side("receipts/customer_deletions", report).collect()) \
        == sorted(plain.side("receipts/customer_deletions", report).collect())
    for feed in ("order_batch", "order_requests"):
        assert sorted(once.side(f"rejected/{feed}", "seq bigint, rules array<string>").collect()) \
            == sorted(plain.side(f"rejected/{feed}", "seq bigint, rules array<string>").collect())
    last = once.snapshot(), plain.snapshot()
    assert last[0].version == 2 and (last[0].customer_high, last[0].order_high) == (last[1].customer_high, last[1].order_high)


def test_half_written_commits_do_not_block_the_next(spark, small_dir, scratch):
    store = write_jobs.open_store(spark, small_dir, f"{scratch}/store")

    def stopped(folder: str) -> None:
        spark.range(1).write.json(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish(spark, store.log_path, "commit=0000000002", stopped)
    assert store.snapshot().version == 1
    assert store.commit(note="next").version == 2 and store.snapshot().version == 2
    with pytest.raises(CommitConflict):
        store.commit(note="late", base=store.snapshot(1))


def test_marked_deletes_read_like_rewritten_ones(spark, small_dir, scratch):
    from shopledger.operators import reports

    d = ShopData(spark, small_dir)
    rewritten = write_jobs.open_store(spark, small_dir, f"{scratch}/a")
    marked = write_jobs.open_store(spark, small_dir, f"{scratch}/b")
    r1 = write_jobs.delete_customers(spark, rewritten, d.raw("customer_deletions"))
    r2 = write_jobs.delete_customers(spark, marked, d.raw("customer_deletions"), rewrite=False)
    assert sorted(map(tuple, r1.collect())) == sorted(map(tuple, r2.collect()))
    for table in ("customers", "orders"):
        a = rewritten.table(table).collect()
        b = marked.table(table).collect()
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    # Later loads see the deletions too, and compaction changes nothing that readers see.
    before = sorted(map(tuple, reports.status_report(marked.orders()).collect()))
    marked.compact()
    assert not marked.snapshot().deleted
    assert sorted(map(tuple, reports.status_report(marked.orders()).collect())) == before
    assert marked.snapshot().order_high == rewritten.snapshot().order_high


def test_a_customer_who_later_gets_a_deleted_id_is_visible(spark, small_dir, scratch):
    store = write_jobs.open_store(spark, small_dir, f"{scratch}/store")
    snap = store.snapshot()
    new_id = snap.customer_high + 1
    asked = spark.createDataFrame([(new_id,), (1,)], "customer_id bigint")
    write_jobs.delete_customers(spark, store, asked, rewrite=False)
    # A made-up customer with an order.
    customer = spark.createDataFrame([(new_id, "A", None, "B", None, None)], CUSTOMERS)
    order = spark.createDataFrame([(snap.order_high + 1, new_id, None, "pending", None)], ORDERS)
    store.commit(append={"customers": [store.write_folder("customers", customer)],
                         "orders": [store.write_folder("orders", order)]},
                 customer_high=new_id, order_high=snap.order_high + 1)
    for _ in range(2):
        assert [r.id for r in store.customers().where(f"id IN (1, {new_id})").collect()] == [new_id]
        assert [r.customer_id for r in store.orders().where(f"customer_id IN (1, {new_id})").collect()] == [new_id]
        store.compact()
