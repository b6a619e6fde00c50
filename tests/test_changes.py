"""Corrections of stored tables: exports, status changes, repaired orders, city spellings, compaction.

All customers and orders here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import changes, places, repair
from shopledger.plans import change_jobs, sql_restatements, write_jobs
from shopledger.sources.store import TableStore
from shopledger.sources.tables import ShopData
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

ORDERS = "id bigint, customer_id bigint, amount decimal(10,2), status string, order_date date"
FEED = "seq bigint, order_id bigint, status string, received_at timestamp_ntz"


def _order(number: int, status: str | None = "pending", customer: int = 1, amount: str = "5.00"):
    return number, customer, Decimal(amount), status, dt.date(2026, 1, 1 + number % 28)


def _store(spark, scratch, rows) -> TableStore:
    store = TableStore(spark, f"{scratch}/store")
    folder = store.write_folder("orders", spark.createDataFrame(rows, ORDERS))
    store.commit(replace={"orders": [folder]}, order_high=max((r[0] for r in rows), default=0))
    return store


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_a_synced_copy_equals_the_export(spark, scratch):
    old = [_order(1), _order(2), _order(3, None), _order(4, None), _order(5, amount="7.00"), _order(6)]
    new = [_order(1), _order(2, "shipped"), _order(3, None), _order(4, ""), _order(5, amount="7.01"), _order(9, "arrived")]
    store, export = _store(spark, scratch, old), spark.createDataFrame(new, ORDERS)
    found = {r.id: (r.change, r.amount, r.old_status, r.new_status) for r in change_jobs.sync_orders(spark, store, export).collect()}
    assert found == {2: ("update", Decimal("5.00"), "pending", "shipped"), 4: ("update", Decimal("5.00"), None, ""),
                     5: ("update", Decimal("7.01"), "pending", "pending"), 6: ("delete", Decimal("5.00"), "pending", None),
                     9: ("insert", Decimal("5.00"), None, "arrived")}
    assert sorted(map(tuple, store.orders().collect()), key=str) == sorted(new, key=str)
    version = store.snapshot().version
    assert change_jobs.sync_orders(spark, store, export).collect() == []
    assert store.snapshot().version == version and store.snapshot().order_high == 9


def test_syncing_with_an_empty_export_deletes_everything(spark, scratch):
    store, empty = _store(spark, scratch, [_order(1), _order(2)]), spark.createDataFrame([], ORDERS)
    assert [r.change for r in change_jobs.sync_orders(spark, store, empty).collect()] == ["delete"] * 2
    assert store.orders().count() == 0
    assert changes.order_changes(empty, empty).collect() == []


def _change(seq: int, order: int | None, status: str | None, hour: int):
    return seq, order, status, dt.datetime(2026, 1, 1, hour)


def test_the_latest_valid_change_wins_in_any_order(spark, scratch):
    feed = [_change(1, 1, "shipped", 5), _change(2, 1, "arrived", 9), _change(3, 1, "Cancelled", 12), _change(4, 1, "shipped", 7),
            _change(5, 2, "cancelled", 3), _change(6, 2, "shipped", 3), _change(7, 3, None, 4), _change(8, 77, "shipped", 4),
            _change(9, None, "shipped", 4), _change(10, 78, " shipped", 4)]
    expected = [_order(1, "arrived"), _order(2, "shipped"), _order(3), _order(4, "returned")]
    for turn in range(3):
        random.Random(turn).shuffle(feed)
        store = _store(spark, f"{scratch}/{turn}", [_order(1), _order(2), _order(3), _order(4, "returned")])
        changes_df = spark.createDataFrame(feed, FEED).repartition(3)
        assert _rows(change_jobs.apply_status_changes(spark, store, changes_df)) == expected
        assert _rows(change_jobs.apply_status_changes(spark, store, changes_df)) == expected  # again changes nothing
    rejected = store.side("rejected/status_changes", "seq bigint, rules array<string>").distinct().collect()
    assert {r.seq: r.rules for r in rejected} == {3: ["status"], 7: ["not_null"], 8: ["foreign_key"], 9: ["not_null"],
                                                  10: ["foreign_key", "status"]}


def test_an_empty_feed_changes_no_status(spark, scratch):
    store = _store(spark, scratch, [_order(1)])
    assert _rows(change_jobs.apply_status_changes(spark, store, spark.createDataFrame([], FEED))) == [_order(1)]


@pytest.mark.parametrize("text,expected", [
    (" 1.234,56 ", "1234.56"), ("12,5", "12.5"), ("-1.234.567,8", "-1234567.8"), ("+0,5", "+0.5"), ("1.23,4", "1.23,4"), ("1234.567,8", "1234.567,8"),
    ("12.50", "12.50"), ("1,2,3", "1,2,3"), (",5", ",5"), ("", ""), (None, None), ("1 234,5", "1 234,5")])
def test_repaired_amounts(spark, text, expected):
    row = spark.createDataFrame([("1", text, "x", "x")], "customer_id string, amount string, status string, order_date string")
    assert repair.repaired_orders(row).first().amount == expected


@pytest.mark.parametrize("text,expected", [
    ("5.1.2026", "2026-01-05"), (" 25.12.2025", "2025-12-25"), ("31.02.2026", "2026-02-31"), ("5.1.26", "5.1.26"),
    ("2026-1-5", "2026-1-5"), ("5.1.2026 10:00", "5.1.2026 10:00"), (None, None)])
def test_repaired_dates(spark, text, expected):
    row = spark.createDataFrame([(" 1 ", "1", " SHIPPED", text)], "customer_id string, amount string, status string, order_date string")
    assert tuple(repair.repaired_orders(row).first()) == ("1", "1", "shipped", expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_orders_match_sql_and_are_stored(spark, scale, scratch):
    folder = os.path.join(data_root(), scale)
    before = write_jobs.load_orders(spark, folder, f"{scratch}/plain")
    high = before.agg(F.max("id")).first()[0]
    got = change_jobs.repair_rejected_orders(spark, folder, f"{scratch}/store")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(folder), sql_restatements()["repair_rejected_orders"]))
    ids = sorted(r.id for r in got.where("id IS NOT NULL").collect())
    if ids:
        assert ids == list(range(ids[0], ids[0] + len(ids))) and (high is None or ids[0] == high + 1)
    store = TableStore(spark, f"{scratch}/store")
    assert store.orders().join(got.where("id IS NOT NULL").select("id"), "id").count() == len(ids)
    assert store.side("quarantine/order_batch", "seq bigint").count() == got.count() - len(ids)


def test_folding_joins_spellings_of_one_place_only():
    assert places.folded(" STRASSE") == places.folded("Straße ") == places.folded("straSSe")
    assert places.folded("KÖLN") == places.folded(unicodedata.normalize("NFD", "köln"))
    assert places.folded("") == places.folded("   ")
    assert len({places.folded(t) for t in ("Bad Ort", "Bad  Ort", "Bad-Ort", "Badort", "Köln", "Koln", "\tKöln", "")}) == 8


def test_places_get_the_label_of_most_customers(spark):
    cities = ["Köln"] * 3 + ["KÖLN"] * 3 + ["köln "] + [None] * 2 + ["Unbekannt", "UNBEKANNT "] + ["", "  ", "  "] + ["Straße", "STRASSE"]
    customers = spark.createDataFrame([(i, c) for i, c in enumerate(cities)], "id bigint, city string")
    spellings = places.city_spellings(customers)
    assert {r.spelling: (r.city, r.customers) for r in spellings.collect()} == {
        "Köln": ("KÖLN", 3), "KÖLN": ("KÖLN", 3), "köln ": ("KÖLN", 1), "Unbekannt": ("Unbekannt", 3),
        "UNBEKANNT ": ("Unbekannt", 1), "": ("  ", 1), "  ": ("  ", 2), "Straße": ("STRASSE", 1), "STRASSE": ("STRASSE", 1)}
    unified = places.with_unified_cities(customers, spellings)
    assert unified.count() == len(cities)
    again = places.city_spellings(unified).collect()
    assert all(r.spelling == r.city for r in again) and len(again) == 4
    assert places.city_spellings(customers.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_customers_get_unified_cities(spark, scale, scratch):
    folder = os.path.join(data_root(), scale)
    got = {r.spelling: (r.city, r.customers) for r in change_jobs.unify_city_spellings(spark, folder, f"{scratch}/store").collect()}
    counts = dict(duck(folder).execute("SELECT coalesce(city, 'Unbekannt'), count(DISTINCT id) FROM shop_customers GROUP BY 1").fetchall())
    groups: dict = {}
    for spelling in counts:
        groups.setdefault(places.folded(spelling), []).append(spelling)
    labels = {s: min(group, key=lambda t: (-counts[t], t)) for group in groups.values() for s in group}
    assert got == {s: (labels[s], n) for s, n in counts.items()}
    stored = TableStore(spark, f"{scratch}/store").customers()
    assert stored.count() == sum(counts.values())
    assert {r.city for r in stored.select("city").distinct().collect()} == set(labels.values())


def test_changes_apply_to_a_copy_of_real_orders(spark, small_dir):
    orders = ShopData(spark, small_dir).orders()
    copy, export = orders.where("id % 5 > 0"), orders.where("id % 7 > 0").withColumn("status", F.when(F.col("id") % 11 == 0, "arrived")
                                                                                    .otherwise(F.col("status")))
    synced = changes.apply_order_changes(copy, changes.order_changes(copy, export))
    assert _rows(synced) == _rows(export)
