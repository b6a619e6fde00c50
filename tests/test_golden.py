"""One week of a small made-up shop, from empty tables to every report.

The scenario is built around what is easy to get wrong: namesakes in one town,
a customer who only ever cancelled, one who never ordered, an order of 0.00, a
label that the shop learnt later, and requests that must fail without using an
id.  Expected figures were added up by hand from the lines below.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import reports
from shopledger.plans import write_jobs
from shopledger.sources.store import TableStore

MONDAY = "2026-03-02 08:00:00"
PEOPLE = "seq bigint, first_name string, middle_name string, last_name string, city string"


@pytest.fixture(scope="module")
def week(spark, tmp_path_factory):
    store = TableStore(spark, f"{tmp_path_factory.mktemp('week')}/store")
    namesakes = [(10 * n, "Kim", None, "Lang", "Hafen") for n in (1, 2)]
    others = [(30, "Bo", "", "Stein", "Hafen"), (40, "Ada", "M.", "Quell", None), (50, "Uli", None, "Still", "Moor"),
              (60, "Ria", None, "Zurück", "Moor")]
    customers = spark.createDataFrame(namesakes + others, PEOPLE)
    # Each line: customer, status, day in February, amounts.
    lines = [(10, "arrived", 2, ["10.00", "0.05"]), (20, "shipped", 3, ["10.05"]), (30, "pending", 28, ["500.00"]),
             (40, "arrived", 14, ["0.00", "7.77", "2.23"]), (60, "cancelled", 20, ["80.00", "20.00"])]
    flat = [(customer, status, dt.date(2026, 2, day), amount) for customer, status, day, amounts in lines for amount in amounts]
    orders = spark.createDataFrame([(i, *row) for i, row in enumerate(flat)],
                                   "seq bigint, customer_seq bigint, status string, order_date date, amount string") \
        .withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    write_jobs.reset_store(spark, store, customers, orders, MONDAY)

    at = dt.datetime(2026, 3, 3, 12)
    requests = spark.createDataFrame(
        [(1, 1, at, 2, 1.005), (2, 1, at, 99, 5.0), (3, 1, at, 5, float("nan")), (4, 1, at, 5, -1.0), (5, 1, at, 5, 33.0)],
        "seq bigint, batch_id bigint, received_at timestamp_ntz, customer_id bigint, amount double")
    write_jobs.add_order_requests(spark, store, requests, "2026-03-03 12:00:00")
    return store


def test_failed_requests_use_no_ids(week):
    """Nine orders stand in the lists; only the first and the last request are valid."""
    new = week.orders().where("id > 9").orderBy("id").collect()
    assert [(r.id, r.customer_id, r.amount, r.status) for r in new] == [
        (10, 2, Decimal("1.01"), "pending"), (11, 5, Decimal("33.00"), "pending")]


def test_namesakes_stay_apart_and_ties_have_an_order(week):
    rows = reports.customer_revenue(week.customers(), week.orders()).orderBy("id").collect()
    assert [(r.name, r.orders, r.revenue) for r in rows] == [
        ("Kim Lang", 2, Decimal("10.05")), ("Kim Lang", 2, Decimal("11.06")), ("Bo  Stein", 1, Decimal("500.00")),
        ("Ada M. Quell", 3, Decimal("10.00")), ("Uli Still", 1, Decimal("33.00")), ("Ria Zurück", 2, Decimal("100.00"))]


def test_only_completed_orders_count_for_cities(week):
    found = {r.city: (r.city_orders, r.city_revenue) for r in reports.city_report(week.customers(), week.orders()).collect()}
    assert found == {"Hafen": (3, Decimal("20.10")), "Unbekannt": (3, Decimal("10.00")), "Moor": (0, Decimal("0.00"))}


def test_statuses_and_dates_count_everything(week):
    by_status = {r.status: (r.status_revenue, r[2]) for r in reports.status_report(week.orders()).collect()}
    assert by_status == {"arrived": (Decimal("20.05"), 5), "shipped": (Decimal("10.05"), 1), "pending": (Decimal("534.01"), 3),
                         "cancelled": (Decimal("100.00"), 2)}
    for first, last, total in (("2026-02-03", "2026-02-14", "20.05"), ("2026-02-28", "2026-03-03", "534.01"), ("2026-01-01", "2026-02-01", "0.00")):
        assert reports.revenue_between(week.orders(), first, last).first()[0] == Decimal(total)


def test_a_later_label_counts_as_completed(spark, week):
    orders = week.orders().withColumn("status", F.when(F.col("customer_id") == 5, "returned").otherwise(F.col("status")))
    found = {r.city: r.city_revenue for r in reports.city_report(week.customers(), orders).collect()}
    assert found["Moor"] == Decimal("33.00")
