"""Edge cases on small made-up tables: empty input, spacing of names, city labels, namesakes."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import quality, reports
from shopledger.schemas import CUSTOMERS, ORDERS

CUSTOMER_COLS = "id bigint, first_name string, middle_name string, last_name string, city string"
ORDER_COLS = "id bigint, customer_id bigint, amount string, status string, order_date string"


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_COLS).withColumn("created_at", F.lit(None).cast("timestamp_ntz"))


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_COLS).select(
        "id", "customer_id", F.col("amount").cast("decimal(10,2)").alias("amount"), "status",
        F.col("order_date").cast("date").alias("order_date"))


def test_empty_tables(spark):
    c, o = spark.createDataFrame([], CUSTOMERS), spark.createDataFrame([], ORDERS)
    for df in (reports.customer_revenue(c, o), reports.customer_report(c, o), reports.city_report(c, o),
               reports.status_report(o)):
        assert df.count() == 0
    assert reports.revenue_between(o, "2026-01-01", "2026-12-31").collect()[0][0] == Decimal("0.00")
    totals = reports.reconcile_report_totals(c, o).first()
    assert totals.balanced and totals.status_total == Decimal("0.00")


def test_name_spacing(spark):
    # A made-up customer with an empty middle name, and one with a middle name of spaces.
    c = customers(spark, [(1, "A", "", "B", None), (2, "A", "  ", "B", None), (3, "A", None, "B", None)])
    names = {r.id: r.name for r in reports.customer_revenue(c, orders(spark, [])).collect()}
    assert names == {1: "A  B", 2: "A    B", 3: "A B"}
    shown = {r.id: r.display_name for r in reports.display_names(c).collect()}
    assert shown == {1: "A B", 2: "A    B", 3: "A B"}


def test_city_labels_merge_only_null_and_unknown(spark):
    c = customers(spark, [(1, "A", None, "B", None), (2, "C", None, "D", "Unbekannt"), (3, "E", None, "F", ""),
                          (4, "G", None, "H", "Berlin "), (5, "I", None, "J", "Berlin")])
    o = orders(spark, [(10, 1, "1.00", "shipped", "2026-01-01"), (11, 2, "2.00", "arrived", "2026-01-01"),
                       (12, 3, "4.00", "returned", "2026-01-01"), (13, 4, "8.00", "pending", "2026-01-01"),
                       (14, 99, "16.00", "shipped", "2026-01-01")])
    got = {r.city: (r.city_orders, r.city_revenue) for r in reports.city_report(c, o).collect()}
    assert got == {"Unbekannt": (2, Decimal("3.00")), "": (1, Decimal("4.00")),
                   "Berlin ": (0, Decimal("0.00")), "Berlin": (0, Decimal("0.00"))}


def test_customers_without_orders_and_namesakes(spark):
    c = customers(spark, [(1, "Ann", None, "Lee", "Ulm"), (2, "Ann", None, "Lee", "Ulm"), (3, "Bo", None, "Li", None)])
    o = orders(spark, [(10, 1, "5.00", "pending", "2026-01-01")])
    rev = {r.id: (r.orders, r.revenue) for r in reports.customer_revenue(c, o).collect()}
    assert rev == {1: (1, Decimal("5.00")), 2: (0, Decimal("0.00")), 3: (0, Decimal("0.00"))}
    assert reports.customer_report(c, o).count() == 3
    assert sorted(r.id for r in reports.customers_without_orders(c, o).collect()) == [2, 3]
    assert [tuple(r) for r in reports.namesakes(c).collect()] == [("Ann Lee", "Ulm", 2)]


def test_statuses_without_orders_have_no_row(spark):
    o = orders(spark, [(1, 1, "1.00", "pending", "2026-01-01"), (2, 1, "1.00", "pending", "2026-01-02")])
    assert [r.status for r in reports.status_report(o).collect()] == ["pending"]


def test_repeated_ids_are_reported_with_their_count(spark):
    c = customers(spark, [(1, "A", None, "B", None), (1, "A", None, "B", None), (None, "C", None, "D", None),
                          (None, "E", None, "F", None)])
    o = spark.createDataFrame([], ORDERS)
    got = {(r.table_name, r.id): r.rows for r in quality.check_primary_key(c, o).collect()}
    assert got == {("shop_customers", 1): 2, ("shop_customers", None): 2}


@pytest.mark.parametrize("start,end,expected", [
    ("2026-01-01", "2026-01-01", "1.00"), ("2026-1-1", "2026-01-02", "3.00"), ("2025-01-01", "2025-12-31", "0.00"),
])
def test_range_edges(spark, start, end, expected):
    o = orders(spark, [(1, 1, "1.00", "pending", "2026-01-01"), (2, 1, "2.00", "cancelled", "2026-01-02")])
    assert reports.revenue_between(o, start, end).first()[0] == Decimal(expected)
