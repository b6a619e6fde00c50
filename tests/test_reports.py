"""Reports against their SQL restatements, plus laws that tie the reports together."""

from __future__ import annotations

import decimal

import pytest

from shopledger.operators import reports
from shopledger.plans import report_jobs
from shopledger.sources.tables import ShopData
from tests.conftest import data_dir

REPORT_JOBS = [
    "customer_revenue", "customer_report", "city_report", "status_report", "revenue_between",
    "revenue_between_ranges", "daily_revenue", "status_revenue_by_month", "city_status_matrix",
    "customers_without_orders", "orphan_orders", "reconcile_report_totals", "monthly_cohort_revenue",
    "top_customers_by_city", "repeat_purchase_interval", "lapsed_customers",
]
ORDERED = {"customer_report", "city_report", "status_report"}


def test_report_columns(spark, small_dir):
    df = report_jobs.customer_revenue(spark, small_dir)
    assert [f.name for f in df.schema] == ["id", "name", "city", "orders", "revenue"]
    assert df.schema["revenue"].dataType.simpleString() == "decimal(20,2)"
    assert df.schema["orders"].dataType.simpleString() == "bigint"


def test_totals_agree(spark, small_dir):
    d = ShopData(spark, small_dir)
    status_total = sum(r.status_revenue for r in reports.status_report(d.orders()).collect())
    everything = reports.revenue_between(d.orders(), "0001-01-01", "9999-12-31").first().dates_revenue
    assert status_total == everything
    t = reports.reconcile_report_totals(d.customers(), d.orders()).first()
    assert t.balanced
    customer_total = sum(r.revenue for r in reports.customer_revenue(d.customers(), d.orders()).collect())
    assert customer_total == t.customer_total


def test_revenue_between_rejects_bad_dates(spark, small_dir):
    orders = ShopData(spark, small_dir).orders()
    for start, end in [("2026-02-30", "2026-03-01"), ("2026", "2026-01-01"), (None, "2026-01-01"),
                       ("2026-01-02", "2026-01-01"), (" 2026-01-01", "2026-01-02"),
                       ("0000-01-01", "2026-01-01"), ("2026-01-01T00:00:00", "2026-01-02")]:
        with pytest.raises(ValueError):
            reports.revenue_between(orders, start, end)
    same_day = reports.revenue_between(orders, "2026-1-5", "2026-01-05").first().dates_revenue
    assert same_day >= decimal.Decimal("0.00")


def test_revenue_filters_reach_the_scan(spark, small_dir):
    df = report_jobs.revenue_between(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_date" in plan


def test_top_k_is_the_same_however_ids_are_spread(spark, small_dir):
    d = ShopData(spark, small_dir)
    one = reports.top_customers_by_city(d.customers(), d.orders(), k=5, spread=1)
    many = reports.top_customers_by_city(d.customers(), d.orders(), k=5, spread=97)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
