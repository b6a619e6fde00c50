"""Forecasts, mistyped amounts and waiting times, on made-up orders and against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopledger.operators import forecast, reports
from shopledger.plans import report_jobs, sql_restatements
from shopledger.sources.tables import ShopData
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

ORDERS = "id bigint, customer_id bigint, amount decimal(10,2), status string, order_date date"


def _error(expected: dict, actual: dict) -> float:
    return sum(abs(value - actual.get(month, 0.0)) for month, value in expected.items())


def _monthly(spark, revenue: dict):
    rows = [(i, i, value, "arrived", month) for i, (month, value) in enumerate(revenue.items())]
    return spark.createDataFrame(rows, "id bigint, customer_id bigint, amount double, status string, order_date date") \
        .withColumn("amount", F.col("amount").cast("decimal(10,2)"))


def test_forecast_follows_seasons_and_growth(spark):
    def revenue(year: int, month: int) -> float:
        return 1000 * 1.2 ** (year - 2021 + month / 12) * (3 if month == 12 else 0.4 if month == 7 else 1)

    past = {dt.date(y, m, 1): revenue(y, m) for y in range(2021, 2026) for m in range(1, 13)}
    monthly = forecast.monthly_revenue(_monthly(spark, past), "2026-01-01")
    got = {r.order_month: r.forecast for r in forecast.forecast_months(monthly, "2026-01-01", 12).collect()}
    actual = {month: revenue(2026, month.month) for month in got}
    last_year = {month: revenue(2025, month.month) for month in got}
    assert _error(got, actual) < 0.8 * _error(last_year, actual)
    assert got[dt.date(2026, 12, 1)] > 2 * got[dt.date(2026, 11, 1)] > 2 * got[dt.date(2026, 7, 1)]


def test_forecast_ignores_later_orders_and_copies(spark, small_dir):
    orders = ShopData(spark, small_dir).orders()

    def of(rows) -> list:
        return [round(r.forecast, 6) for r in forecast.forecast_months(forecast.monthly_revenue(rows, "2026-02-01"), "2026-02-01", 11)
                .orderBy("order_month").collect()]

    assert of(orders) == of(orders.where("order_date < '2026-02-01'")) \
        == of(orders.unionAll(orders.where("order_date >= '2026-02-01'")))


@pytest.mark.parametrize("past,expected", [({}, 0.0), ({dt.date(2026, 1, 9): 31.0}, 1.0), ({dt.date(2026, 1, 9): 99999999.99}, 0.0)])
def test_forecast_from_hardly_any_orders(spark, past, expected):
    monthly = forecast.monthly_revenue(_monthly(spark, past), "2026-02-01")
    got = forecast.forecast_months(monthly, "2026-02-01", 11).collect()
    assert [round(r.forecast, 6) for r in got if r.order_month.month == 3] == [31 * expected]
    assert len(got) == 11


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_waiting_times_match_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(rows_of_spark(report_jobs.time_to_second_order(spark, folder)),
                     rows_of_duck(duck(folder), sql_restatements()["time_to_second_order"]))


def test_waiting_times_of_a_few_customers(spark):
    days = {1: [0, 0, 5], 2: [0, 3], 3: [10], 4: [30, 31, 32], 5: [40], 6: [2, 5]}
    start = dt.date(2026, 1, 1)
    rows = [(c * 10 + i, c, None, "pending", start + dt.timedelta(d)) for c, own in days.items() for i, d in enumerate(own)]
    clock = start + dt.timedelta(31)
    got = reports.time_to_second_order(spark.createDataFrame(rows, ORDERS), F.lit(clock)).orderBy("days").collect()
    waits, share, expected = defaultdict(int), 1.0, []
    for own in days.values():
        if own[0] <= 31:
            waits[(own[1] - own[0] if len(own) > 1 else 31 - own[0], len(own) > 1)] += 1
    for n in sorted({d for d, back in waits if back}):
        at_risk = sum(w for (d, _), w in waits.items() if d >= n)
        share *= 1 - waits[n, True] / at_risk
        expected.append((n, at_risk, waits[n, True], pytest.approx(share)))
    assert [tuple(r) for r in got] == expected
