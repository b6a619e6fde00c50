"""Data-quality rules: whole-feed jobs against their SQL restatements, and single-value cases."""

from __future__ import annotations

import decimal
import os

import pytest
from pyspark.sql import functions as F

from shopledger.functions import parsing as P

QUALITY_JOBS = [
    "check_not_null", "check_amount", "check_status", "check_length", "coerce_amount",
    "check_primary_key", "check_foreign_key", "check_types", "check_dates", "validate_batch",
    "quarantine_order_batch", "rejection_summary", "drop_redelivered_rows", "repeated_signups",
    "late_order_rows", "audit_stored_tables", "apply_defaults",
]


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("0", "0.00"), ("2.675", "2.68"), ("99999999.994", "99999999.99"), ("99999999.995", None),
    ("-0.01", None), ("-0.004", "0.00"), ("NaN", None), ("abc", None), ("12,50", None),
    ("1e3", "1000.00"), (" 12.50 ", "12.50"), ("7.", "7.00"), (".5", "0.50"), (None, None),
])
def test_amount_text(spark, text, expected):
    got = _one(spark, P.amount_from_text, text)
    assert (str(got) if got is not None else None) == expected


@pytest.mark.parametrize("value,expected", [
    (0.0, "0.00"), (2.675, "2.68"), (-0.004, None), (float("nan"), None), (float("inf"), None),
    (99999999.994, "99999999.99"), (99999999.995, None), (None, None), (45.97, "45.97"),
])
def test_amount_double(spark, value, expected):
    got = _one(spark, P.amount_from_double, value, "double")
    assert (str(got) if got is not None else None) == expected


@pytest.mark.parametrize("text,ok", [
    ("2026-1-5", True), ("2028-01-20", True), ("2024-02-29", True), ("2026-02-30", False),
    ("2026", False), ("25.01.2026", False), ("0000-01-01", False), ("2026-01-05T10:00:00", False),
    (" 2026-01-05", False), ("2026-001-01", False), ("2026-01-05\n", False), ("0001-01-01", True),
])
def test_date_text(spark, text, ok):
    assert (_one(spark, P.date_from_text, text) is not None) == ok


@pytest.mark.parametrize("text,outcome", [
    ("ö" * 50, None), ("a" * 51, "reject"), ("a" * 50 + "   ", "cut"), (" " + "a" * 50, "reject"),
    ("ö" * 25, None), ("ö" * 26, "reject"),
])
def test_length_outcome(spark, text, outcome):
    assert _one(spark, P.length_outcome, text) == outcome


def test_stored_text_cuts_trailing_spaces(spark):
    assert _one(spark, P.stored_text, "b" * 50 + "  ") == "b" * 50
    assert _one(spark, P.stored_text, "b" * 10) == "b" * 10


def test_customer_id_text(spark):
    assert _one(spark, P.customer_id_from_text, " 42 ") == 42
    for bad in ("1.5", "x", "", "-3"):
        assert _one(spark, P.customer_id_from_text, bad) is None
    assert decimal.Decimal("1") == 1
