"""Bringing the customer revenue report up to date with new orders only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.schemas import MONEY_TYPE


def revenue_changes(report: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Updated report rows of the customers named by new orders.

    New orders are reduced to one row per customer (map-side partial
    aggregation) before they meet the report, so a customer with a great
    many new orders costs one row per task in the shuffle.  Orders of
    customers missing from the report change nothing.
    """
    delta = new_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("new_orders"), F.sum("amount").alias("new_revenue"))
    joined = report.join(delta, report["id"] == delta["customer_id"], "inner")
    return joined.select(
        "id", "name", "city",
        (F.col("orders") + F.col("new_orders")).cast("bigint").alias("orders"),
        (F.col("revenue") + F.col("new_revenue")).cast(MONEY_TYPE).alias("revenue"))
