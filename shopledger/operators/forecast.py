"""Revenue expected in the coming months, from the months so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.schemas import MAX_AMOUNT
from shopledger.session import materialised

#: How much of last year's growth is expected to go on.
TREND_KEPT = 0.5
#: A year's growth is taken as at least and at most this.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def monthly_revenue(orders: DataFrame, before: str) -> DataFrame:
    """(month, ago, revenue) for every month from the first order to the one before ``before``, a first of month.

    Months without orders have 0.  Amounts at the column's maximum are entry
    errors and don't count.  ``ago`` is 1 for the latest month.
    """
    start = F.lit(before).cast("date")
    counted = orders.where((F.col("order_date") < start) & (F.col("amount") < F.lit(MAX_AMOUNT).cast("decimal(10,2)"))) \
        .groupBy(F.trunc("order_date", "month").alias("month")).agg(F.sum("amount").cast("double").alias("revenue"))
    counted = materialised(counted)
    months = counted.agg(F.min("month").alias("first")).where("first IS NOT NULL").select(F.explode(F.sequence(
        F.col("first"), F.add_months(start, -1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(counted, "month", "left").select(
        "month", F.months_between(start, "month").cast("int").alias("ago"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def forecast_months(monthly: DataFrame, start: str, months: int) -> DataFrame:
    """(order_month, forecast) for ``months`` months from ``start``, a first of month, out of ``monthly_revenue``.

    Revenue per day is the last year's level, carried on by a part of its
    growth, times the month's usual share.  That share is an average over the
    whole years so far and one year without seasons, so a single year is not
    taken for a rule.  Without any orders the forecast is 0.
    """
    days = F.day(F.last_day("month"))
    rates = materialised(monthly.select(F.month("month").alias("season"), F.floor((F.col("ago") - 1) / 12).alias("year"),
                                        (F.col("revenue") / days).alias("rate")))
    in_year = Window.partitionBy("year")
    shares = rates.withColumn("level", F.avg("rate").over(in_year)).withColumn("months", F.count(F.lit(1)).over(in_year)) \
        .where("months = 12 AND level > 0").groupBy("season") \
        .agg(((F.sum(F.col("rate") / F.col("level")) + 1) / (F.count(F.lit(1)) + 1)).alias("share"))
    levels = {r.year: r.level for r in rates.where("year < 2").groupBy("year").agg(F.avg("rate").alias("level")).collect()}
    level, earlier = levels.get(0, 0.0), levels.get(1, 0.0)
    growth = min(max(level / earlier, LEAST_GROWTH), MOST_GROWTH) if level and earlier else 1.0
    # The level stands for the middle of the last year.
    years = (F.col("ahead") + 6.5) / 12
    coming = monthly.sparkSession.range(months).select(
        F.col("id").alias("ahead"), F.add_months(F.lit(start).cast("date"), F.col("id").cast("int")).alias("month"))
    expected = F.lit(level) * F.pow(F.lit(growth), years * TREND_KEPT) * F.coalesce("share", F.lit(1.0)) * days
    return coming.withColumn("season", F.month("month")).join(shares, "season", "left") \
        .select(F.col("month").alias("order_month"), expected.alias("forecast"))
