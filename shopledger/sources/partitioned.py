"""The order table stored as a folder partitioned by order month.

A date-range report then reads only the months its range overlaps: the
filter on ``order_month`` prunes whole folders before any file is opened,
and the filter on ``order_date`` is pushed into the Parquet scan of the
remaining files.  A filter on ``order_date`` alone would prune nothing,
because the partition column is a different column.
"""

from __future__ import annotations

import datetime as _dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.columns import money
from shopledger.schemas import ORDERS
from shopledger.session import full_path

PARTITION = "order_month"
MONTHLY_ORDERS = T.StructType(ORDERS.fields + [T.StructField(PARTITION, T.DateType(), True)])


class UnsafeOverwrite(RuntimeError):
    """An overwrite whose target holds files the written DataFrame reads."""


def with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(PARTITION, F.trunc("order_date", "month"))


def _reads_from(df: DataFrame, path: str) -> bool:
    """Whether any input file of ``df`` is ``path`` or lies under it."""
    target = full_path(df.sparkSession, path)
    inputs = [full_path(df.sparkSession, unquote(f)) for f in df.inputFiles()]
    return any(f == target or f.startswith(target + "/") for f in inputs)


def write_orders_by_month(orders: DataFrame, path: str, mode: str = "errorifexists",
                          partitions: int | None = None) -> None:
    """Write orders to ``path``, one sub-folder per order month.

    Rows are range-partitioned on (order_month, order_date, id): every task
    writes a contiguous slice, so a busy month is spread over several tasks
    and files instead of one, and a task touches only a few month folders.
    An overwrite of a folder the input reads from is refused: Spark would
    delete the files before reading them.
    """
    if mode == "overwrite" and _reads_from(orders, path):
        raise UnsafeOverwrite(f"refusing to overwrite {path}: the rows to write are read from it")
    spark = orders.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    monthly = with_order_month(orders)
    (monthly.repartitionByRange(n, PARTITION, "order_date", "id")
     .sortWithinPartitions(PARTITION, "order_date", "id")
     .write.mode(mode).partitionBy(PARTITION).parquet(path))


def append_orders_by_month(new_orders: DataFrame, path: str, partitions: int | None = None) -> None:
    """Add orders to the folder; only the months they fall in get new files.

    New orders usually share one month (the day they were added), so rows
    are range-partitioned on (order_month, id): that month is written by
    many tasks, each a slice of ids, rather than by one.
    """
    spark = new_orders.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    monthly = with_order_month(new_orders)
    (monthly.repartitionByRange(n, PARTITION, "id").sortWithinPartitions(PARTITION, "id")
     .write.mode("append").partitionBy(PARTITION).parquet(path))


def read_orders_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned folder under the fixed order schema plus order_month."""
    return spark.read.schema(MONTHLY_ORDERS).parquet(path)


def _date(day: _dt.date):
    return F.lit(day.isoformat()).cast("date")


def _month_start(day: _dt.date) -> _dt.date:
    return day.replace(day=1)


def revenue_between(spark: SparkSession, path: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Revenue of orders dated start..end read from the month folders the range overlaps."""
    orders = read_orders_by_month(spark, path).where(
        F.col(PARTITION).between(_date(_month_start(start)), _date(_month_start(end)))
        & F.col("order_date").between(_date(start), _date(end)))
    return orders.agg(money(F.sum("amount")).alias("dates_revenue"))
