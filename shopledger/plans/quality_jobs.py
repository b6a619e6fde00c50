"""Data-quality jobs over the landing feeds and stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import accounts, quality
from shopledger.schemas import DEFAULT_CLOCK, FEEDS
from shopledger.session import scratch_folder
from shopledger.sources.tables import ShopData


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing required value in the four landing feeds."""
    d = ShopData(spark, data_dir)
    return quality.check_not_null({f: d.feed(f) for f in FEEDS})


def check_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amounts below zero in raw orders, requests and sign-ups."""
    d = ShopData(spark, data_dir)
    return quality.check_amount(d.feed("order_batch"), d.feed("order_requests"), d.feed("signup_batch"))


def check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with a status outside the four labels."""
    return quality.check_status(ShopData(spark, data_dir).feed("order_batch"))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and city texts over 50 characters, to reject or to cut."""
    d = ShopData(spark, data_dir)
    return quality.check_length({f: d.feed(f) for f in ("customer_batch", "signup_batch")})


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amount text converted to cents."""
    return quality.coerce_amount(ShopData(spark, data_dir).feed("order_batch"))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one row of the stored tables."""
    d = ShopData(spark, data_dir)
    return quality.check_primary_key(d.dealt("shop_customers"), d.dealt("shop_orders"))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming orders of unknown customers."""
    d = ShopData(spark, data_dir)
    return quality.check_foreign_key(d.feed("order_batch"), d.feed("order_requests"), d.raw("shop_customers"))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-integer customer ids in raw orders and amounts that are not finite."""
    d = ShopData(spark, data_dir)
    return quality.check_types(d.feed("order_batch"), d.feed("order_requests"), d.feed("signup_batch"))


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order dates that are not valid year-month-day dates."""
    return quality.check_dates(ShopData(spark, data_dir).feed("order_batch"))


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily drop of customers and of raw orders: does it load?"""
    d = ShopData(spark, data_dir)
    return quality.validate_batch(d.feed("customer_batch"), d.feed("order_batch"), d.customers())


def quarantine_order_batch(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Split raw orders into a load area and a quarantine area; return (seq, accepted, rules).

    Rows are judged once and written in one pass, partitioned by area:
    ``<out_root>/area=load`` holds loadable rows with their typed values,
    ``<out_root>/area=quarantine`` the other rows with the rules they break.
    """
    out_root = out_root or scratch_folder(spark, "order-quarantine")
    d = ShopData(spark, data_dir)
    ruled = quality.order_batch_rules(d.feed("order_batch"), d.customers())
    area = F.when(F.size("rules") == 0, F.lit("load")).otherwise(F.lit("quarantine")).alias("area")
    ruled.select("*", area).write.mode("errorifexists").partitionBy("area").parquet(out_root)
    stored = spark.read.parquet(out_root)
    return stored.select("seq", (F.col("area") == "load").alias("accepted"), "rules")


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per feed and rule."""
    d = ShopData(spark, data_dir)
    return quality.rejection_summary(d.feed("customer_batch"), d.feed("order_batch"),
                                     d.feed("order_requests"), d.feed("signup_batch"), d.customers())


def drop_redelivered_rows(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each landing feed without redelivered copies; count rows read, kept and removed.

    ``<out_root>/<feed>`` receives one row per seq.
    """
    out_root = out_root or scratch_folder(spark, "distinct-feeds")
    d = ShopData(spark, data_dir)
    for feed in FEEDS:
        d.feed(feed).write.mode("errorifexists").parquet(f"{out_root}/{feed}")
    counts = [d.raw(f).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f).alias("feed"), "rows")
              .join(spark.read.parquet(f"{out_root}/{f}").agg(F.count(F.lit(1)).alias("distinct_rows"))
                    .select(F.lit(f).alias("feed"), "distinct_rows"), "feed")
              for f in FEEDS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("removed", F.col("rows") - F.col("distinct_rows"))


def repeated_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups sent more than once with identical content."""
    return quality.repeated_signups(ShopData(spark, data_dir).feed("signup_batch"))


def late_order_rows(spark: SparkSession, data_dir: str, lag_days: int = 7) -> DataFrame:
    """Raw orders received more than ``lag_days`` after their order date."""
    return quality.late_order_rows(ShopData(spark, data_dir).feed("order_batch"), lag_days)


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, reference, label, range and length rules over the stored tables."""
    d = ShopData(spark, data_dir)
    return quality.audit_stored_tables(d.raw("shop_customers"), d.raw("shop_orders"))


def apply_defaults(spark: SparkSession, data_dir: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Order requests with status and order date filled with their defaults."""
    d = ShopData(spark, data_dir)
    return quality.apply_defaults(d.feed("order_requests"), F.lit(clock).cast("timestamp_ntz"))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who probably opened a second account soon after their first, for review."""
    return accounts.duplicate_customers(ShopData(spark, data_dir).customers())
