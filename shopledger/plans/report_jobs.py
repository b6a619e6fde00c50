"""Revenue reports over the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators import accounts, reports
from shopledger.schemas import DEFAULT_CLOCK
from shopledger.sources.tables import ShopData

DEFAULT_START = "2025-12-01"
DEFAULT_END = "2026-01-25"


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue of every customer over all statuses."""
    d = ShopData(spark, data_dir)
    return reports.customer_revenue(d.customers(), d.orders())


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer revenue report without ids, highest revenue first."""
    d = ShopData(spark, data_dir)
    return reports.customer_report(d.customers(), d.orders())


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders and revenue per city label."""
    d = ShopData(spark, data_dir)
    return reports.city_report(d.customers(), d.orders(where=reports.is_completed("status")))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and count per status label."""
    return reports.status_report(ShopData(spark, data_dir).orders())


def revenue_between(spark: SparkSession, data_dir: str, start_date: str = DEFAULT_START,
                    end_date: str = DEFAULT_END) -> DataFrame:
    """Revenue of orders dated within a closed range of days."""
    return reports.revenue_between(
        ShopData(spark, data_dir).orders(where=reports.date_range_filter(start_date, end_date)), start_date, end_date)


def revenue_between_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every stored date range, flagging invalid ranges."""
    d = ShopData(spark, data_dir)
    return reports.revenue_between_ranges(d.raw("revenue_ranges"), d.orders())


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per order date."""
    return reports.daily_revenue(ShopData(spark, data_dir).orders())


def status_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status report split by order month."""
    return reports.status_revenue_by_month(ShopData(spark, data_dir).orders())


def city_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per city label and status."""
    d = ShopData(spark, data_dir)
    return reports.city_status_matrix(d.customers(), d.orders())


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who never ordered."""
    d = ShopData(spark, data_dir)
    return reports.customers_without_orders(d.customers(), d.orders())


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders of customers missing from the customer table."""
    d = ShopData(spark, data_dir)
    # Repeated customer rows change nothing here; removing them would keep a busy customer's orders in one task.
    return reports.orphan_orders(d.orders(), d.raw("shop_customers"))


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of report totals and whether they balance."""
    d = ShopData(spark, data_dir)
    return reports.reconcile_report_totals(d.customers(), d.orders())


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's display name from the parts that are present."""
    return reports.display_names(ShopData(spark, data_dir).customers())


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names and city labels shared by two or more customers."""
    return reports.namesakes(ShopData(spark, data_dir).customers())


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored customer row, copies included, read under the fixed schema."""
    return ShopData(spark, data_dir).raw("shop_customers")


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored order row, copies included, read under the fixed schema."""
    return ShopData(spark, data_dir).raw("shop_orders")


def monthly_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer sign-up month and order month."""
    d = ShopData(spark, data_dir)
    return reports.monthly_cohort_revenue(d.customers(), d.orders())


def top_customers_by_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k highest-revenue customers of every city label."""
    d = ShopData(spark, data_dir)
    return reports.top_customers_by_city(d.customers(), d.orders(), k)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days between consecutive orders of every customer with two or more orders."""
    d = ShopData(spark, data_dir)
    return reports.repeat_purchase_interval(d.orders(), d.tasks("shop_orders"))


def lapsed_customers(spark: SparkSession, data_dir: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Customers whose last order is more than three times their median interval ago, on the clock's day."""
    d = ShopData(spark, data_dir)
    day = F.to_date(F.lit(clock).cast("timestamp_ntz"))
    return reports.lapsed_customers(d.customers(), d.orders(where=F.col("order_date") <= day), day,
                                    tasks=d.tasks("shop_orders"))


def time_to_second_order(spark: SparkSession, data_dir: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """How long new customers take to order again, counting those who still wait on the clock's day."""
    day = F.to_date(F.lit(clock).cast("timestamp_ntz"))
    return reports.time_to_second_order(ShopData(spark, data_dir).orders(where=F.col("order_date") <= day), day)


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers ranked by revenue, with the few who bring most of it in class A."""
    d = ShopData(spark, data_dir)
    return accounts.customer_abc_classes(d.customers(), d.orders())
