"""Revenue reports over the stored customers and orders.

Inputs are DataFrames of *distinct* rows (see ``sources.tables.distinct_by``).
Orders are always aggregated per customer before they meet the customer
table: the partial aggregation runs map-side, so a customer who holds a large
share of all orders is reduced to one row per task before any shuffle, and
the join afterwards is one row per customer on each side.  Revenue is an
exact decimal sum, returned as DECIMAL(20,2).
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.columns import city_label, display_name, money, report_name
from shopledger.functions.parsing import date_from_text
from shopledger.schemas import MONEY_TYPE, OPEN_OR_CANCELLED, UNKNOWN_CITY
from shopledger.session import checkpoint_root


def is_completed(status: str | Column = "status", open_or_cancelled=OPEN_OR_CANCELLED) -> Column:
    """A completed order: any status other than pending and cancelled, later labels included."""
    s = F.col(status) if isinstance(status, str) else status
    return ~s.isin(*open_or_cancelled)


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """(customer_id, orders, revenue) over every status."""
    return orders.groupBy("customer_id").agg(
        F.count("id").alias("orders"), F.sum("amount").alias("revenue"))


def customer_revenue(customers: DataFrame, orders: DataFrame, unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """Order count and revenue for every customer, customers without orders included.

    Columns: id, name, city, orders, revenue.  Orders of customers that do
    not exist appear in no row.
    """
    per_customer = orders_per_customer(orders)
    c = customers.select("id", "first_name", "middle_name", "last_name", "city")
    joined = c.join(per_customer, c["id"] == per_customer["customer_id"], "left")
    return joined.select(
        c["id"],
        report_name().alias("name"),
        city_label("city", unknown_city).alias("city"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        money("revenue").alias("revenue"),
    )


def customer_report(customers: DataFrame, orders: DataFrame, unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """customer_revenue without ids, highest revenue first, ties by customer id.

    Namesakes stay separate rows.
    """
    return (customer_revenue(customers, orders, unknown_city)
            .orderBy(F.col("revenue").desc(), F.col("id").asc())
            .drop("id"))


def city_report(customers: DataFrame, orders: DataFrame, unknown_city: str = UNKNOWN_CITY,
                open_or_cancelled=OPEN_OR_CANCELLED) -> DataFrame:
    """Count and revenue of completed orders per city label, highest revenue first.

    Every label held by a customer appears, with 0 and 0.00 when none of its
    customers completed an order.  The status filter runs before the join;
    inside the aggregate it would drop cities without completed orders.
    """
    done = orders_per_customer(orders.where(is_completed("status", open_or_cancelled)))
    c = customers.select("id", city_label("city", unknown_city).alias("city"))
    joined = c.join(done, c["id"] == done["customer_id"], "left")
    return (joined.groupBy("city")
            .agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("city_orders"),
                 money(F.sum("revenue")).alias("city_revenue"))
            .orderBy(F.col("city_revenue").desc(), F.col("city").asc()))


def status_report(orders: DataFrame) -> DataFrame:
    """Revenue and count per status that occurs, highest revenue first, ties by status."""
    return (orders.groupBy("status")
            .agg(money(F.sum("amount")).alias("status_revenue"),
                 F.count("id").cast("bigint").alias("status_orders"))
            .orderBy(F.col("status_revenue").desc(), F.col("status").asc()))


def parse_report_date(text) -> _dt.date:
    """Validate one report date text on the driver; the rule of ``date_from_text``.

    Raises ValueError for NULL, malformed or impossible dates.
    """
    if not isinstance(text, str) or not re.fullmatch(r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        raise ValueError(f"not a year-month-day date: {text!r}")
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return _dt.date(y, m, d)
    except ValueError as exc:
        raise ValueError(f"not a calendar day: {text!r}") from exc


def check_date_range(start_date, end_date) -> tuple[_dt.date, _dt.date]:
    start, end = parse_report_date(start_date), parse_report_date(end_date)
    if start > end:
        raise ValueError(f"start date {start_date!r} is after end date {end_date!r}")
    return start, end


def date_range_filter(start_date: str, end_date: str, column: str = "order_date") -> Column:
    """``column`` between two validated report dates, both included, as literals the scan can use."""
    start, end = check_date_range(start_date, end_date)
    return F.col(column).between(date_literal(start), date_literal(end))


def revenue_between(orders: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Total revenue of orders dated from start to end, both days included, all statuses.

    One row, ``dates_revenue``, 0.00 when nothing matches.  Bad, NULL or
    reversed dates raise ValueError before any job runs.  Both bounds are
    literals, so they reach the Parquet scan as pushed filters.
    """
    return (orders.where(date_range_filter(start_date, end_date))
            .agg(money(F.sum("amount")).alias("dates_revenue")))


def date_literal(day: _dt.date) -> Column:
    """A DATE literal; built from text so every year from 1 to 9999 converts."""
    return F.lit(day.isoformat()).cast("date")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Order count and revenue for every order date that has an order."""
    return orders.groupBy("order_date").agg(
        F.count("id").cast("bigint").alias("orders"), money(F.sum("amount")).alias("revenue"))


def revenue_between_ranges(ranges: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue for every stored date range at once.

    Each range is validated by the rules of ``revenue_between``; invalid
    ones get ``valid = false`` and NULL revenue.  Orders are reduced to one
    row per order day (map-side partial aggregation), then to a running total
    over a dense calendar from the first to the last order day.  A range's
    revenue is the running total at its end minus the running total on the
    day before its start: two equi-joins on the day, never a join of every
    range with every day.  The calendar has one row per day of the order
    date span (a few thousand rows per decade), whatever the number of orders.
    """
    r = ranges.select(
        "range_id",
        date_from_text("start_date").alias("start_day"),
        date_from_text("end_date").alias("end_day"),
    )
    valid = F.coalesce(F.col("start_day").isNotNull() & F.col("end_day").isNotNull()
                       & (F.col("start_day") <= F.col("end_day")), F.lit(False))
    r = r.select("range_id", valid.alias("valid"),
                 F.when(valid, F.col("start_day")).alias("start_day"),
                 F.when(valid, F.col("end_day")).alias("end_day"))

    ok = r.where("valid")
    # Both ends of every valid range, looked up in one join: the running total
    # through the end day, and through the day before the start.
    ends = ok.select("range_id", F.col("end_day").alias("day"), F.lit(1).alias("sign")).union(
        ok.select("range_id", F.date_sub("start_day", 1).alias("day"), F.lit(-1).alias("sign")))
    running = running_revenue_calendar(orders, ends.select("day"))
    totals = (ends.join(running, "day", "left")
              .groupBy("range_id")
              .agg(F.sum(F.col("sign") * F.coalesce("through", F.lit(0))).alias("revenue")))
    return r.join(totals, "range_id", "left").select(
        "range_id", "valid", "start_day", "end_day",
        F.when(F.col("valid"), F.col("revenue").cast(MONEY_TYPE)).alias("dates_revenue"))


def running_revenue_calendar(orders: DataFrame, extra_days: DataFrame | None = None) -> DataFrame:
    """(day, through): revenue of all orders dated on or before each day.

    One row per calendar day from the first to the last of the order dates
    and ``extra_days`` (a one-column DataFrame of dates the caller will look
    up), so every lookup is an equi-join that finds its day.  The table's
    size is the date span, at most a few million days, never the order count.
    """
    days = orders.groupBy(F.col("order_date").alias("day")).agg(F.sum("amount").alias("day_revenue"))
    # One row per order day: checkpointed once so the orders are read once,
    # however many times the small calendar steps below use it.
    checkpoint_root(orders.sparkSession)
    days = days.checkpoint(eager=True)
    edges = days.select("day")
    if extra_days is not None:
        edges = edges.union(extra_days.select("day"))
    span = edges.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    dense = (calendar.join(days, "day", "left")
             .select("day", F.trunc("day", "month").alias("month"),
                     F.coalesce("day_revenue", F.lit(0)).alias("day_revenue")))
    # Prefix sums in two levels: within each month (one window partition per
    # month), plus the total of all earlier months from the per-month table,
    # which has one row per month of the span.
    within = dense.withColumn("within", F.sum("day_revenue").over(
        Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    months = dense.groupBy("month").agg(F.sum("day_revenue").alias("month_revenue"))
    earlier = months.select("month", F.coalesce(F.sum("month_revenue").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return within.join(earlier, "month").select(
        "day", (F.col("before") + F.col("within")).cast(MONEY_TYPE).alias("through"))


def status_revenue_by_month(orders: DataFrame) -> DataFrame:
    """Order count and revenue per (first day of the order month, status)."""
    return (orders.groupBy(F.trunc("order_date", "month").alias("order_month"), "status")
            .agg(F.count("id").cast("bigint").alias("orders"), money(F.sum("amount")).alias("revenue")))


def city_status_matrix(customers: DataFrame, orders: DataFrame, unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """Order count and revenue per (city label, status), orders of known customers only.

    Orders are first reduced to (customer_id, status) so the join carries at
    most one row per customer and status.
    """
    per = orders.groupBy("customer_id", "status").agg(
        F.count("id").alias("n"), F.sum("amount").alias("rev"))
    c = customers.select("id", city_label("city", unknown_city).alias("city"))
    joined = c.join(per, c["id"] == per["customer_id"], "inner")
    return (joined.groupBy("city", "status")
            .agg(F.sum("n").cast("bigint").alias("orders"), money(F.sum("rev")).alias("revenue")))


def customers_without_orders(customers: DataFrame, orders: DataFrame,
                             unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """Customers with no order of any status: id, name, city."""
    # One row per customer and task, so a busy customer's orders don't meet in one task.
    ordered = orders.groupBy(F.col("customer_id").alias("id")).agg(F.lit(True)).select("id")
    return (customers.join(ordered, "id", "left_anti")
            .select("id", report_name().alias("name"), city_label("city", unknown_city).alias("city")))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer_id is not a customer id, with their stored columns."""
    known = customers.select(F.col("id").alias("customer_id"))
    return orders.join(known, "customer_id", "left_anti").select(
        "id", "customer_id", "amount", "status", "order_date")


def reconcile_report_totals(customers: DataFrame, orders: DataFrame,
                            open_or_cancelled=OPEN_OR_CANCELLED) -> DataFrame:
    """One row of report totals that must agree.

    customer_total + orphan_total = status_total, and city_total +
    orphan_completed_total = completed_total.  Every order is tagged once as
    known or orphan (a semi-join flag) and all six totals come from one
    aggregation over the tagged orders.
    """
    per = orders.groupBy("customer_id").agg(
        F.sum("amount").alias("rev"),
        F.sum(F.when(is_completed("status", open_or_cancelled), F.col("amount"))).alias("done"))
    known = customers.select(F.col("id").alias("customer_id")).withColumn("known", F.lit(True))
    tagged = per.join(known, "customer_id", "left").withColumn(
        "known", F.coalesce("known", F.lit(False)))
    t = tagged.agg(
        money(F.sum(F.when(F.col("known"), F.col("rev")))).alias("customer_total"),
        money(F.sum("rev")).alias("status_total"),
        money(F.sum(F.when(~F.col("known"), F.col("rev")))).alias("orphan_total"),
        money(F.sum(F.when(F.col("known"), F.col("done")))).alias("city_total"),
        money(F.sum("done")).alias("completed_total"),
        money(F.sum(F.when(~F.col("known"), F.col("done")))).alias("orphan_completed_total"),
    )
    return t.withColumn("balanced", F.coalesce(
        ((F.col("customer_total") + F.col("orphan_total")) == F.col("status_total"))
        & ((F.col("city_total") + F.col("orphan_completed_total")) == F.col("completed_total")),
        F.lit(False)))



def display_names(customers: DataFrame) -> DataFrame:
    """(id, display_name): name parts joined by single spaces, NULL and empty parts left out."""
    return customers.select("id", display_name().alias("display_name"))


def namesakes(customers: DataFrame, unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """(name, city, customers) for report names and city labels held by two or more customers."""
    labelled = customers.select("id", report_name().alias("name"), city_label("city", unknown_city).alias("city"))
    return (labelled.groupBy("name", "city").agg(F.count("id").alias("customers"))
            .where(F.col("customers") > 1))


def monthly_cohort_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (cohort month, order month): ordering customers, orders and revenue.

    A customer's cohort is the month of ``created_at``.  Orders are first
    reduced to one row per customer and order month, so the join with the
    customers carries at most one row per customer and month.
    """
    per = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("id").alias("n"), F.sum("amount").alias("rev"))
    cohorts = customers.select(F.col("id").alias("customer_id"),
                               F.trunc(F.to_date("created_at"), "month").alias("cohort_month"))
    return (per.join(cohorts, "customer_id").groupBy("cohort_month", "order_month")
            .agg(F.count("customer_id").alias("customers"), F.sum("n").cast("bigint").alias("orders"),
                 money(F.sum("rev")).alias("revenue")))


def top_customers_by_city(customers: DataFrame, orders: DataFrame, k: int = 3, spread: int = 64,
                          unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """The ``k`` customers with the highest revenue per city label, ties by id; the limit is the report.

    Ranking runs in two rounds: within (city, one of ``spread`` buckets of
    ids) and then within the city over at most k * spread survivors, so a
    city holding a large share of all customers is never sorted in one task.
    """
    rev = customer_revenue(customers, orders, unknown_city)
    order = [F.col("revenue").desc(), F.col("id").asc()]
    bucket = F.pmod(F.xxhash64("id"), F.lit(spread))
    first = (rev.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("city", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("city").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("city", F.col("rank").cast("int"), "id", "name", "revenue")


def repeat_purchase_interval(orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """(customer_id, orders, median_days): median days between a customer's consecutive orders.

    Orders are first reduced to (customer, order day, count) rows, so even a
    customer holding a third of all orders has at most one row per calendar
    day when the window looks at the previous day.  A day with c orders
    contributes c - 1 gaps of 0 days and one gap to the previous order day;
    the exact median is taken over those gaps with their counts as weights.
    Customers with a single order have no gap and no row.  A large table's
    rows are grouped in ``tasks`` tasks.
    """
    return _purchase_rhythm(orders, tasks).select("customer_id", "orders", "median_days")


def _purchase_rhythm(orders: DataFrame, tasks: int | None) -> DataFrame:
    """(customer_id, orders, median_days, last_order) of customers with two or more orders."""
    # Dealt by customer and day first, so that a busy customer's orders don't meet in one task.
    dealt = orders.repartition(tasks, "customer_id", "order_date") if tasks else orders
    days = dealt.groupBy("customer_id", "order_date").agg(F.count("id").alias("n"))
    if tasks:
        days = days.repartition(tasks, "customer_id")
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", prev))
    # Each day gives (gap to the previous order day, weight 1) and (0 days, n - 1): one pass.
    entries = F.array_compact(F.array(
        F.when(F.col("gap").isNotNull(), F.struct(F.col("gap").alias("days"), F.lit(1).alias("weight"))),
        F.when(F.col("n") > 1, F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("weight")))))
    weighted = gaps.select("customer_id", "order_date", F.inline(entries))
    per = weighted.groupBy("customer_id").agg(
        F.expr("percentile(days, 0.5, weight)").alias("median_days"),
        (F.sum("weight") + 1).cast("bigint").alias("orders"), F.max("order_date").alias("last_order"))
    return per


def lapsed_customers(customers: DataFrame, orders: DataFrame, day: Column, factor: float = 3.0,
                     tasks: int | None = None) -> DataFrame:
    """(customer_id, last_order, median_days, days_since): customers who have stopped ordering as of ``day``.

    Their last order is more than ``factor`` times their median interval ago.
    Orders dated after ``day`` don't count; customers need two others.  A
    large table's rows are grouped in ``tasks`` tasks.
    """
    rhythm = _purchase_rhythm(orders.where(F.col("order_date") <= day), tasks) \
        .withColumn("days_since", F.datediff(day, "last_order")) \
        .where(F.col("days_since") > factor * F.col("median_days"))
    return rhythm.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi") \
        .select("customer_id", "last_order", "median_days", "days_since")


def time_to_second_order(orders: DataFrame, clock_day: Column) -> DataFrame:
    """(days, at_risk, ordered, still_waiting): how long customers wait from their first order to the second.

    Customers with one order still wait on ``clock_day`` and count as far as
    they have waited; later orders are ignored.  ``ordered`` customers came back
    after exactly ``days``, out of ``at_risk`` who had waited that long.
    ``still_waiting`` is the share of customers expected not to be back by then.
    """
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    # Each task hands on two orders of a customer at most, however many there are.
    first_two = orders.where(F.col("order_date") <= clock_day).select("customer_id", "order_date") \
        .withColumn("place", F.row_number().over(by_date)).where(F.col("place") <= 2)
    waits = first_two.groupBy("customer_id").agg(F.min("order_date").alias("first"), F.max("order_date").alias("second"),
                                                 (F.count(F.lit(1)) == 2).alias("back")) \
        .select(F.datediff(F.when(F.col("back"), F.col("second")).otherwise(clock_day), "first").alias("days"), "back")
    counts = waits.groupBy("days").agg(F.count(F.lit(1)).alias("waited"), F.count_if("back").alias("ordered"))
    # One row per number of days from here on.
    longer = Window.orderBy(F.desc("days"))
    curve = counts.withColumn("at_risk", F.sum("waited").over(longer)).where(F.col("ordered") > 0)
    return curve.select("days", "at_risk", "ordered", F.product(1 - F.col("ordered") / F.col("at_risk"))
                        .over(Window.orderBy("days")).alias("still_waiting"))
