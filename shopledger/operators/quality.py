"""The shop's data rules, applied to whole feeds and tables.

A rule never stops at the first bad row.  Each function returns the
offending rows (or rule names per row) as a DataFrame, so a whole daily drop
is judged at once and only counts or small samples reach the driver.

Inputs are feeds with redelivered copies already removed (one row per seq)
unless a function says otherwise.  Checking a customer id against the
customer table is a left join with the distinct customer ids; a hot customer
id is split by adaptive execution's skew-join handling rather than landing
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import parsing as P
from shopledger.schemas import MAX_TEXT_LENGTH, NAME_COLUMNS, STATUS_LABELS
from shopledger.session import materialised

# Rule names, as reported in rule lists and summaries.
NOT_NULL, TYPE, FOREIGN_KEY, AMOUNT, STATUS, DATE, LENGTH = (
    "not_null", "type", "foreign_key", "amount", "status", "date", "length")


def tagged_rules(rules: dict[str, Column]) -> Column:
    """Sorted array of the names of the rules whose condition is true."""
    tags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_sort(F.array_compact(F.array(*tags)))


def with_known_customer(df: DataFrame, key: str, customers: DataFrame, flag: str = "known") -> DataFrame:
    """Add a boolean column: whether ``df[key]`` is an id of ``customers`` (NULL key: false).

    Customers with the columns ``known_from`` and ``known_until`` are known only
    to rows whose ``day`` is not before the one and before the other; NULL is no limit.
    """
    period = [c for c in ("known_from", "known_until") if c in customers.columns]
    ids = materialised(customers.select(F.col("id").alias("_known_id"), *period).distinct()).withColumn(flag, F.lit(True))
    joined = df.join(ids, df[key] == ids["_known_id"], "left")
    known = F.coalesce(F.col(flag), F.lit(False))
    if period:
        known = known & F.coalesce(F.col("day") >= F.col("known_from"), F.lit(True)) \
            & F.coalesce(F.col("day") < F.col("known_until"), F.lit(True))
    return joined.withColumn(flag, known).drop("_known_id", *period)


# ---------------------------------------------------------------------------
# Per-feed row rules
# ---------------------------------------------------------------------------

def order_batch_rules(order_batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order rows with parsed values and the sorted list of rules each breaks.

    Columns: the feed's columns, ``customer_key`` BIGINT, ``amount_value``
    DECIMAL(10,2), ``order_day`` DATE, ``rules`` ARRAY<STRING>.
    """
    parsed = order_batch.select(
        "*",
        P.customer_id_from_text("customer_id").alias("customer_key"),
        P.amount_from_text("amount").alias("amount_value"),
        P.date_from_text("order_date").alias("order_day"),
    )
    flagged = with_known_customer(parsed, "customer_key", customers)
    c = F.col
    rules = {
        NOT_NULL: c("customer_id").isNull() | c("amount").isNull() | c("status").isNull()
        | c("order_date").isNull(),
        TYPE: c("customer_id").isNotNull() & ~P.is_customer_id_text("customer_id"),
        FOREIGN_KEY: P.is_customer_id_text("customer_id") & ~c("known"),
        AMOUNT: c("amount").isNotNull() & c("amount_value").isNull(),
        STATUS: c("status").isNotNull() & ~c("status").isin(*STATUS_LABELS),
        DATE: c("order_date").isNotNull() & c("order_day").isNull(),
    }
    return flagged.withColumn("rules", tagged_rules(rules)).drop("known")


def customer_batch_rules(customer_batch: DataFrame) -> DataFrame:
    """Customer rows with the rules each breaks: not_null and length."""
    c = F.col
    rules = {
        NOT_NULL: c("first_name").isNull() | c("last_name").isNull(),
        LENGTH: any_text_too_long(),
    }
    return customer_batch.withColumn("rules", tagged_rules(rules))


def order_request_rules(order_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Order requests with the rules each breaks and ``amount_value`` DECIMAL(10,2)."""
    flagged = with_known_customer(order_requests, "customer_id", customers)
    c = F.col
    rules = {
        NOT_NULL: c("customer_id").isNull() | c("amount").isNull(),
        TYPE: P.double_not_finite("amount"),
        FOREIGN_KEY: c("customer_id").isNotNull() & ~c("known"),
        AMOUNT: P.double_amount_rule("amount"),
    }
    return (flagged.withColumn("rules", tagged_rules(rules))
            .withColumn("amount_value", P.amount_from_double("amount")).drop("known"))


def signup_rules(signups: DataFrame) -> DataFrame:
    """Sign-ups with the rules each breaks and ``amount_value`` DECIMAL(10,2)."""
    c = F.col
    rules = {
        NOT_NULL: c("first_name").isNull() | c("last_name").isNull() | c("amount").isNull(),
        LENGTH: any_text_too_long(),
        TYPE: P.double_not_finite("amount"),
        AMOUNT: P.double_amount_rule("amount"),
    }
    return (signups.withColumn("rules", tagged_rules(rules))
            .withColumn("amount_value", P.amount_from_double("amount")))


def any_text_too_long() -> Column:
    fits = [P.fits_length(name, MAX_TEXT_LENGTH) for name in NAME_COLUMNS]
    ok = fits[0]
    for f in fits[1:]:
        ok = ok & f
    return ~ok


# ---------------------------------------------------------------------------
# Single-rule listings
# ---------------------------------------------------------------------------

REQUIRED = {
    "customer_batch": ("first_name", "last_name"),
    "order_batch": ("customer_id", "amount", "status", "order_date"),
    "order_requests": ("customer_id", "amount"),
    "signup_batch": ("first_name", "last_name", "amount"),
}


def _explode_flags(df: DataFrame, feed: str, flags: dict[str, Column], name: str = "column_name") -> DataFrame:
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(col)) for col, cond in flags.items()]))
    return df.select(F.lit(feed).alias("feed"), "seq", F.explode(tags).alias(name))


def check_not_null(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, seq, column_name) for every required value that is NULL."""
    parts = [_explode_flags(df, feed, {c: F.col(c).isNull() for c in REQUIRED[feed]})
             for feed, df in feeds.items()]
    return _union(parts)


def check_amount(order_batch: DataFrame, order_requests: DataFrame, signups: DataFrame) -> DataFrame:
    """(feed, seq) of amounts below zero.

    Raw order text is tested after rounding to cents ('-0.004' passes);
    request and sign-up doubles before rounding (-0.004 is listed).
    """
    raw = order_batch.where(P.text_amount_below_zero("amount")).select(F.lit("order_batch").alias("feed"), "seq")
    below = (F.col("amount") < F.lit(0.0)) & ~F.isnan("amount")
    req = order_requests.where(below).select(F.lit("order_requests").alias("feed"), "seq")
    sig = signups.where(below).select(F.lit("signup_batch").alias("feed"), "seq")
    return raw.union(req).union(sig)


def check_status(order_batch: DataFrame) -> DataFrame:
    """(seq, status) of raw orders whose non-NULL status is not exactly one of the four labels."""
    return order_batch.where(F.col("status").isNotNull() & ~F.col("status").isin(*STATUS_LABELS)) \
        .select("seq", "status")


def check_length(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, seq, column_name, outcome) for name and city texts over 50 code points.

    outcome is 'reject' when still too long without trailing spaces, else 'cut'.
    """
    parts = []
    for feed, df in feeds.items():
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     P.length_outcome(c, MAX_TEXT_LENGTH).alias("outcome"))
                            for c in NAME_COLUMNS])
        exploded = df.select(F.lit(feed).alias("feed"), "seq",
                             F.inline(F.filter(entries, lambda e: e["outcome"].isNotNull())))
        parts.append(exploded)
    return _union(parts)


def coerce_amount(order_batch: DataFrame) -> DataFrame:
    """(seq, amount_text, amount): raw amount text rounded half away from zero to cents.

    amount is NULL for non-numbers and for values whose magnitude exceeds
    99999999.99 after rounding; negative values are kept.
    """
    return order_batch.select("seq", F.col("amount").alias("amount_text"),
                              P.amount_from_text("amount", allow_negative=True).alias("amount"))


def check_primary_key(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """(table_name, id, rows) for ids on two or more rows, copies included; NULL ids too."""
    def dupes(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(name).alias("table_name"), "id", "rows"))
    return dupes(customers_raw, "shop_customers").union(dupes(orders_raw, "shop_orders"))


def check_foreign_key(order_batch: DataFrame, order_requests: DataFrame, customers: DataFrame) -> DataFrame:
    """(feed, seq, customer_id) of incoming orders naming an unknown customer id.

    Both feeds' customer ids are put together first, so the customer table
    is read and joined once.
    """
    ids = customers.select(F.col("id").alias("customer_id"))
    # Digit texts too long for BIGINT name no customer either: they stay with a NULL id.
    raw = order_batch.where(P.is_customer_id_text("customer_id")).select(
        F.lit("order_batch").alias("feed"), "seq", P.customer_id_from_text("customer_id").alias("customer_id"))
    req = order_requests.where(F.col("customer_id").isNotNull()).select(
        F.lit("order_requests").alias("feed"), "seq", "customer_id")
    return raw.unionByName(req).join(ids, "customer_id", "left_anti").select("feed", "seq", "customer_id")


def check_types(order_batch: DataFrame, order_requests: DataFrame, signups: DataFrame) -> DataFrame:
    """(feed, seq, column_name) of values that cannot take their column's type."""
    raw = order_batch.where(F.col("customer_id").isNotNull() & ~P.is_customer_id_text("customer_id")) \
        .select(F.lit("order_batch").alias("feed"), "seq", F.lit("customer_id").alias("column_name"))
    req = order_requests.where(P.double_not_finite("amount")) \
        .select(F.lit("order_requests").alias("feed"), "seq", F.lit("amount").alias("column_name"))
    sig = signups.where(P.double_not_finite("amount")) \
        .select(F.lit("signup_batch").alias("feed"), "seq", F.lit("amount").alias("column_name"))
    return raw.union(req).union(sig)


def check_dates(order_batch: DataFrame) -> DataFrame:
    """(seq, order_date) of non-NULL raw dates that are not valid year-month-day dates."""
    return order_batch.where(F.col("order_date").isNotNull() & P.date_from_text("order_date").isNull()) \
        .select("seq", "order_date")


# ---------------------------------------------------------------------------
# Whole-drop decisions and summaries
# ---------------------------------------------------------------------------

def batch_verdicts(ruled: DataFrame, feed: str) -> DataFrame:
    """(feed, batch_id, rows, bad_rows, accepted) from rows carrying a ``rules`` array."""
    return (ruled.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.size("rules") > 0).alias("bad_rows"))
            .select(F.lit(feed).alias("feed"), "batch_id", "rows", "bad_rows",
                    (F.col("bad_rows") == 0).alias("accepted")))


def validate_batch(customer_batch: DataFrame, order_batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Whether each daily drop of customers and of raw orders loads: one bad row rejects it."""
    return batch_verdicts(customer_batch_rules(customer_batch), "customer_batch").union(
        batch_verdicts(order_batch_rules(order_batch, customers), "order_batch"))


def quarantine_order_batch(order_batch: DataFrame, customers: DataFrame) -> DataFrame:
    """(seq, accepted, rules) for every raw order row."""
    ruled = order_batch_rules(order_batch, customers)
    return ruled.select("seq", (F.size("rules") == 0).alias("accepted"), "rules")


def rejection_summary(customer_batch: DataFrame, order_batch: DataFrame, order_requests: DataFrame,
                      signups: DataFrame, customers: DataFrame) -> DataFrame:
    """(feed, rule, rows): distinct requests breaking each rule, per feed."""
    ruled = {
        "customer_batch": customer_batch_rules(customer_batch),
        "order_batch": order_batch_rules(order_batch, customers),
        "order_requests": order_request_rules(order_requests, customers),
        "signup_batch": signup_rules(signups),
    }
    parts = [df.select(F.lit(feed).alias("feed"), F.explode("rules").alias("rule")) for feed, df in ruled.items()]
    return _union(parts).groupBy("feed", "rule").agg(F.count(F.lit(1)).alias("rows"))


def redelivery_counts(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, rows, distinct_rows, removed) over feeds as delivered, copies included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_rows"))
             .select(F.lit(feed).alias("feed"), "rows", "distinct_rows")
             for feed, df in raw_feeds.items()]
    return _union(parts).withColumn("removed", F.col("rows") - F.col("distinct_rows"))


def repeated_signups(signups: DataFrame) -> DataFrame:
    """(first_seq, signups) for groups of distinct sign-ups with identical content.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; text is
    compared exactly.  The aggregation is partial per task, so even one huge
    group of repeats costs one row per task in the shuffle.
    """
    keys = list(NAME_COLUMNS) + ["amount"]
    return (signups.groupBy(*keys)
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("signups"))
            .where(F.col("signups") > 1)
            .select("first_seq", "signups"))


def late_order_rows(order_batch: DataFrame, lag_days: int = 7) -> DataFrame:
    """Raw orders whose receipt day is more than ``lag_days`` after a valid order date."""
    parsed = order_batch.select("seq", "batch_id", P.date_from_text("order_date").alias("order_date"),
                                "received_at")
    late = parsed.withColumn("days_late", F.datediff(F.to_date("received_at"), F.col("order_date")))
    return late.where(F.col("order_date").isNotNull() & (F.col("days_late") > F.lit(lag_days))) \
        .select("seq", "batch_id", "order_date", "received_at", F.col("days_late").cast("int"))


def audit_stored_tables(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Seven rows (table_name, rule, rows) checking imported snapshots against the table rules.

    Each table is grouped by id once: the group size tells repeated ids, and
    one row per id carries the values for every other rule.  All rules of a
    table are then conditional counts over that one grouping.
    """
    def by_id(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.groupBy("id").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in columns])

    customers = by_id(customers_raw, list(NAME_COLUMNS))
    orders = by_id(orders_raw, ["customer_id", "status", "amount"])
    c = F.col
    cust = customers.agg(
        F.count_if(c("n") > 1).alias("repeated_id"),
        F.count_if(c("first_name").isNull() | c("last_name").isNull()).alias("not_null"),
        F.count_if(any_text_too_long()).alias("length"))
    known = materialised(customers.select(c("id").alias("customer_id"))).withColumn("known", F.lit(True))
    ords = orders.join(known, "customer_id", "left").agg(
        F.count_if(c("n") > 1).alias("repeated_id"),
        F.count_if(c("known").isNull()).alias("orphan"),
        F.count_if(~c("status").isin(*STATUS_LABELS) | c("status").isNull()).alias("status"),
        F.count_if(c("amount") < F.lit(0)).alias("amount"))

    def rows(stats: DataFrame, table: str, rules: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{r}', {r}" for r in rules)
        return stats.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, rows)").select(
            F.lit(table).alias("table_name"), "rule", c("rows").cast("bigint").alias("rows"))

    return rows(cust, "shop_customers", ["repeated_id", "not_null", "length"]).unionByName(
        rows(ords, "shop_orders", ["repeated_id", "orphan", "status", "amount"]))


def apply_defaults(order_requests: DataFrame, clock: Column) -> DataFrame:
    """Order requests with the omitted columns filled: status 'pending', order_date the clock's day.

    Given values, NULL and NaN included, are copied unchanged.
    """
    return order_requests.select("seq", "customer_id", "amount",
                                 F.lit(STATUS_LABELS[0]).alias("status"),
                                 F.to_date(clock).alias("order_date"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
