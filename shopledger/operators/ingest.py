"""Loads, new orders, sign-ups, deletes and resets as whole-table operations.

Each operator takes distinct feed rows (one per seq) and the stored tables,
and returns the rows to write plus what was rejected.  Nothing here writes:
``plans.write_jobs`` validates, then commits through ``sources.store``.

All-or-nothing per drop: rows carry the list of rules they break; the drops
(batch_id) with no bad row are found by one aggregation, one row per drop,
and joined back.  Only accepted rows are numbered, so rejected drops or
requests use no ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import columns as C
from shopledger.functions import parsing as P
from shopledger.operators import quality as Q
from shopledger.operators.keys import number_rows
from shopledger.schemas import NAME_COLUMNS, STATUS_LABELS
from shopledger.session import materialised

PENDING = STATUS_LABELS[0]


@dataclass
class LoadResult:
    """Rows to append, and the rejected rows with the rules they break.

    Both come from one set of per-row rule results, kept cached while the
    caller writes them; ``release`` frees it.  If cached blocks are lost
    they are recomputed from the same inputs, with the same result.
    """

    accepted: DataFrame
    rejected: DataFrame
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def _judged(ruled: DataFrame) -> DataFrame:
    """Per-row rule results, cached: accepted and rejected rows are both read from them."""
    return ruled.persist()


def _accepted_drops(ruled: DataFrame) -> tuple[DataFrame, DataFrame]:
    verdicts = Q.batch_verdicts(ruled, "feed")
    good = verdicts.where("accepted").select("batch_id")
    bad = verdicts.where(~F.col("accepted")).select("batch_id")
    # One row per drop: adaptive execution broadcasts it when it is small.
    return ruled.join(good, "batch_id", "left_semi"), ruled.join(bad, "batch_id", "left_semi")


def _stored_names(df: DataFrame) -> list[Column]:
    return [P.stored_text(c).alias(c) for c in NAME_COLUMNS]


def load_customers(customer_batch: DataFrame, start_after: int, clock: Column,
                   order_by: tuple[str, ...] = ("batch_id", "seq")) -> LoadResult:
    """Customers of drops whose every row passes, numbered after ``start_after`` in ``order_by`` order."""
    extra = [k for k in order_by if k not in ("batch_id", "seq")]
    ruled = _judged(Q.customer_batch_rules(customer_batch))
    good, bad = _accepted_drops(ruled)
    rows = good.select("seq", "batch_id", *extra, *_stored_names(good), clock.cast("timestamp_ntz").alias("created_at"))
    numbered = number_rows(rows, list(order_by), start_after)
    accepted = numbered.select("seq", "batch_id", *extra, "id", *NAME_COLUMNS, "created_at")
    return LoadResult(accepted, bad.select("batch_id", "seq", "rules"), ruled)


def load_orders(order_batch: DataFrame, customers: DataFrame, start_after: int,
                order_by: tuple[str, ...] = ("batch_id", "seq")) -> LoadResult:
    """Raw orders of drops whose every row passes, typed and numbered in ``order_by`` order."""
    extra = [k for k in order_by if k not in ("batch_id", "seq")]
    ruled = _judged(Q.order_batch_rules(order_batch, customers))
    good, bad = _accepted_drops(ruled)
    rows = good.select("seq", "batch_id", *extra, F.col("customer_key").alias("customer_id"),
                       F.col("amount_value").alias("amount"), "status",
                       F.col("order_day").alias("order_date"))
    numbered = number_rows(rows, list(order_by), start_after)
    accepted = numbered.select("seq", "batch_id", *extra, "id", "customer_id", "amount", "status", "order_date")
    return LoadResult(accepted, bad.select("batch_id", "seq", "rules"), ruled)


def add_orders(order_requests: DataFrame, customers: DataFrame, start_after: int, clock: Column,
               order_by: tuple[str, ...] = ("seq",)) -> LoadResult:
    """Pending orders dated on the clock's day, numbered in ``order_by`` order; each request succeeds or fails alone."""
    extra = [k for k in order_by if k != "seq"]
    ruled = _judged(Q.order_request_rules(order_requests, customers))
    good = ruled.where(F.size("rules") == 0)
    rows = good.select("seq", *extra, "customer_id", F.col("amount_value").alias("amount"),
                       F.lit(PENDING).alias("status"), F.to_date(clock).alias("order_date"))
    numbered = number_rows(rows, list(order_by), start_after)
    accepted = numbered.select("seq", *extra, "id", "customer_id", "amount", "status", "order_date")
    return LoadResult(accepted, ruled.where(F.size("rules") > 0).select("seq", "rules"), ruled)


def onboard_customers(signups: DataFrame, customer_after: int, order_after: int, clock: Column,
                      order_by: list[str] | None = None) -> LoadResult:
    """A new customer and a first pending order per valid sign-up.

    Both halves are checked before either is numbered.  Sign-ups are
    numbered once, in seq order; customer and order ids are that position
    plus each table's offset, so both rise together without gaps.  A
    sign-up never matches an existing customer: identical sign-ups with
    different seq become different customers.
    """
    ruled = _judged(Q.signup_rules(signups))
    good = ruled.where(F.size("rules") == 0)
    keys = order_by or ["seq"]
    extra = [k for k in keys if k != "seq"]
    rows = good.select("seq", *extra, *_stored_names(good), F.col("amount_value").alias("amount"))
    numbered = number_rows(rows, keys, 0, id_col="position")
    accepted = numbered.select(
        "seq", *extra,
        (F.col("position") + F.lit(customer_after)).alias("customer_id"),
        (F.col("position") + F.lit(order_after)).alias("order_id"),
        *NAME_COLUMNS, "amount",
        F.lit(PENDING).alias("status"), F.to_date(clock).alias("order_date"),
        clock.cast("timestamp_ntz").alias("created_at"))
    return LoadResult(accepted, ruled.where(F.size("rules") > 0).select("seq", "rules"), ruled)


def signup_tables(onboarded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split accepted sign-ups into new customer rows and new order rows; both keep a ``day`` column."""
    day = [c for c in onboarded.columns if c == "day"]
    customers = onboarded.select(F.col("customer_id").alias("id"), *NAME_COLUMNS, "created_at", *day)
    orders = onboarded.select(F.col("order_id").alias("id"), "customer_id", "amount", "status", "order_date", *day)
    return customers, orders


def new_order_notices(added: DataFrame, customers: DataFrame) -> DataFrame:
    """(seq, order_id, display_name) for each added order."""
    # Only the customers named are looked up, and they are kept, so that a busy customer's orders can be split.
    named = added.select(F.col("customer_id").alias("id")).distinct()
    names = materialised(customers.join(named, "id", "left_semi")
                         .select(F.col("id").alias("customer_id"), C.display_name().alias("display_name")))
    return added.join(names, "customer_id", "left").select(
        "seq", F.col("id").alias("order_id"), "display_name")


@dataclass
class CascadeResult:
    report: DataFrame
    customers: DataFrame
    orders: DataFrame


def delete_customers_cascade(deletions: DataFrame, customers: DataFrame, orders: DataFrame) -> CascadeResult:
    """Remove requested customers and all their orders.

    report: (customer_id, found, orders_deleted), one row per distinct
    non-NULL requested id; orders are removed whether or not their customer
    exists.  Orders are counted per customer map-side before they meet the
    request list.

    If customers and orders carry the ``day`` they came on (NULL: before all
    others), a request of one day reaches only what came on earlier days, and
    report has one row per day and customer.
    """
    if "day" in orders.columns:
        return _delete_day_by_day(deletions, customers, orders)
    requested = deletions.where(F.col("customer_id").isNotNull()).select("customer_id")
    ids = requested.distinct()
    found = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("found"))
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_deleted"))
    report = (ids.join(found, "customer_id", "left")
              .join(per_customer, "customer_id", "left")
              .select("customer_id", F.coalesce("found", F.lit(False)).alias("found"),
                      F.coalesce("orders_deleted", F.lit(0)).cast("bigint").alias("orders_deleted")))
    kept_customers = customers.join(requested.withColumnRenamed("customer_id", "id"), "id", "left_anti")
    # Repeated requests stay in: the join with them can then be split where a customer has very many orders.
    kept_orders = orders.join(requested, "customer_id", "left_anti")
    return CascadeResult(report, kept_customers, kept_orders)


def _delete_day_by_day(deletions: DataFrame, customers: DataFrame, orders: DataFrame) -> CascadeResult:
    asked = materialised(deletions.where(F.col("customer_id").isNotNull())
                         .select(F.col("customer_id").alias("_asked"), F.col("day").alias("_day")).distinct())

    def reached(rows: DataFrame, key: str) -> Column:
        return (rows[key] == asked["_asked"]) & (rows["day"].isNull() | (rows["day"] < asked["_day"]))

    # What came on one day goes with the first request after it.
    came = customers.select(F.col("id").alias("customer_id"), "day", F.lit(True).alias("found"), F.lit(0).cast("bigint").alias("n")) \
        .unionByName(orders.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n")).withColumn("found", F.lit(False)))
    gone = came.join(asked, reached(came, "customer_id")).groupBy("customer_id", "day", "found", "n") \
        .agg(F.min("_day").alias("_day")) \
        .groupBy(F.col("customer_id").alias("_asked"), "_day").agg(F.max("found").alias("found"), F.sum("n").alias("n"))
    report = asked.join(gone, ["_asked", "_day"], "left").select(
        F.col("_asked").alias("customer_id"), F.coalesce("found", F.lit(False)).alias("found"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("orders_deleted"))
    return CascadeResult(report, customers.join(asked, reached(customers, "id"), "left_anti"),
                         orders.join(asked, reached(orders, "customer_id"), "left_anti"))


@dataclass
class ResetResult:
    customers: DataFrame
    orders: DataFrame
    violations: DataFrame


def reset_tables(customer_list: DataFrame, order_list: DataFrame, clock: Column) -> ResetResult:
    """Renumber a customer list and an order list from 1, keeping every other value.

    customer_list: (position key ``seq``, first_name, middle_name, last_name,
    city); order_list: (``seq``, customer_seq, amount, status, order_date),
    where customer_seq names a customer list entry.  Violations lists every
    row breaking a table rule; the caller writes nothing unless it is empty.
    """
    cust = number_rows(customer_list, ["seq"], 0)
    new_ids = cust.select(F.col("seq").alias("customer_seq"), F.col("id").alias("customer_id"))
    ords = number_rows(order_list, ["seq"], 0).join(new_ids, "customer_seq", "left")
    c = F.col
    customer_bad = cust.select(F.lit("customers").alias("list"), "seq", Q.tagged_rules({
        Q.NOT_NULL: c("first_name").isNull() | c("last_name").isNull(),
        Q.LENGTH: Q.any_text_too_long(),
    }).alias("rules"))
    order_bad = ords.select(F.lit("orders").alias("list"), "seq", Q.tagged_rules({
        Q.NOT_NULL: c("amount").isNull() | c("status").isNull() | c("order_date").isNull(),
        Q.AMOUNT: (c("amount") < F.lit(0)) | (c("amount") > F.lit(P.MAX_AMOUNT).cast("decimal(10,2)")),
        Q.STATUS: ~c("status").isin(*STATUS_LABELS),
        Q.FOREIGN_KEY: c("customer_id").isNull(),
    }).alias("rules"))
    violations = customer_bad.union(order_bad).where(F.size("rules") > 0)
    new_customers = cust.select("id", *_stored_names(cust), clock.cast("timestamp_ntz").alias("created_at"))
    new_orders = ords.select("id", "customer_id", "amount", "status", "order_date")
    return ResetResult(new_customers, new_orders, violations)
