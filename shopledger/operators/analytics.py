"""Approximate summaries, customer segments and a cancellation model.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles)
are built per task and merged, so a hot city or status costs one small
sketch per task instead of all its rows in one place.  Iterative jobs keep
their working set checkpointed in the shared checkpoint folder and send only
a handful of numbers to the driver per round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.columns import city_label
from shopledger.operators.reports import customer_revenue, is_completed
from shopledger.schemas import OPEN_OR_CANCELLED, UNKNOWN_CITY
from shopledger.session import checkpoint_root, materialised


def approx_distinct_buyers_by_city(customers: DataFrame, orders: DataFrame, rsd: float = 0.01,
                                   unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """(city, buyers): estimated distinct customers per city label with a completed order.

    Completed orders are first reduced to distinct customer ids (combined
    map-side, so a customer with many orders is one row per task), joined
    with the customers, and counted per label with a HyperLogLog sketch of
    relative standard deviation ``rsd``.  Every label held by a customer
    appears; a label without buyers gets exactly 0.
    """
    buyers = orders.where(is_completed("status", OPEN_OR_CANCELLED)).select(
        F.col("customer_id").alias("id")).distinct()
    labels = customers.select("id", city_label("city", unknown_city).alias("city"))
    counted = labels.join(buyers.withColumn("buyer", F.col("id")), "id", "left").groupBy("city").agg(
        F.approx_count_distinct("buyer", rsd).alias("buyers"))
    return counted.select("city", F.col("buyers").cast("double").alias("buyers"))


def approx_amount_quantiles_by_status(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(status, p50, p90, p99): approximate amount percentiles per status.

    percentile_approx returns the smallest amount v with at least p*n
    amounts <= v, up to a rank error of n/accuracy.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("status").agg(q.alias("q")).select(
        "status", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


# Starting centres (x = ln(1 + orders), y = ln(1 + revenue)) of the four
# spending segments, for 1, 2, 5 and 20 orders worth 20, 200, 1000 and
# 10000 euros.
START_CENTRES = [
    (math.log(2), math.log(21)),
    (math.log(3), math.log(201)),
    (math.log(6), math.log(1001)),
    (math.log(21), math.log(10001)),
]


def _nearest(centres: list[tuple[float | Column, float | Column]]) -> Column:
    """Segment number (1-based) of the nearest centre; ties go to the lower segment."""
    d = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centres]
    best = F.least(*d) if len(d) > 1 else d[0]
    out = None
    for i in reversed(range(len(d))):
        out = F.when(d[i] == best, F.lit(i + 1)) if out is None else F.when(d[i] == best, F.lit(i + 1)).otherwise(out)
    return out


def segment_points(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(id, x, y) for customers with at least one order."""
    rev = customer_revenue(customers, orders).where(F.col("orders") > 0)
    return rev.select("id", F.log1p(F.col("orders").cast("double")).alias("x"),
                      F.log1p(F.col("revenue").cast("double")).alias("y"))


def customer_segments(points: DataFrame, centres: list[tuple[float, float]] | None = None,
                      max_rounds: int = 100) -> tuple[DataFrame, list[tuple[float, float]], int]:
    """Nearest-centre assignment iterated until no point changes segment (Lloyd's algorithm).

    Each round is one pass over the checkpointed points that returns, per
    segment, the point count, the coordinate sums and how many points moved
    relative to the previous round: at most k rows reach the driver.  A
    centre without points stays where it is.  Returns (assignments, final
    centres, rounds).
    """
    checkpoint_root(points.sparkSession)
    # The checkpoint bounds recomputation if an executor is lost; the cache
    # keeps the rounds from re-reading it.
    pts = points.select("id", "x", "y").checkpoint(eager=True).persist()
    current = list(centres or START_CENTRES)
    previous: list[tuple[float, float]] | None = None
    rounds = 0
    names = [[(f"{when}_x{i}", f"{when}_y{i}") for i in range(len(current))] for when in ("now", "before")]
    seg, seg_before = (_nearest([(F.col(x), F.col(y)) for x, y in own]) for own in names)
    fields = ", ".join(f"{c} double" for own in names for pair in own for c in pair)
    while rounds < max_rounds:
        rounds += 1
        # Centres come as a row, not as literals: every round then runs the same compiled code.
        row = [float(v) for own in (current, previous or current) for centre in own for v in centre]
        both = pts.crossJoin(F.broadcast(pts.sparkSession.createDataFrame([row], fields)))
        stats = (both.select(seg.alias("segment"), "x", "y", (seg != seg_before).alias("moved"))
                 .groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"),
                                         F.sum("y").alias("sy"), F.count_if("moved").alias("moved"))
                 .collect())
        changed = sum(r["moved"] for r in stats)
        if previous is not None and changed == 0:
            break
        new = list(current)
        for r in stats:
            new[r["segment"] - 1] = (r["sx"] / r["n"], r["sy"] / r["n"])
        previous, current = current, new
    # ``previous`` produced the last assignment; when it settled, current == means of it.
    final = previous if previous is not None else current
    # Later reads of the result fall back to the checkpoint files.
    pts.unpersist()
    assigned = pts.select("id", _nearest(final).cast("int").alias("segment"), "x", "y")
    return assigned, current, rounds


def order_features(orders: DataFrame, customers: DataFrame, open_status: str = "pending",
                   cancelled: str = "cancelled") -> DataFrame:
    """Per order: label (cancelled or not, NULL while still open) and numeric features.

    Customer history features are computed per customer once (one grouped
    pass) and joined back, leaving out the order itself so that a training
    row never sees its own label.
    """
    history = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("c_orders"),
        F.count_if(F.col("status") == cancelled).alias("c_cancelled"),
        F.count_if(F.col("status") == open_status).alias("c_open"),
        F.avg(F.col("amount").cast("double")).alias("c_avg_amount"))
    known = customers.select(F.col("id").alias("customer_id"), F.lit(1.0).alias("known"),
                             F.when(F.col("city").isNull(), 1.0).otherwise(0.0).alias("no_city"))
    # One table to join, written first, so that a busy customer's orders can be split over tasks.
    rows = orders.join(materialised(history.join(known, "customer_id", "left")), "customer_id", "left")
    own_cancel = F.when(F.col("status") == cancelled, 1).otherwise(0)
    own_open = F.when(F.col("status") == open_status, 1).otherwise(0)
    closed_others = F.col("c_orders") - F.col("c_open") - (1 - own_open)
    cancel_rate = F.when(closed_others > 0, (F.col("c_cancelled") - own_cancel) / closed_others).otherwise(F.lit(0.0))
    amount = F.col("amount").cast("double")
    return rows.select(
        "id", "customer_id", "amount", "status",
        F.when(F.col("status") == open_status, F.lit(None).cast("double"))
         .otherwise(F.when(F.col("status") == cancelled, 1.0).otherwise(0.0)).alias("label"),
        F.log1p(amount).alias("f_log_amount"),
        (amount / F.greatest(F.col("c_avg_amount"), F.lit(0.01))).alias("f_amount_ratio"),
        F.log1p(F.col("c_orders") - 1).alias("f_log_other_orders"),
        cancel_rate.alias("f_cancel_rate"),
        F.coalesce("known", F.lit(0.0)).alias("f_known_customer"),
        F.coalesce("no_city", F.lit(0.0)).alias("f_no_city"),
        F.dayofweek("order_date").cast("double").alias("f_weekday"),
        F.month("order_date").cast("double").alias("f_month"),
    )


FEATURES = ["f_log_amount", "f_amount_ratio", "f_log_other_orders", "f_cancel_rate", "f_known_customer",
            "f_no_city", "f_weekday", "f_month"]


def fit_cancellation_model(features: DataFrame, reg: float = 0.01):
    """Logistic regression on closed orders (label not NULL), trained by Spark MLlib."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    train = features.where(F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipeline.fit(train)


def score_orders(model, features: DataFrame) -> DataFrame:
    """(id, customer_id, amount, risk): probability that each order ends cancelled."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select("id", "customer_id", "amount",
                         vector_to_array("probability")[1].alias("risk"))
