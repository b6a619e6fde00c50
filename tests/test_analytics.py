"""Estimates against exact answers, segments against a plain re-computation, the model on held-out data."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.operators import analytics
from shopledger.sources.tables import ShopData

EXACT_BUYERS = """
WITH c AS (SELECT DISTINCT * FROM shop_customers), o AS (SELECT DISTINCT * FROM shop_orders)
SELECT coalesce(c.city, 'Unbekannt') AS city,
       count(DISTINCT o.customer_id) FILTER (WHERE o.status NOT IN ('pending', 'cancelled')) AS buyers
FROM c LEFT JOIN o ON o.customer_id = c.id GROUP BY 1
"""


def _exact_percentile(values: list[float], p: float) -> float:
    values = sorted(values)
    need = math.ceil(p * len(values) - 1e-9)
    return values[max(need, 1) - 1]


def _plain_kmeans(points: np.ndarray, centres: np.ndarray, rounds: int = 100):
    assign = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = points[assign == k].mean(axis=0)
    return assign, centres


def test_segments_match_a_plain_computation(spark, small_dir):
    d = ShopData(spark, small_dir)
    points = analytics.segment_points(d.customers(), d.orders())
    assigned, centres, _ = analytics.customer_segments(points)
    rows = sorted(assigned.collect())
    xy = np.array([[r.x, r.y] for r in rows])
    plain, plain_centres = _plain_kmeans(xy, np.array(analytics.START_CENTRES, dtype=float))
    assert [r.segment for r in rows] == [int(k) + 1 for k in plain]
    # Law: every point is nearest to its own final centre.
    c = np.array(centres)
    nearest = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == np.array([r.segment for r in rows])).all()
    assert np.allclose(c, plain_centres)


def test_segment_ties_go_to_the_lower_segment(spark):
    # Made-up points: the first lies exactly between centres 1 and 2.
    pts = spark.createDataFrame([(1, 1.0, 0.0), (2, 0.0, 0.0), (3, 2.0, 0.0)], "id bigint, x double, y double")
    assigned, _, _ = analytics.customer_segments(pts, centres=[(0.0, 0.0), (2.0, 0.0)], max_rounds=1)
    assert {r.id: r.segment for r in assigned.collect()}[1] == 1


def test_cancellation_model_beats_chance_on_held_out_orders(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = np.random.default_rng(7)
    # Made-up orders: customers below id 40 cancel most orders, large amounts cancel more often.
    rows = []
    for oid in range(1, 6001):
        cust = int(rng.integers(1, 200))
        amount = float(np.round(rng.lognormal(4, 1), 2))
        p = 0.7 if cust < 40 else (0.3 if amount > 150 else 0.05)
        status = "cancelled" if rng.random() < p else ("arrived" if rng.random() < 0.8 else "pending")
        rows.append((oid, cust, amount, status, f"2025-{1 + oid % 12:02d}-{1 + oid % 28:02d}"))
    orders = spark.createDataFrame(rows, "id bigint, customer_id bigint, amount double, status string, order_date string") \
        .select("id", "customer_id", F.col("amount").cast("decimal(10,2)").alias("amount"), "status",
                F.col("order_date").cast("date").alias("order_date"))
    customers = spark.createDataFrame([(i, "A", None, "B", None) for i in range(1, 200)],
                                      "id bigint, first_name string, middle_name string, last_name string, city string")
    feats = analytics.order_features(orders, customers)
    train = feats.where(F.col("id") % 5 != 0)
    test = feats.where((F.col("id") % 5 == 0) & F.col("label").isNotNull())
    model = analytics.fit_cancellation_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.75
