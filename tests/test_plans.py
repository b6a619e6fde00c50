"""Physical plans: pushdown, pruning, no Python in the hot path, aggregation before joins."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from shopledger.operators import analytics, ingest, quality, reports
from shopledger.plans import quality_jobs, report_jobs, write_jobs
from shopledger.schemas import NAME_COLUMNS
from shopledger.sources import tables
from shopledger.sources.tables import ShopData

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    # Plans print scan metadata cut to a short length unless asked otherwise.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


REPORTS = ["customer_revenue", "customer_report", "city_report", "status_report", "revenue_between",
           "revenue_between_ranges", "daily_revenue", "status_revenue_by_month", "city_status_matrix",
           "customers_without_orders", "orphan_orders", "reconcile_report_totals", "namesakes", "display_name"]
RULES = ["check_not_null", "check_amount", "check_status", "check_length", "coerce_amount", "check_foreign_key",
         "check_types", "check_dates", "validate_batch", "rejection_summary", "repeated_signups", "late_order_rows",
         "audit_stored_tables", "apply_defaults"]


@pytest.mark.parametrize("name", REPORTS + RULES)
def test_no_python_in_plan(spark, small_dir, name):
    module = report_jobs if name in REPORTS else quality_jobs
    plan = plan_of(getattr(module, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", [n for n in REPORTS + RULES if n != "revenue_between_ranges"])
def test_no_single_task_over_rows(spark, small_dir, name):
    # Only one-row totals may meet in one task, after every task pre-aggregated its rows;
    # sorting is a range exchange over many partitions and no window spans a whole table.
    module = report_jobs if name in REPORTS else quality_jobs
    lines = plan_of(getattr(module, name)(spark, small_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "HashAggregate(keys=[]" in below and "partial_" in below, below
    assert not any("Window" in line for line in lines)


def test_date_bounds_reach_the_scan(spark, small_dir):
    plan = plan_of(report_jobs.revenue_between(spark, small_dir, "2025-12-01", "2026-01-25"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(order_date,2025-12-01)" in pushed
    assert "LessThanOrEqual(order_date,2026-01-25)" in pushed
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert read == "struct<id:bigint,amount:decimal(10,2),order_date:date>"
    # The filter sits below the exchange that removes repeated rows.
    assert plan.index("Exchange hashpartitioning(id") < plan.index("PushedFilters")


def test_city_report_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(report_jobs.city_report(spark, small_dir))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert "struct<id:bigint,city:string>" in schemas
    assert "struct<id:bigint,customer_id:bigint,amount:decimal(10,2),status:string>" in schemas
    assert "Not(In(status, [cancelled,pending]))" in plan


def test_orders_are_aggregated_before_the_join(spark, small_dir):
    d = ShopData(spark, small_dir)
    plan = optimized(reports.customer_revenue(d.customers(), d.orders()))
    join_at = plan.index("Join LeftOuter")
    # The aggregate by customer_id sits below the join, on the order side.
    assert re.search(r"Aggregate \[customer_id#\d+L\]", plan[join_at:])


@pytest.fixture
def low_limits(spark):
    """Joins are never broadcast, and partitions count as skewed from a few kilobytes on."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def busy_customer_orders(spark, folder: str):
    """Made-up orders, nine in ten of customer 1."""
    spark.range(0, 200_000, 1, 16).select(
        "id", F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("customer_id")).write.parquet(folder)
    return spark.read.parquet(folder)


def run_plan(df) -> tuple[list, str]:
    """All rows, and the plan as adaptive execution changed it on the way."""
    return df.collect(), df._jdf.queryExecution().executedPlan().toString()


def test_key_checks_split_a_busy_customer(spark, scratch, low_limits):
    """Repeated customer rows add no orders."""
    customers = spark.range(1, 50_000).union(spark.range(1, 50))
    found, plan = run_plan(quality.with_known_customer(busy_customer_orders(spark, f"{scratch}/orders"), "customer_id", customers))
    assert len(found) == 200_000
    assert sum(r.known for r in found) == 180_000 + 4_999
    assert "skew=true" in plan


def test_a_reset_splits_a_busy_customer(spark, scratch, low_limits):
    orders = busy_customer_orders(spark, f"{scratch}/orders").select(
        F.col("id").alias("seq"), F.col("customer_id").alias("customer_seq"), F.lit(1).cast("decimal(10,2)").alias("amount"),
        F.lit("pending").alias("status"), F.current_date().alias("order_date"))
    customers = spark.range(200_000).select(F.col("id").alias("seq"), *[F.lit("x").alias(c) for c in NAME_COLUMNS])
    found, plan = run_plan(ingest.reset_tables(customers, orders, F.lit("2026-02-01").cast("timestamp_ntz")).orders)
    assert len(found) == 200_000 and sum(r.customer_id == 2 for r in found) == 180_000
    assert "skew=true" in plan


def test_notices_split_a_busy_customer(spark, scratch, low_limits):
    added = busy_customer_orders(spark, f"{scratch}/orders").withColumn("seq", F.col("id"))
    customers = spark.range(200_000).select("id", *[F.lit("x").alias(c) for c in NAME_COLUMNS]).union(
        spark.range(1).select("id", *[F.lit("x").alias(c) for c in NAME_COLUMNS])).dropDuplicates(["id"])
    found, plan = run_plan(ingest.new_order_notices(added, customers))
    assert len(found) == 200_000 and {r.display_name for r in found} == {"x x x"}
    assert "skew=true" in plan


@pytest.mark.parametrize("table", ["customers", "orders"])
def test_large_tables_are_dealt_by_size(spark, small_dir, monkeypatch, table):
    monkeypatch.setattr(tables, "FILE_BYTES_PER_TASK", 1000)
    store = write_jobs.open_store(spark, small_dir)
    for rows in (getattr(ShopData(spark, small_dir), table)(), getattr(store, table)()):
        tasks = int(re.search(r"hashpartitioning\(id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_of(rows))[1])
        assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert rows.count() == rows.select("id").distinct().count()


def test_large_tables_are_dealt_by_size_for_key_checks(spark, small_dir, monkeypatch):
    few = sorted(map(tuple, quality_jobs.check_primary_key(spark, small_dir).collect()))
    monkeypatch.setattr(tables, "FILE_BYTES_PER_TASK", 1000)
    dealt = quality_jobs.check_primary_key(spark, small_dir)
    assert plan_of(dealt).count("REPARTITION_BY_NUM") == 2
    assert sorted(map(tuple, dealt.collect())) == few


@pytest.mark.parametrize("name", ["time_to_second_order", "customer_revenue", "repeat_purchase_interval", "daily_revenue"])
def test_many_shuffle_partitions_do_not_leave_large_tables_to_few_tasks(spark, small_dir, monkeypatch, name):
    monkeypatch.setattr(tables, "FILE_BYTES_PER_TASK", 10_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    try:
        plan = plan_of(getattr(report_jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(r"hashpartitioning\(id#\d+L?, \d+\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("name", ["repeat_purchase_interval", "lapsed_customers"])
def test_large_tables_are_grouped_by_customer_in_tasks_by_size(spark, small_dir, monkeypatch, name):
    few = sorted(map(tuple, getattr(report_jobs, name)(spark, small_dir).collect()))
    monkeypatch.setattr(tables, "FILE_BYTES_PER_TASK", 10_000)
    dealt = getattr(report_jobs, name)(spark, small_dir)
    plan = plan_of(dealt)
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, order_date#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, \d+\), REPARTITION_BY_NUM", plan)
    assert few and sorted(map(tuple, dealt.collect())) == few


def test_rounds_of_segments_share_compiled_code(spark, small_dir):
    d = ShopData(spark, small_dir)
    points = analytics.segment_points(d.customers(), d.orders()).checkpoint()
    compiled = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    analytics.customer_segments(points, max_rounds=2)
    before = compiled.getCount()
    rounds = analytics.customer_segments(points, [(0.5, 3.0), (1.0, 5.0), (1.5, 6.0), (2.5, 8.0)], max_rounds=6)[2]
    assert rounds > 3 and compiled.getCount() - before < rounds
