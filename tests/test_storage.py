"""Month folders, database round trips, the catalog view and the kept report."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from shopledger.sources import catalog, partitioned
from shopledger.sources.report_table import ReportTable
from shopledger.sources.tables import SchemaMismatch, ShopData, read_table
from shopledger.schemas import CUSTOMERS, ORDERS


def test_overwrite_of_source_is_refused(spark, small_dir, scratch):
    folder = f"{scratch}/monthly"
    partitioned.write_orders_by_month(ShopData(spark, small_dir).orders(), folder)
    again = partitioned.read_orders_by_month(spark, folder).drop("order_month")
    with pytest.raises(partitioned.UnsafeOverwrite):
        partitioned.write_orders_by_month(again, folder, mode="overwrite")
    assert partitioned.read_orders_by_month(spark, folder).count() > 0


def test_view_reflects_later_appends(spark, small_dir, scratch):
    db = f"shop_{uuid.uuid4().hex[:8]}"
    d = ShopData(spark, small_dir)
    catalog.publish_tables(spark, db, d.customers(), d.orders(), f"{scratch}/catalog")
    catalog.create_revenue_view(spark, db)
    before = spark.sql(f"SELECT * FROM {db}.customer_revenue_view WHERE id = 1").first()
    extra = spark.createDataFrame([(10 ** 12, 1, "12.34", "pending", "2026-02-01")],
                                  "id bigint, customer_id bigint, amount string, status string, order_date string")
    extra = extra.select("id", "customer_id", F.col("amount").cast("decimal(10,2)").alias("amount"), "status",
                         F.col("order_date").cast("date").alias("order_date"))
    catalog.append_rows(db, "orders", extra)
    after = spark.sql(f"SELECT * FROM {db}.customer_revenue_view WHERE id = 1").first()
    assert after.orders == before.orders + 1
    assert after.revenue - before.revenue == __import__("decimal").Decimal("12.34")


def test_scan_refuses_changed_files(spark, scratch):
    good = f"{scratch}/good"
    spark.createDataFrame([(1, 2, None, "pending", None)],
                          "id bigint, customer_id bigint, amount decimal(10,2), status string, order_date date") \
        .write.parquet(good)
    assert read_table(spark, good, ORDERS).count() == 1
    missing = f"{scratch}/missing"
    spark.createDataFrame([(1, 2)], "id bigint, customer_id bigint").write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_table(spark, missing, ORDERS)
    retyped = f"{scratch}/retyped"
    spark.createDataFrame([(1, "x", "y", "z", "c", None)],
                          "id int, first_name string, middle_name string, last_name string, city string, "
                          "created_at timestamp_ntz").write.parquet(retyped)
    with pytest.raises(SchemaMismatch):
        read_table(spark, retyped, CUSTOMERS)


def test_one_file_without_a_column_is_refused(spark, scratch):
    from shopledger.schemas import CUSTOMERS

    path = f"{scratch}/customers"
    spark.createDataFrame([], CUSTOMERS).write.parquet(path)
    assert read_table(spark, path, CUSTOMERS).count() == 0
    spark.range(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, CUSTOMERS)


def test_overwriting_the_file_that_is_read_is_refused(spark, small_dir):
    from shopledger.sources.partitioned import UnsafeOverwrite, write_orders_by_month

    with pytest.raises(UnsafeOverwrite):
        write_orders_by_month(ShopData(spark, small_dir).orders(), f"{small_dir}/shop_orders.parquet", mode="overwrite")


def test_compacted_report_reads_the_same(spark, scratch):
    table = ReportTable(spark, f"{scratch}/report")
    table.write_base(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, value string"))
    table.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "id bigint, value string"))
    for _ in range(2):
        table.compact()
        assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert table.upsert(spark.createDataFrame([(1, "e")], "id bigint, value string")) == 2
    assert sorted(map(tuple, table.read().collect())) == [(1, "e"), (2, "c"), (3, "d")]
