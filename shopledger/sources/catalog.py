"""Publishing the tables and the customer revenue view in Spark's catalog.

A view defined over catalog tables is resolved again by every query that
names it, and appends made through the catalog refresh the tables' file
listings.  So the view always shows the current rows, without being
registered again after a write.  A temporary view over a DataFrame read from
a path would instead keep the file list it was created with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.schemas import CUSTOMERS, ORDERS, UNKNOWN_CITY

REVENUE_VIEW = "customer_revenue_view"

# Order count and revenue per customer over every status; customers without
# orders get 0 and 0.00.  Orders are aggregated per customer before the join.
CUSTOMER_REVENUE_VIEW_SQL = """
CREATE OR REPLACE VIEW {db}.{view} AS
SELECT c.id,
       concat(c.first_name, ' ', coalesce(concat(c.middle_name, ' '), ''), c.last_name) AS name,
       coalesce(c.city, '{unknown}') AS city,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM {db}.customers c
LEFT JOIN (SELECT customer_id, count(id) AS orders, sum(amount) AS revenue
           FROM {db}.orders GROUP BY customer_id) o
  ON o.customer_id = c.id
"""


def publish_tables(spark: SparkSession, database: str, customers: DataFrame, orders: DataFrame,
                   location: str) -> None:
    """Create a database holding the two tables, stored as Parquet under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}.db'")
    customers.select(*CUSTOMERS.fieldNames()).write.mode("errorifexists") \
        .option("path", f"{location}/customers").saveAsTable(f"{database}.customers")
    orders.select(*ORDERS.fieldNames()).write.mode("errorifexists") \
        .option("path", f"{location}/orders").saveAsTable(f"{database}.orders")


def create_revenue_view(spark: SparkSession, database: str, view: str = REVENUE_VIEW,
                        unknown_city: str = UNKNOWN_CITY) -> DataFrame:
    """Register the customer revenue view and return a query of all its columns."""
    spark.sql(CUSTOMER_REVENUE_VIEW_SQL.format(db=database, view=view, unknown=unknown_city))
    return spark.sql(f"SELECT * FROM {database}.{view}")


def append_rows(database: str, table: str, rows: DataFrame) -> None:
    """Append rows through the catalog, so views over the table see them at once."""
    schema = CUSTOMERS if table == "customers" else ORDERS
    rows.select(*schema.fieldNames()).write.insertInto(f"{database}.{table}")
