"""Fixed schemas of the stored tables and the landing feeds, and the shop's rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The four order status labels of the shop, in their declared order.
STATUS_LABELS = ("pending", "shipped", "arrived", "cancelled")
# Statuses that do not count as completed in the city report.
OPEN_OR_CANCELLED = ("pending", "cancelled")
# Label of a missing city in reports (German for "unknown").
UNKNOWN_CITY = "Unbekannt"
# Longest name or city text, in Unicode code points.
MAX_TEXT_LENGTH = 50
# Largest order amount a NUMERIC(10,2) column holds.
MAX_AMOUNT = "99999999.99"
AMOUNT_TYPE = T.DecimalType(10, 2)
# Type of every revenue total.
MONEY_TYPE = T.DecimalType(20, 2)
# Default job clock: the day a job runs when no clock is supplied.
DEFAULT_CLOCK = "2026-02-01 00:00:00"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("middle_name", T.StringType()),
    ("last_name", T.StringType()),
    ("city", T.StringType()),
    ("created_at", T.TimestampNTZType()),
)

ORDERS = _struct(
    ("id", T.LongType()),
    ("customer_id", T.LongType()),
    ("amount", AMOUNT_TYPE),
    ("status", T.StringType()),
    ("order_date", T.DateType()),
)

_FEED_HEAD = (("seq", T.LongType()), ("batch_id", T.LongType()), ("received_at", T.TimestampNTZType()))

CUSTOMER_BATCH = _struct(
    *_FEED_HEAD,
    ("first_name", T.StringType()),
    ("middle_name", T.StringType()),
    ("last_name", T.StringType()),
    ("city", T.StringType()),
)

ORDER_BATCH = _struct(
    *_FEED_HEAD,
    ("customer_id", T.StringType()),
    ("amount", T.StringType()),
    ("status", T.StringType()),
    ("order_date", T.StringType()),
)

ORDER_REQUESTS = _struct(
    *_FEED_HEAD,
    ("customer_id", T.LongType()),
    ("amount", T.DoubleType()),
)

SIGNUP_BATCH = _struct(
    *_FEED_HEAD,
    ("first_name", T.StringType()),
    ("middle_name", T.StringType()),
    ("last_name", T.StringType()),
    ("city", T.StringType()),
    ("amount", T.DoubleType()),
)

CUSTOMER_DELETIONS = _struct(
    ("seq", T.LongType()),
    ("customer_id", T.LongType()),
    ("requested_at", T.TimestampNTZType()),
)

REVENUE_RANGES = _struct(
    ("range_id", T.LongType()),
    ("start_date", T.StringType()),
    ("end_date", T.StringType()),
)

# Stored table name -> schema.  The shop_ prefix is the exported snapshot name.
TABLES = {
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "customer_batch": CUSTOMER_BATCH,
    "order_batch": ORDER_BATCH,
    "order_requests": ORDER_REQUESTS,
    "signup_batch": SIGNUP_BATCH,
    "customer_deletions": CUSTOMER_DELETIONS,
    "revenue_ranges": REVENUE_RANGES,
}

# Landing feeds: name -> key column that identifies a redelivered copy.
FEEDS = ("customer_batch", "order_batch", "order_requests", "signup_batch")
NAME_COLUMNS = ("first_name", "middle_name", "last_name", "city")
