"""Table schemas of the feeds, the staging area and the star-schema marts.

Money is always decimal, never double. Timestamps carry no time zone
(``timestamp_ntz``) so that the calendar date of an order does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one order line as the order feeds deliver it (history files lack status).
ORDER_COLUMNS = [
    "uniq_id", "date_time", "city_id", "city_name", "customer_id", "first_name",
    "last_name", "item_id", "item_name", "quantity", "payment_amount",
]

ORDER_LINE = T.StructType([
    T.StructField("uniq_id", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("payment_amount", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
])

ACTIVITY = T.StructType([
    T.StructField("uniq_id", T.StringType()),
    T.StructField("action_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
])

RESEARCH = T.StructType([
    T.StructField("date_id", T.TimestampNTZType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("geo_id", T.IntegerType()),
    T.StructField("sales_qty", T.IntegerType()),
    T.StructField("sales_amt", T.DecimalType(14, 2)),
])

PRICE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("price", T.IntegerType()),
])


def with_batch(schema: T.StructType, batch_col: str = "batch_id") -> T.StructType:
    """Prefix a staging schema with the id of the file each row came from."""
    return T.StructType([T.StructField(batch_col, T.StringType())] + list(schema.fields))


STAGED_ACTIVITY = with_batch(ACTIVITY)
STAGED_RESEARCH = with_batch(RESEARCH)

D_ITEM = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("item_name", T.StringType()),
])

D_CITY = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
])

D_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("city_id", T.IntegerType()),
])

D_CALENDAR = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("date_actual", T.DateType()),
    T.StructField("week_of_year", T.IntegerType()),
    T.StructField("year_actual", T.IntegerType()),
    T.StructField("first_day_of_week", T.DateType()),
    T.StructField("last_day_of_week", T.DateType()),
])

# The fact grain: one row per day, item, customer and city.
GRAIN = ["date_id", "item_id", "customer_id", "city_id"]

F_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("payment_amount", T.DecimalType(10, 2)),
])

FIRST_PURCHASES = T.StructType([
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("first_date", T.DateType()),
])

RETENTION_KEY = ["period_name", "period_id", "item_id"]
RETENTION_MEASURES = [
    "new_customers_count", "returning_customers_count", "refunded_customer_count",
    "new_customers_revenue", "returning_customers_revenue", "customers_refunded",
]

F_CUSTOMER_RETENTION = T.StructType([
    T.StructField("new_customers_count", T.IntegerType()),
    T.StructField("returning_customers_count", T.IntegerType()),
    T.StructField("refunded_customer_count", T.IntegerType()),
    T.StructField("period_name", T.StringType()),
    T.StructField("period_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("new_customers_revenue", T.LongType()),
    T.StructField("returning_customers_revenue", T.LongType()),
    T.StructField("customers_refunded", T.IntegerType()),
])

# Warehouse types whose limits the domain check enforces: character limits of strings.
STRING_LIMITS = {
    "uniq_id": 32,
    "city_name": 100,
    "first_name": 100,
    "last_name": 100,
    "item_name": 100,
    "status": 15,
}
# numeric(10,2) holds at most 99,999,999.99 in absolute value.
AMOUNT_LIMIT = "99999999.99"


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
