"""Small feed tables built in the tests (made-up orders, not real customers)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from starmart import schemas
from starmart.sources.tables import Feeds

HISTORY = T.StructType([T.StructField("report_id", T.StringType()), T.StructField("row_index", T.LongType())]
                       + [f for f in schemas.ORDER_LINE.fields if f.name != "status"])
INCREMENTS = T.StructType([T.StructField("increment_id", T.StringType()),
                           T.StructField("business_date", T.DateType()),
                           T.StructField("row_index", T.LongType())] + list(schemas.ORDER_LINE.fields))
ACTIVITY = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("business_date", T.DateType()),
                         T.StructField("row_index", T.LongType())] + list(schemas.ACTIVITY.fields))
RESEARCH = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("business_date", T.DateType())]
                        + list(schemas.RESEARCH.fields))
PRICES = T.StructType([T.StructField("report_id", T.StringType())] + list(schemas.PRICE.fields))


def ts(s):
    return dt.datetime.fromisoformat(s)


def d(s):
    return dt.date.fromisoformat(s)


def m(s):
    return None if s is None else Decimal(s)


# History report without a status column; h2 is sent twice and the first copy is kept.
HISTORY_ROWS = [
    ("rpt-1", 0, "h1", ts("2024-01-01 10:00:00"), 1, "Alpha", 10, "Ann", "Lee", 100, "Tea", 1, m("10.00")),
    ("rpt-1", 1, "h2", ts("2024-01-02 09:00:00"), 2, "Beta", 10, "Ann", "Lee", 200, "Jam", 2, m("5.25")),
    ("rpt-1", 2, "h2", ts("2024-01-02 09:00:00"), 2, "Beta", 10, "Ann", "Lee", 200, "Jam", 9, m("99.00")),
    ("rpt-1", 3, "h3", ts("2024-01-08 23:59:59"), 1, "Alpha", 20, "Bo", "Kim", 100, "Tea", 3, m("10.00")),
]

TUESDAY = "2024-01-09"


def inc(row_index, uid, when, city, city_name, cust, first, last, item, item_name, qty, amount, status,
        increment="inc-20240109", business_date=TUESDAY):
    return (increment, d(business_date), row_index, uid, ts(when), city, city_name, cust, first, last, item,
            item_name, qty, m(amount), status)


INCREMENT_ROWS = [
    inc(0, "i1", "2024-01-09 08:00:00", 1, "Alpha", 10, "Ann", "Lee", 100, "Tea", 1, "10.50", "shipped"),
    inc(1, "i2", "2024-01-09 09:00:00", 1, "Alpha", 10, "Ann", "Lee", 200, "Jam", 2, "5.25", "refunded"),
    inc(2, "i3", "2024-01-09 10:00:00", 3, "Gamma", 30, "Cy", "Roe", 100, "Green tea", 2, "10.00", "shipped"),
    inc(3, "i4", "2024-01-09 11:00:00", 3, "Gamma", 30, "Cy", "Roe", 200, "Jam", 1, "4.00", None),
    inc(4, "i5", "2024-01-09 12:00:00", 1, "Alpha", 30, "Cy", "Roe", 300, "Rye", 1, "2.50", "refunded"),
    inc(5, "i6", "2024-01-09 13:00:00", 3, "Gamma", 30, "Cy", "Roe", 300, "Rye", 2, "2.50", "refunded"),
    inc(6, "i7", "2024-01-09 14:00:00", 1, "Alpha", 20, "Bo", "Kim", 100, "Tea", 1, "7.00", "shipped"),
    inc(7, "i8", "2024-01-10 00:00:00", 4, "Delta", 40, "Di", "Fox", 400, "Oat", 1, "1.00", "shipped"),
]


def make_feeds(spark, history=HISTORY_ROWS, increments=INCREMENT_ROWS) -> Feeds:
    return Feeds(
        order_history=spark.createDataFrame(history, HISTORY),
        order_increments=spark.createDataFrame(increments, INCREMENTS),
        activity=spark.createDataFrame([], ACTIVITY),
        research=spark.createDataFrame([], RESEARCH),
        prices=spark.createDataFrame([("rpt-1", "Tea", 10)], PRICES),
    )
