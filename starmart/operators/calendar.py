"""The calendar dimension: one row per date with ISO weeks.

Built from a date range with ``sequence``; its size is the number of days in
the range, known before anything runs, so joins may broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import columns as C

CALENDAR_COLUMNS = ["date_id", "date_actual", "week_of_year", "year_actual",
                    "first_day_of_week", "last_day_of_week"]


def build_d_calendar(spark: SparkSession, start, end) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive with its ISO week columns.

    ``year_actual`` is the calendar year of the date, not the ISO year, and the
    week runs Monday to Sunday.
    """
    start, end = C.as_date(start), C.as_date(end)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_actual"))
    return days.select(
        C.date_id("date_actual").alias("date_id"),
        "date_actual",
        C.iso_week("date_actual").alias("week_of_year"),
        F.year("date_actual").alias("year_actual"),
        C.week_start("date_actual").alias("first_day_of_week"),
        C.week_end("date_actual").alias("last_day_of_week"),
    )


def order_date_span(*orders: DataFrame) -> tuple[dt.date, dt.date]:
    """Earliest and latest order date over the given order tables (one small aggregate)."""
    spans = [o.agg(F.min(C.order_date()).alias("lo"), F.max(C.order_date()).alias("hi")) for o in orders]
    span = spans[0]
    for s in spans[1:]:
        span = span.unionByName(s)
    row = span.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return row["lo"], row["hi"]


def build_calendar_for_orders(spark: SparkSession, *orders: DataFrame) -> DataFrame:
    """Calendar spanning the earliest to the latest order date of the given tables."""
    lo, hi = order_date_span(*orders)
    return build_d_calendar(spark, lo, hi)


def lookup_date_id(orders: DataFrame, calendar: DataFrame, ts: str = "date_time") -> DataFrame:
    """Left join each order line to the calendar row of its date, adding ``date_id``.

    A date with no calendar row keeps a NULL ``date_id``, which the not-null
    check of the fact load reports.
    """
    cal = calendar.select(F.col("date_actual").alias("_cal_date"), F.col("date_id").alias("_cal_id"))
    joined = orders.join(cal, C.order_date(ts) == F.col("_cal_date"), "left")
    return joined.drop("_cal_date").withColumnRenamed("_cal_id", "date_id")


def calendar_gaps(staged: DataFrame, start, end) -> DataFrame:
    """Staged lines whose order date falls outside a contiguous calendar [start, end]."""
    d = C.order_date()
    return (staged.where((d < F.lit(C.as_date(start))) | (d > F.lit(C.as_date(end))))
            .select("batch_id", "uniq_id", d.alias("order_date")))


def retention_days(increments: DataFrame, weekday: int = 1) -> DataFrame:
    """Per business date: its weekday number (Monday = 0) and whether retention runs."""
    days = increments.select("business_date").distinct()
    wd = C.weekday_number("business_date")
    return days.select("business_date", wd.alias("weekday_number"),
                       (wd == F.lit(weekday)).alias("runs_retention"))
