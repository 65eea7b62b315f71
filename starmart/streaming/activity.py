"""Hourly site activity counts from the activity stream, with or without a bound on lateness.

Exact distinct customers cannot be kept by a streaming aggregation, and a first line that comes late may move
an event to another hour. So the events are kept in a table of counts per hour, action and customer for each date of
files, and a micro-batch replaces the counts of the dates that it touches as a whole. Whoever reads the table adds
the dates up.

Each date also keeps the latest time among its events. From this follows how late an event of a later date may be,
so the bound depends on the files alone, not on how the stream was cut into micro-batches or restarted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.staging import load_date, stage_activity
from starmart.session import materialize, read_or_empty
from starmart.streaming.staging import (StreamPaths, file_stream, read_arrivals, read_staged, run_to_end, same_dates,
                                        stage_micro_batch)

# Rows without an hour carry the latest time of their date; every date has one, so an emptied date is replaced too.
COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("action_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("latest", T.TimestampNTZType()),
    T.StructField("file_date", T.DateType()),
])
LATENESS = dt.timedelta(hours=6)


def _hour(t: str) -> F.Column:
    """The clock hour of a time, built from its parts, so the session's time zone has no say."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def counts_of_dates(staged: DataFrame) -> DataFrame:
    """Events per file date, hour, action and customer, and the latest time of each date."""
    counts = (staged.where(F.col("date_time").isNotNull())
              .groupBy("file_date", _hour("date_time").alias("window_start"), "action_id", "customer_id")
              .agg(F.count(F.lit(1)).alias("events")))
    return counts.unionByName(staged.groupBy("file_date").agg(F.max("date_time").alias("latest")), allowMissingColumns=True)


def refresh_dates(spark: SparkSession, epoch: int, paths: StreamPaths, schema: T.StructType, counts: str) -> None:
    """Count the dates that a micro-batch touches again. A file's date is the greatest on its rows; without one it is history."""
    arrivals = read_arrivals(spark, paths)
    # One row per file. A file whose later part has a later date touches its former date too.
    files = materialize(arrivals.groupBy("file").agg(
        F.max("business_date").alias("business_date"), F.max(F.when(F.col("epoch") < epoch, F.col("business_date"))).alias("before"),
        F.min("epoch").alias("first"), F.max("epoch").alias("last"))
        .select("file", load_date().alias("file_date"), F.when(F.col("first") < epoch, load_date("before")).alias("before"), "last"))
    touched = files.where(F.col("last") == epoch)
    # Dates of the log, as text since Python cannot send that of history: one value per calendar day at most.
    dates = {str(r[0]) for r in touched.select(F.explode(F.array("file_date", "before"))).where("col is not null").distinct()
             .select(F.col("col").cast("string")).collect()}
    if not dates:
        return
    members = files.where(F.col("file_date").cast("string").isin(list(dates))).select(F.col("file").alias("batch_id"), "file_date")
    parts = [r[0] for r in arrivals.withColumnRenamed("file", "batch_id").join(members, "batch_id", "left_semi")
             .select("business_date").distinct().collect()]
    rows = read_staged(spark, paths, schema).where(same_dates("business_date", parts)).join(members, "batch_id")
    found = counts_of_dates(stage_activity(rows))
    # A date that its files left has no rows; its empty mark replaces what was counted.
    marks = spark.createDataFrame([(d,) for d in dates], "file_date string").withColumn("file_date", F.col("file_date").cast("date"))
    # In the order of dates, so each task writes a few dates and not a file for every one.
    (found.unionByName(marks, allowMissingColumns=True).select(*[F.col(f.name).cast(f.dataType) for f in COUNTS.fields])
     .repartitionByRange("file_date", "window_start", "customer_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(counts))


def stream_activity_counts(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths,
                           counts: str, files_per_batch: int | None = None) -> None:
    """Stage the activity stream per file and keep the table of counts at ``counts`` current."""
    def handle(batch: DataFrame, epoch: int) -> None:
        stage_micro_batch(batch, epoch, paths, "batch_id")
        refresh_dates(spark, epoch, paths, schema, counts)
    run_to_end(file_stream(spark, source, schema, files_per_batch), handle, paths.checkpoint)


def within_lateness(rows: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Counts without events that came too late: their hour had ended by the latest time of all earlier dates, less ``lateness``."""
    # One row per date.
    earlier = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, -1)
    limits = (rows.where("window_start is null").groupBy("file_date").agg(F.max("latest").alias("latest"))
              .select("file_date", (F.max("latest").over(earlier) - F.lit(lateness)).alias("limit")))
    ended = F.col("window_start") + F.lit(dt.timedelta(hours=1))
    return rows.join(limits, "file_date").where(F.col("limit").isNull() | (ended > F.col("limit")))


def read_hourly(spark: SparkSession, counts: str, lateness: dt.timedelta | None = None) -> DataFrame:
    """Events and distinct non-NULL customers per hour and action (NULL action its own group).

    With ``lateness``, events that came later than that are left out; without it, all count.
    """
    rows = read_or_empty(spark, counts, COUNTS)
    if lateness is not None:
        rows = within_lateness(rows, lateness)
    return (rows.where(F.col("window_start").isNotNull()).groupBy("window_start", "action_id")
            .agg(F.sum("events").alias("events"), F.count_distinct("customer_id").alias("customers")))
