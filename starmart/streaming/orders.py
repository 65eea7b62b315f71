"""Streaming order increments: staging, f_sales and retention kept current.

A business date is complete once rows of a later date arrive, or when the caller says
that the stream has ended. Complete dates are loaded, and loaded again if more of their lines
arrive; a progress table next to the outputs records how many lines each had.

A line that comes late may take the place of one that a fact was made of, on another item or day. So what a
date's earlier load wrote is withdrawn before the date is loaded again: facts that its lines no longer
give go, and a fact that the load had overwritten gets the values back that it had before. For this the
facts of a day are kept as they were before the stream first loaded it. Dimensions only ever
grow, so a key that came with a replaced line stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions import columns as C
from starmart.operators import facts, retention, staging
from starmart.plans import backfill as B
from starmart.plans import loads
from starmart.plans import warehouse as W
from starmart.session import read_or_empty
from starmart.streaming.staging import (StreamPaths, file_stream, read_arrivals, read_staged, run_to_end,
                                        stage_micro_batch)

# A date with 0 lines has its day kept but was not loaded yet.
DONE = T.StructType([T.StructField("business_date", T.DateType()), T.StructField("lines", T.LongType())])


def first_lines(arrived: DataFrame) -> DataFrame:
    """The first line of each order id in its file."""
    return staging.keep_first(arrived, ["increment_id", "uniq_id"])


def stage_increment_stream(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths,
                           files_per_batch: int | None = None) -> None:
    """Stage every increment file delivered to ``source`` so far."""
    def handle(batch: DataFrame, epoch: int) -> None:
        stage_micro_batch(batch, epoch, paths, "increment_id")
    run_to_end(file_stream(spark, source, schema, files_per_batch), handle, paths.checkpoint)


def _open_dates(spark: SparkSession, paths: StreamPaths, stream_ended: bool) -> tuple[dict, list]:
    """Complete business dates with lines not loaded yet, and their number of lines; and which of them were loaded before."""
    arrived = (read_arrivals(spark, paths).where(F.col("business_date").isNotNull())
               .groupBy("business_date").agg(F.sum("lines").alias("n")))
    done = read_or_empty(spark, paths.done, DONE).groupBy("business_date").agg(F.max("lines").alias("lines"))
    # One row per business date.
    rows = arrived.join(done, "business_date", "left").orderBy("business_date").collect()
    complete = [r for r in (rows if stream_ended else rows[:-1]) if r["n"] > (r["lines"] or 0)]
    return {r["business_date"]: r["n"] for r in complete}, [r["business_date"] for r in complete if r["lines"] is not None]


def _mark_done(spark: SparkSession, paths: StreamPaths, dates: dict) -> None:
    spark.createDataFrame(list(dates.items()), DONE).write.mode("append").parquet(paths.done)


def _keep_days(wh: W.Warehouse, paths: StreamPaths, dates: list) -> None:
    """Keep the facts of days that the stream has not loaded yet."""
    if dates:
        days = wh.read(W.F_SALES).where(C.date_of_id("date_id").isin(dates))
        (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_id")
         .parquet(paths.days_before))
        _mark_done(wh.spark, paths, dict.fromkeys(dates, 0))


def close_dates_into_f_sales(spark: SparkSession, wh: W.Warehouse, paths: StreamPaths, schema: T.StructType,
                             stream_ended: bool, policy: str = "error") -> None:
    """Load the complete business dates not loaded yet into the warehouse, in one pass."""
    dates, again = _open_dates(spark, paths, stream_ended)
    if not dates:
        return
    _keep_days(wh, paths, [d for d in dates if d not in again])
    lines = staging.stage_order_increments(read_staged(spark, paths, schema).where(F.col("business_date").isin(list(dates))))
    if again:
        new = facts.to_facts(lines.where(F.col("business_date").isin(again)), policy)
        loads.withdraw_facts(wh, again, new, read_or_empty(spark, paths.days_before, schemas.F_SALES))
        loads.clear_retention(wh, again)
    B.load_range(wh, lines, min(dates), max(dates), policy)
    _mark_done(spark, paths, dates)


def stream_f_sales(spark: SparkSession, source: str, schema: T.StructType, wh: W.Warehouse, paths: StreamPaths,
                   files_per_batch: int | None = None, policy: str = "error", ended: bool = False) -> None:
    """Keep f_sales current from the increment stream; the warehouse must hold the history load.

    ``ended`` says that no more files will come, so the last date is complete too.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        stage_micro_batch(batch, epoch, paths, "increment_id")
        close_dates_into_f_sales(spark, wh, paths, schema, stream_ended=False, policy=policy)
    run_to_end(file_stream(spark, source, schema, files_per_batch), handle, paths.checkpoint)
    if ended:
        close_dates_into_f_sales(spark, wh, paths, schema, stream_ended=True, policy=policy)


def retention_of_dates(staged_lines: DataFrame, dates: list, policy: str = "last",
                       weekday: int = loads.RETENTION_WEEKDAY) -> DataFrame:
    """Retention rows of the given business dates that fall on the retention weekday."""
    tuesdays = [d for d in dates if d.weekday() == weekday]
    lines = staged_lines.where(F.col("business_date").isin(tuesdays)
                               & (C.order_date() == F.col("business_date")))
    day_facts = facts.to_facts(lines, policy).withColumn("fact_date", F.col("load_date"))
    return retention.daily_retention(day_facts)


def close_dates_into_retention(spark: SparkSession, wh: W.Warehouse, paths: StreamPaths, schema: T.StructType,
                               stream_ended: bool, policy: str = "last") -> None:
    """Replace the retention rows of complete Tuesdays that have lines not counted yet."""
    dates, again = _open_dates(spark, paths, stream_ended)
    if not dates:
        return
    lines = staging.stage_order_increments(read_staged(spark, paths, schema).where(F.col("business_date").isin(list(dates))))
    loads.clear_retention(wh, again)
    loads.upsert_retention(wh, retention_of_dates(lines, list(dates), policy))
    _mark_done(spark, paths, dates)


def stream_retention(spark: SparkSession, source: str, schema: T.StructType, wh: W.Warehouse, paths: StreamPaths,
                     files_per_batch: int | None = None, policy: str = "last", ended: bool = False) -> None:
    """Upsert each Tuesday's retention rows as soon as that business date is complete on the stream."""
    def handle(batch: DataFrame, epoch: int) -> None:
        stage_micro_batch(batch, epoch, paths, "increment_id")
        close_dates_into_retention(spark, wh, paths, schema, stream_ended=False, policy=policy)
    run_to_end(file_stream(spark, source, schema, files_per_batch), handle, paths.checkpoint)
    if ended:
        close_dates_into_retention(spark, wh, paths, schema, stream_ended=True, policy=policy)
