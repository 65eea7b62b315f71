"""Structured Streaming loads of the feeds.

Delivered files arrive in a folder watched by a file stream. Each micro-batch is written with
``foreachBatch`` to a partition of its own, which a replay after a restart overwrites with the same
rows, so a restart neither loses nor repeats one. The first line per order or event id is picked when the table is
read, so it does not matter in which order the parts of a file arrive.

Beside the staged lines a small table of arrivals counts the lines of each micro-batch per file and business
date. It tells which dates are touched and complete without a look at the lines themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.session import read_or_empty

ARRIVALS = T.StructType([T.StructField("business_date", T.DateType()), T.StructField("file", T.StringType()),
                         T.StructField("lines", T.LongType()), T.StructField("epoch", T.LongType())])
# Bytes of delivered files that one micro-batch takes, about 20 million order lines.
BYTES_PER_BATCH = 2 ** 30


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint, staged rows and progress."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged_increments"

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def done(self) -> str:
        return f"{self.root}/dates_done"

    @property
    def days_before(self) -> str:
        return f"{self.root}/days_before"


def same_dates(col: str, dates: list) -> F.Column:
    """Rows whose date is one of ``dates``; a NULL date matches a NULL in the list."""
    known = [d for d in dates if d is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(col).isNull()
    return cond


def stage_micro_batch(batch: DataFrame, epoch: int, paths: StreamPaths, file_col: str) -> None:
    """Write the lines of one micro-batch and count them per file and business date."""
    numbered = batch.withColumn("epoch", F.lit(epoch).cast("long"))
    (numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("business_date", "epoch").parquet(paths.staged))
    # Counted in the table, where only the column of files is read; the batch would be read again as a whole.
    written = read_or_empty(batch.sparkSession, paths.staged, numbered.schema).where(F.col("epoch") == epoch)
    counted = written.groupBy("business_date", F.col(file_col).alias("file"), "epoch").agg(F.count(F.lit(1)).alias("lines"))
    (counted.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(paths.arrivals))


def read_staged(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Every line that has arrived, repeated ids included."""
    return read_or_empty(spark, paths.staged, schema).select(*schemas.names(schema))


def read_arrivals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Lines per micro-batch, file and business date."""
    return read_or_empty(spark, paths.arrivals, ARRIVALS)


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files delivered to ``source``, oldest first.

    Each micro-batch looks at the tables that the job keeps, so their number must not grow with the number of
    files: a micro-batch takes files of ``BYTES_PER_BATCH`` together, however many, unless ``files_per_batch`` is given.
    """
    limit = {"maxBytesPerTrigger": BYTES_PER_BATCH} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(source)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every file available now, then stop; the checkpoint keeps progress."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
