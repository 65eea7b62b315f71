"""Intermediate tables, written once to the shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from starmart.session import scratch_path

# Folders written since the innermost ``stored_alone`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Later steps neither repeat the work nor lose it with an executor, and Spark knows the
    size of the table when it plans a join.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame]) -> DataFrame:
    """Store the table that ``make`` returns, and remove those that it stored on the way."""
    outer, written = _written.get(), []
    inside = _written.set(written)
    try:
        result = stored(make())
    finally:
        _written.reset(inside)
    spark = result.sparkSession
    *passing, kept = written
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if outer is not None:
        outer.append(kept)
    return result
