"""Telling documents apart by their keys without sending their texts between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_BUCKETS = 1 << 20


def among(rows: DataFrame, key: str, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` may be a ``doc`` of ``wanted`` or, with "left_anti", surely is none.

    The rows stay where they are: only buckets of the wanted keys are sent to all tasks, ``KEY_BUCKETS`` at most.
    A join of the first kind of rows then gives the exact answer.
    """
    bucket = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(KEY_BUCKETS))
    buckets = wanted.select(bucket(F.col("doc")).alias("_bucket")).distinct()
    return rows.join(F.broadcast(buckets), bucket(F.col(key)) == F.col("_bucket"), how)
