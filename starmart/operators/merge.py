"""Upserts and surrogate ids on plain Parquet tables.

``upsert`` is the DataFrame form of ``INSERT ... ON CONFLICT DO UPDATE``: new
keys are inserted, matching keys take the listed columns from the source (even
NULL), and no target row is ever deleted. The choice between source and
target is made by a source-present flag, not by ``coalesce``, so that an
update to NULL is kept.

Fact ids are unique 64-bit numbers that never change once given. An id packs
the fact's day with a sequence number within that day, so a load that touches
some days only needs those days' ids to continue the sequence, never a scan of
the whole table::

    id = days_since_1900(date) * 2**46 + seq        (1 <= seq < 2**46)

New rows of a day are spread over ``buckets`` hash buckets of their grain and
numbered within each bucket in grain order; the sequence interleaves the
buckets. A day holding a third of all rows is thus numbered by ``buckets``
tasks, and numbering is deterministic, so a recomputed task gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import columns as C

ID_SHIFT = 2 ** 46
ID_EPOCH = "1900-01-01"
ID_BUCKETS = 1024

_SRC = "_src_"


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; see the module docstring.

    Returns every target row (updated or not) and every new source row, with
    the target's other columns (such as ``id``) NULL on inserted rows. Source
    keys must be unique; the loads make them so before merging.
    """
    other = [c for c in target.columns if c not in keys and c not in update_cols]
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(_SRC + c) for c in update_cols],
                      F.lit(True).alias("_in_source"))
    j = t.join(s, keys, "full_outer")
    present = F.coalesce(F.col("_in_source"), F.lit(False))
    out = [F.col(k) for k in keys]
    out += [F.when(present, F.col(_SRC + c)).otherwise(F.col(c)).alias(c) for c in update_cols]
    out += [F.col(c) for c in other]
    ordered = [c for c in target.columns]
    return j.select(*out).select(*ordered)


def day_ordinal(date_id_col: str = "date_id"):
    return F.datediff(C.date_of_id(date_id_col), F.lit(ID_EPOCH).cast("date")).cast("long")


def assign_fact_ids(merged: DataFrame, grain: list[str], buckets: int = ID_BUCKETS) -> DataFrame:
    """Give every row with a NULL ``id`` a new unique id; rows with an id keep it."""
    seq = F.col("id") - day_ordinal() * F.lit(ID_SHIFT)
    bases = merged.where(F.col("id").isNotNull()).groupBy("date_id").agg(F.max(seq).alias("_base"))
    known = merged.where(F.col("id").isNotNull())
    fresh = merged.where(F.col("id").isNull())
    bucket = F.pmod(F.xxhash64(*grain), F.lit(buckets))
    w = Window.partitionBy("date_id", "_bucket").orderBy(*grain)
    numbered = (fresh.withColumn("_bucket", bucket)
                .withColumn("_rn", F.row_number().over(w))
                .join(bases, "date_id", "left"))
    new_seq = (F.coalesce(F.col("_base"), F.lit(0))
               + (F.col("_rn") - 1) * F.lit(buckets) + F.col("_bucket") + 1)
    numbered = numbered.withColumn("id", day_ordinal() * F.lit(ID_SHIFT) + new_seq)
    return known.unionByName(numbered.select(*merged.columns))
