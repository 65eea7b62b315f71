"""Comparing the rows of a group with each other without a task holding a whole large group.

A group is cut into parts of bounded size, and each pair of parts becomes a
unit of work that holds both. Any two rows of a group meet in exactly one unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches
from starmart.llm.stored import stored

PART_ROWS = 512


def units(rows: DataFrame, keys: list[str], member: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Rows of groups with two members or more, once for each unit they take part in.

    Adds ``unit`` (a hash of group and parts), ``part`` (0 or 1, the side) and
    ``alone`` (whether both sides are the same part).
    """
    sizes = stored(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    parts = F.ceil(F.col("_n") / part_rows).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_parts")).cast("int")
    met = (rows.join(sizes, keys).withColumn("_parts", parts).withColumn("_own", own)
           .withColumn("_other", F.explode(F.expr("sequence(0, _parts - 1)"))))
    return met.select(*rows.columns,
                      F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("unit"),
                      (F.col("_own") > F.col("_other")).cast("int").alias("part"),
                      (F.col("_own") == F.col("_other")).alias("alone"))


def over_units(rows: DataFrame, work: Callable[[dict[str, list]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Run ``work`` on the columns of each unit; its tuples are the rows of the result."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: list[pa.RecordBatch] = []
        for b in source:
            at = b.schema.get_field_index("unit")
            unit = b.column(at).to_numpy()
            cuts = [0, *(i for i in (unit[1:] != unit[:-1]).nonzero()[0] + 1), b.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if held and held[0].column(at)[0].as_py() != unit[start]:
                    yield from work(pa.Table.from_batches(held).to_pydict())
                    held = []
                held.append(b.slice(start, stop - start))
        if held:
            yield from work(pa.Table.from_batches(held).to_pydict())

    return (rows.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(lambda source: batches(run(b for b in source if b.num_rows), schema), schema))
