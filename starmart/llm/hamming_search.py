"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code has four segments of 16 bits, each with an index of its own. A
search looks up, segment by segment, all values within a radius of its own
value and grows the radius step by step. What has not been found at radius r
differs by more than r bits in every segment, so by 4 * (r + 1) bits at least:
once the k-th neighbour is nearer than that, the answer is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.stored import stored

SEGMENTS, SEGMENT_BITS = 4, 16
CODE_BITS = SEGMENTS * SEGMENT_BITS
MASK = (1 << SEGMENT_BITS) - 1


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector: bit i is set where component i is positive.

    Null for a null or empty vector or one with null or NaN components. One with more than 64 components
    has no such code and raises an error.
    """
    bits = F.aggregate(vector, F.struct(F.lit(0).alias("i"), F.lit(0).cast("long").alias("code")),
                       lambda s, x: F.struct((s["i"] + 1).alias("i"), s["code"].bitwiseOR(
                           F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), s["i"]))
                           .otherwise(F.lit(0).cast("long"))).alias("code")), lambda s: s["code"])
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x))
    wide = F.raise_error(F.lit(f"vectors may have {CODE_BITS} components at most")).cast("long")
    return F.when(F.size(vector) > CODE_BITS, wide).when((F.size(vector) > 0) & ~F.coalesce(odd, F.lit(False)), bits)


def _segment(code: Column, i: int) -> Column:
    return F.shiftrightunsigned(code, i * SEGMENT_BITS).bitwiseAND(F.lit(MASK).cast("long")).cast("int")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                  code: str = "code") -> DataFrame:
    """For each row of ``queries`` the ``k`` nearest other rows of ``codes`` by Hamming distance.

    Returns (query_id, rank from 1, neighbour_id, distance); equal distances are ordered by key. Both
    tables have a long key and a 64-bit code. Rows with a null key or code neither search nor are found,
    repeated rows count once, and if fewer than ``k`` others exist, all are returned.
    """
    spark = codes.sparkSession
    rows = codes.select(F.col(key).alias("id"), F.col(code).alias("code")).dropna().distinct()
    # Of equal codes only the first k + 1 can ever be among the k nearest others.
    first = rows.withColumn("_n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("_n") <= k + 1)
    indexed = stored(first.groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    index = stored(indexed.select("code", "ids", F.posexplode(
        F.array(*[_segment(F.col("code"), i) for i in range(SEGMENTS)])).alias("segment", "value")))
    # worst: distance of the k-th neighbour so far; farther codes need not be looked at.
    open_ = stored(queries.select(F.col(key).alias("query_id"), F.col(code).alias("query")).dropna().distinct()
                        .withColumn("worst", F.lit(CODE_BITS)))
    best = spark.createDataFrame([], "query_id long, neighbour_id long, distance int")
    done = best
    for radius in range(SEGMENT_BITS + 1):
        flips = F.filter(F.sequence(F.lit(0), F.lit(MASK)), lambda x: F.bit_count(x) == radius)
        probes = (open_.select("*", F.posexplode(F.array(*[_segment(F.col("query"), i) for i in range(SEGMENTS)]))
                               .alias("segment", "own"))
                  .select("*", F.explode(flips).alias("flip"))
                  .select("query_id", "query", "worst", F.col("segment").alias("at"),
                          F.col("own").bitwiseXOR(F.col("flip")).alias("wanted")))
        apart = F.col("query").bitwiseXOR(F.col("code"))
        # Each code is taken once: at its smallest radius, from the first segment that has it.
        once = reduce(lambda a, b: a & b, [
            F.when(F.col("at") > i, F.bit_count(_segment(apart, i)) > radius)
            .otherwise(F.bit_count(_segment(apart, i)) >= radius) for i in range(SEGMENTS)])
        # Probes outnumber the codes by far once the radius grows, which the planner cannot see.
        found = (probes.join(index.hint("shuffle_hash"), (F.col("at") == F.col("segment")) & (F.col("wanted") == F.col("value"))
                             & (F.bit_count(apart) <= F.col("worst")) & once)
                 .select("query_id", F.explode("ids").alias("neighbour_id"), F.bit_count(apart).alias("distance"))
                 .where("neighbour_id != query_id"))
        nearest = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
        best = stored(best.unionByName(found).withColumn("rank", F.row_number().over(nearest))
                           .where(F.col("rank") <= k))
        state = open_.drop("worst").join(best.groupBy("query_id").agg(
            F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("worst")), "query_id", "left")
        state = stored(state.withColumn("worst", F.coalesce("worst", F.lit(CODE_BITS))))
        open_ = state.where(F.col("worst") >= SEGMENTS * (radius + 1))
        if radius == SEGMENT_BITS or open_.limit(1).count() == 0:
            return done.unionByName(best.drop("rank")).withColumn("rank", F.row_number().over(nearest)).select(
                "query_id", "rank", "neighbour_id", "distance")
        done = done.unionByName(best.join(open_, "query_id", "left_anti").drop("rank"))
        best = best.join(open_, "query_id", "left_semi").drop("rank")
