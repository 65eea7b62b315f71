"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected on random Gaussian directions; each projection,
shifted and cut into steps of a fixed width, is one part of a bucket's key.
Vectors meet if all parts agree in any of several tables. A pair is checked in
the first table where it meets, so it counts once without storing any pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches
from starmart.llm.blocks import over_units, units
from starmart.llm.components import Groups, connected_components
from starmart.llm.stored import stored

# At cosine 0.95 (distance 0.316) a table finds a pair with probability 0.26, all tables 0.998.
TABLES, PARTS, WIDTH, SEED = 20, 10, 2.0, 7

HASHED = T.StructType([T.StructField("rep", T.LongType()), T.StructField("copies", T.LongType()),
                       T.StructField("unit_vector", T.BinaryType()), T.StructField("keys", T.BinaryType())])
FOUND = T.StructType([T.StructField("rep", T.LongType()), T.StructField("other", T.LongType()),
                      T.StructField("links", T.LongType())])


def _bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """One 64-bit key per vector and table. The directions depend on the seed and the dimension only."""
    rng = np.random.default_rng(SEED)
    directions = rng.standard_normal((vectors.shape[1], TABLES * PARTS))
    steps = np.floor((vectors @ directions + rng.uniform(0, WIDTH, TABLES * PARTS)) / WIDTH).astype(np.int64)
    mix = rng.integers(1, 1 << 62, PARTS) * 2 + 1
    return (steps.reshape(len(vectors), TABLES, PARTS) * mix).sum(axis=2)  # wraps around, as a hash may


def _hash(source):
    for b in source:
        groups: dict[int, list] = {}
        for rep, copies, v in zip(*(b.column(i).to_pylist() for i in range(3))):
            groups.setdefault(len(v), []).append((rep, copies, v))
        for rows in groups.values():
            v = np.array([r[2] for r in rows], np.float64)
            v /= np.abs(v).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            for (rep, copies, _), unit, keys in zip(rows, v, _bucket_keys(v)):
                yield rep, copies, unit.tobytes(), keys.tobytes()


def _compare(threshold: float):
    def work(c: dict[str, list]):
        table = c["table"][0]
        size = {len(v) for v in c["unit_vector"]}
        for n in size:  # vectors of other dimensions link with nothing here
            at = [i for i, v in enumerate(c["unit_vector"]) if len(v) == n]
            v = np.frombuffer(b"".join(c["unit_vector"][i] for i in at)).reshape(len(at), -1)
            keys = np.frombuffer(b"".join(c["keys"][i] for i in at), np.int64).reshape(len(at), -1)
            side, copies = np.array([c["part"][i] for i in at]), np.array([c["copies"][i] for i in at])
            near = v @ v.T >= threshold
            np.fill_diagonal(near, False)
            if not c["alone"][0]:
                near &= side[:, None] != side
            for t in range(table):  # a pair counts in the first table where it meets
                near &= keys[:, None, t] != keys[:, t]
            rep, groups = [c["rep"][i] for i in at], Groups(len(at))
            for i, links in enumerate(near @ copies):
                if links:
                    yield rep[i], None, int(links)
                    for j in np.flatnonzero(near[i, :i]):
                        if groups.join(i, int(j)):
                            yield rep[i], rep[j], 0

    return work


def link_near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id",
                      vector: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: key, n_links, component_id and kept.

    Rows link when their cosine, in double precision, is at least ``threshold``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest key
    reachable by links, and ``kept`` marks the row with that key. Vectors that are null, empty, all
    zero or hold null or non-finite components link with nothing. Equal vectors are compared once
    and counted as often as they occur. Rows with a null key get null as component and are not kept.
    """
    usable = (F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("v", lambda x: x != 0))
    rows = vectors.select(F.col(key).cast("long").alias("_key"), F.col(vector).cast("array<double>").alias("v"))
    classes = stored(rows.where(usable & F.col("_key").isNotNull()).groupBy("v")
                          .agg(F.min("_key").alias("rep"), F.count(F.lit(1)).alias("copies")))
    hashed = stored(classes.select("rep", "copies", "v")
                         .mapInArrow(lambda source: batches(_hash(source), HASHED, 2_000), HASHED))
    # The keys lie one after another as 8 bytes each.
    spread = hashed.select("rep", F.posexplode(F.expr(
        f"transform(sequence(0, {TABLES - 1}), i -> substring(keys, i * 8 + 1, 8))")).alias("table", "bucket"))
    met = stored(units(spread, ["table", "bucket"], "rep"))
    found = stored(over_units(met.join(hashed, "rep").drop("bucket"), _compare(threshold), FOUND))
    components = connected_components(found.where("other is not null").select(F.col("rep").alias("a"),
                                                                               F.col("other").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    per_class = stored(classes.join(links, "rep", "left").join(components, F.col("rep") == F.col("node"), "left")
                            .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                    F.coalesce("component_id", "rep").alias("component_id")))
    joined = rows.withColumn("v", F.when(usable & F.col("_key").isNotNull(), F.col("v"))).join(per_class, "v", "left")
    component = F.coalesce("component_id", "_key")
    return joined.select(F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(component == F.col("_key"), F.lit(False)).alias("kept"))
