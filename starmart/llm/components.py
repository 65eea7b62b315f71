"""Connected components of a link table, by turns of hanging nodes on their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Per node its smallest neighbour or itself. Stored, so that a join with a very common node can be split."""
    return stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of the long columns ``a`` and ``b``: (node, component_id), the smallest node it reaches.

    Links count in both directions. Repeated links, links of a node with itself
    and links with a null end change nothing; an empty table gives an empty one.
    Each turn hangs every larger neighbour of a node on its smallest one, then
    every node with its smaller neighbours on the smallest of these; it ends
    when all nodes hang on the root of their component.
    """
    links = stored(links.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(both.join(_smallest(both), "a").where(F.col("b") > F.col("a"))
                            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        small = large.join(_smallest(large), "a")
        links = stored(small.select("a", F.col("m").alias("b"))
                            .unionByName(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                            .distinct())
        before, now = now, _state(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component_id"))).distinct())


class Groups:
    """Union-find over the positions of a small block of rows."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Join two groups; whether they were apart."""
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
