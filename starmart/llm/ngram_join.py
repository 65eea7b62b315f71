"""Documents that share most of their word n-grams, by a distributed prefix-tree join.

A document is the set of its distinct n-grams, ordered by a hash, which is the
same order for all. The order's range is cut into segments, more than a similar
pair can have differing n-grams; so at least one whole segment is equal in both,
and a shuffle on segment hashes brings them together. There are so many segments that hardly
ever only empty ones are sure to be equal, so unrelated documents do not meet. The sets of each group
are then joined in a prefix tree (see ``prefix_tree``):

1. each document with the smallest one of every group it is in, in parts of
   bounded size, which connects groups of copies without comparing all pairs;
2. all members of the groups that this left unconnected.

Before a set is sent anywhere, a sketch of it is: for each of some hash buckets, whether it
holds an odd number of n-grams. Two sets differ by at least as many n-grams as their
sketches by bits, so this rules pairs out without losing any.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches
from starmart.llm.blocks import PART_ROWS, over_units, units
from starmart.llm.byte_hash import mixed, substring_hashes
from starmart.llm.components import connected_components
from starmart.llm.prefix_tree import spanning_links
from starmart.llm.stored import stored, stored_alone

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SETS = T.StructType([T.StructField("doc", T.LongType()), T.StructField("grams", T.BinaryType())])
MEMBERS = T.StructType([T.StructField("unit", T.LongType()), T.StructField("doc", T.LongType())])
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams.

    A-Z count as lower case and words end at ASCII white space. A shorter text is one n-gram; one without words has none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, stops = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(joined)]])
    n = min(words, len(parts))
    return np.unique(substring_hashes(joined, starts[:len(parts) - n + 1], stops[n - 1:]))


@lru_cache(maxsize=None)
def _size_class(size: int, percent: int) -> tuple[int, int, int]:
    """Number, smallest and largest size of a class; similar sets are in the same class or the next."""
    number, low = 0, 1
    while True:
        high = max(low, low * 100 // percent)
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


def segment_hashes(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments to meet similar sets by; those of the own size class and the next one."""
    number, _, high = _size_class(len(grams), percent)
    _, next_low, next_high = _size_class(high + 1, percent)
    out = []
    for n, top in ((number, high), (number + 1, next_high)):
        if n > number and len(grams) * 100 < percent * next_low:
            break
        most = (100 - percent) * 2 * top // (100 + percent)  # n-grams that only one of a similar pair has
        segments = most + most // 4 + 3 if most else 1
        place = ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        sums, at = np.add.reduceat(mixed(grams), first), place[first]
        if len(at) <= most:  # too few to be sure that an equal one isn't empty, so the empty ones count too
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), at)
            at, sums = np.concatenate([at, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        out.append(mixed(sums + mixed(at + np.uint64(n << 32))))
    return np.concatenate(out)


def sketch(grams: np.ndarray) -> bytes:
    """Parity of the number of n-grams in each bucket; twice as many buckets as n-grams, as a power of two."""
    buckets = 1 << max(6, int(2 * len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(n: int, a: bytes, m: int, b: bytes, percent: int) -> bool:
    """False if sizes or sketches prove that two sets are less similar than ``percent``."""
    if 100 * min(n, m) < percent * max(n, m):
        return False
    bits, x, y = 8 * max(len(a), len(b)), int.from_bytes(a, "little"), int.from_bytes(b, "little")
    short = 8 * min(len(a), len(b))
    longer = x if len(a) > len(b) else y
    while bits > short:  # halves of the longer sketch fold onto each other
        bits //= 2
        longer = (longer >> bits) ^ (longer & ((1 << bits) - 1))
    x, y = (longer, y) if len(a) > len(b) else (x, longer)
    return (x ^ y).bit_count() * (100 + percent) <= (100 - percent) * (n + m)


def _segments(words: int, percent: int):
    """Per document one row with its number of n-grams and the hash of the whole set, and one per segment."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in source:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                docs, hashes, sizes, sketches = [], [], [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    grams = shingles(text, words)
                    whole = mixed(mixed(grams).sum(keepdims=True) + np.uint64(len(grams)))
                    found = segment_hashes(grams, percent) if len(grams) and doc is not None else whole[:0]
                    docs.append((doc, len(found) + 1))
                    hashes += [whole, found]
                    sizes += [np.array([len(grams)]), np.full(len(found), -1)]
                    sketches += [sketch(grams), *[None] * len(found)]
                ids = np.repeat(np.array([d or 0 for d, _ in docs], np.int64), [n for _, n in docs])
                null = np.repeat(np.array([d is None for d, _ in docs], bool), [n for _, n in docs])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=null), pa.array(np.concatenate(hashes).view(np.int64)),
                     pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(sketches, pa.binary())],
                    names=["doc", "hash", "n", "sketch"])

    return run


def _join(percent: int):
    def work(c: dict[str, list]):
        order = sorted(range(len(c["doc"])), key=lambda i: len(c["grams"][i]))
        sets = [np.frombuffer(c["grams"][i], np.uint64) for i in order]
        known = [c["known"][i] for i in order] if "known" in c else None
        for i, j in spanning_links(sets, percent, known):
            yield c["doc"][order[i]], c["doc"][order[j]]

    return work


def _rule_out(percent: int):
    """Keep the pairs that may be similar."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in source:
            rows = zip(*(b.column(c).to_pylist() for c in ("n", "sketch", "leader_n", "leader_sketch")))
            kept = b.filter(pa.array([may_be_similar(*r, percent) for r in rows], pa.bool_()))
            yield kept.select(["doc", "leader"])

    return run


def _rule_out_members(percent: int):
    """Of a unit, the members that may be similar to one they aren't known to be connected with."""

    def work(c: dict[str, list]):
        rows, near = list(zip(c["n"], c["sketch"], c["known"])), set()
        for i, (n, a, known) in enumerate(rows):
            for j in range(i):
                m, b, other = rows[j]
                if known != other and may_be_similar(n, a, m, b, percent):
                    near |= {i, j}
        for i in near:
            yield c["unit"][i], c["doc"][i]

    return work


def _sets(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The n-grams of the wanted documents."""
    return stored(rows.join(wanted, "doc", "left_semi").mapInArrow(lambda source: batches(
        ((d, shingles(t, words).tobytes()) for b in source
         for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())), SETS, 1_000), SETS))


def link_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, n_shingles and component_id, the smallest key reachable by links.

    Two documents link if their sets of distinct word n-grams have a Jaccard similarity of at
    least ``percent`` / 100; the check is exact but for collisions of 64-bit hashes. A text with fewer than
    ``words`` words is one n-gram; a null or blank one has none and links with nothing. Rows with the
    same key are one document; a null key stays null and links with nothing.
    """
    return stored_alone(lambda: _linked(docs, words, percent, key, text))


def _linked(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    rows = docs.select(F.col(key).cast("long").alias("doc"), text)
    same = Window.partitionBy("hash")
    # n is the size on the row of a whole set and -1 on those of segments.
    met = stored(rows.mapInArrow(_segments(words, percent), "doc long, hash long, n int, sketch binary")
                 .withColumn("leader", F.min("doc").over(same)).withColumn("_n", F.count("doc").over(same))
                 .where("n >= 0 or _n > 1").drop("_n"))
    whole = met.where("n >= 0").withColumn("same_as", F.when(
        (F.col("n") > 0) & F.col("doc").isNotNull(), F.col("leader")).otherwise(F.col("doc")))
    copies = stored(whole.where("same_as < doc").select("doc").distinct())
    shared = met.where("n < 0").join(copies, "doc", "left_anti").select("doc", "hash", "leader")
    sketches = whole.where("doc is not null").select("doc", "n", "sketch").dropDuplicates(["doc"])

    met_leaders = stored(shared.where("leader < doc").select("doc", "leader").distinct())
    pairs = stored(met_leaders.join(sketches, "doc").join(sketches.select(
        F.col("doc").alias("leader"), F.col("n").alias("leader_n"), F.col("sketch").alias("leader_sketch")), "leader")
        .mapInArrow(_rule_out(percent), "doc long, leader long"))
    sets = _sets(rows, stored(pairs.select("doc").unionByName(pairs.select(F.col("leader").alias("doc"))).distinct()), words)
    sizes = stored(pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")))
    stars = (pairs.join(sizes, "leader").select("doc", "leader", F.pmod(F.xxhash64("doc"), "parts").alias("part"))
             .unionByName(sizes.select(F.col("leader").alias("doc"), "leader",
                                       F.explode(F.expr("sequence(0L, parts - 1L)")).alias("part"))))
    links = stored(over_units(stars.select("doc", F.xxhash64("leader", "part").alias("unit")).join(sets, "doc"),
                              _join(percent), LINKS))
    found = stored(connected_components(links))

    labelled = stored(shared.join(found, F.col("doc") == F.col("node"), "left")
                      .select("doc", "hash", F.coalesce("component_id", "doc").alias("known")))
    split = (labelled.groupBy("hash").agg(F.min("known").alias("lo"), F.max("known").alias("hi"),
                                          F.sum(F.xxhash64("doc").cast("decimal(20,0)")).alias("who"))
             .where("lo < hi").groupBy("who").agg(F.min("hash").alias("hash")).select("hash"))
    rest = units(labelled.join(stored(split), "hash"), ["hash"], "doc").select("unit", "doc", "known")
    near = stored(over_units(rest.join(sketches, "doc"), _rule_out_members(percent), MEMBERS).distinct()
                  .join(found, F.col("doc") == F.col("node"), "left")
                  .select("unit", "doc", F.coalesce("component_id", "doc").alias("known")))
    more = over_units(near.join(_sets(rows, stored(near.select("doc").distinct()), words), "doc"), _join(percent), LINKS)
    component = stored(connected_components(links.unionByName(more)))
    return (whole.join(component, F.col("same_as") == F.col("node"), "left")
            .select(F.col("doc").alias(key), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "same_as").alias("component_id")))
