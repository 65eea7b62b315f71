"""Packing documents into training sequences of a fixed number of tokens.

How to fill sequences depends only on how many pieces there are of each
length, a table of at most as many rows as a sequence has tokens. The plan is made on
that table: for the longest pieces first, it looks up a piece, then a pair, then three
pieces whose lengths sum exactly to the gap and uses the combination as often as
pieces are left; what finds no exact complement is packed best-fit. Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches, slices
from starmart.llm.encoders import ID_BYTES, json_tokenizer, words_released
from starmart.session import scratch_path

SEQUENCE_TOKENS = 2048
# Pieces of one length are numbered in this many parts, so a very common length is no single task.
RANK_PARTS = 64


def _pair(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """Two available lengths that sum to the gap, the most unequal first."""
    if gap < 2:
        return None
    a = np.arange(gap - 1, (gap - 1) // 2, -1)
    found = np.flatnonzero((left[a] > 0) & (left[gap - a] > 0) & ((a * 2 != gap) | (left[a] > 1)))
    return (int(a[found[0]]), gap - int(a[found[0]])) if len(found) else None


class SumIndex:
    """Which sums two available lengths have, as the bits of one number; kept until a length runs out."""

    def __init__(self):
        self.available, self.sums = None, 0

    def holds(self, total: int, left: np.ndarray) -> bool:
        available = left > 0
        if self.available is None or not np.array_equal(available, self.available):
            bits = int.from_bytes(np.packbits(available, bitorder="little").tobytes(), "little")
            self.available, self.sums = available, 0
            for a in np.flatnonzero(available):
                self.sums |= bits << int(a)
        return bool(self.sums >> total & 1)


def exact_complement(gap: int, left: np.ndarray, index: SumIndex, pieces: int) -> tuple[int, ...] | None:
    """This number of available lengths, one to three, that sum exactly to ``gap``."""
    if pieces == 1:
        return (gap,) if left[gap] > 0 else None
    if pieces == 2:
        return _pair(gap, left) if index.holds(gap, left) else None
    for a in np.flatnonzero(left[:max(gap - 1, 0)] > 0)[::-1]:
        if index.holds(gap - int(a), left):
            left[a] -= 1
            pair = _pair(gap - int(a), left)
            left[a] += 1
            if pair:
                return (int(a), *pair)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with how many sequences are filled that way.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, index = [], SumIndex()

    def use(lengths: Counter) -> None:
        times = min(int(left[x]) // n for x, n in lengths.items())
        for x, n in lengths.items():
            left[x] -= n * times
        plan.append((dict(lengths), times))

    if left[capacity]:
        use(Counter((capacity,)))
    # All single complements first: a pair would take pieces that fill another gap alone.
    for pieces in (1, 2, 3):
        for length in range(capacity - 1, 0, -1):
            while left[length]:
                left[length] -= 1
                rest = exact_complement(capacity - length, left, index, pieces)
                left[length] += 1
                if rest is None:
                    break
                use(Counter((length, *rest)))
    while left.any():
        gap, lengths, free = capacity, Counter(), left.copy()
        while (fits := np.flatnonzero(free[:gap + 1])).size:
            best = int(fits[-1])
            n = min(int(free[best]), gap // best)
            lengths[best] += n
            free[best] -= n
            gap -= n * best
        use(lengths)
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For ranges of the numbered pieces of a length: first sequence, pieces in each, and offset there."""
    used, first, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for length, n in lengths.items():
            rows.append((length, used[length], used[length] + n * times, first, n, offset))
            used[length] += n * times
            offset += n * length
        first += times
    return rows


def pack(pieces: DataFrame, keys: list[str], capacity: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Every piece with the sequence it goes to and its offset there (``sequence_id``, ``offset``).

    ``keys`` order equal lengths. Lengths must lie between 1 and ``capacity``; others raise.
    Null keys and repeated rows are pieces like others. Sequences have no gaps between pieces.
    """
    spark = pieces.sparkSession
    stored = scratch_path(spark, "pieces")
    part = F.pmod(F.xxhash64(*keys), F.lit(RANK_PARTS)).cast("int")
    pieces.withColumn("_part", part).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    in_part = pieces.groupBy(F.col(length).alias("_length"), F.col("_part").alias("_in")).agg(
        F.count(F.lit(1)).alias("_n"))
    # At most capacity * RANK_PARTS rows, whatever the number of pieces.
    counted = in_part.collect()
    counts, before = Counter(), []
    for row in sorted(counted, key=lambda r: (r["_length"] or 0, r["_in"])):
        if not 1 <= (row["_length"] or 0) <= capacity:
            raise ValueError(f"a piece has {row['_length']} tokens, not 1 to {capacity}")
        before.append((row["_length"], row["_in"], counts[row["_length"]]))
        counts[row["_length"]] += row["_n"]
    # Each use of a combination empties a length, so these tables have a bound too and are sent to all tasks.
    places = spark.createDataFrame(_places(plan_sequences(counts, capacity)),
                                   "_l int, _from long, _to long, _first long, _each long, _offset long")
    starts = spark.createDataFrame(before, "_length int, _in int, _before long")
    numbered = (pieces.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_part").orderBy(*keys)))
                .join(F.broadcast(starts), (F.col(length) == F.col("_length")) & (F.col("_part") == F.col("_in")))
                .withColumn("_rank", F.col("_rank") - 1 + F.col("_before")))
    placed = numbered.join(F.broadcast(places), (F.col(length) == F.col("_l")) & (F.col("_rank") >= F.col("_from"))
                           & (F.col("_rank") < F.col("_to")))
    nth = F.col("_rank") - F.col("_from")
    return placed.select(*[c for c in pieces.columns if c != "_part"],
                         (F.col("_first") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
                         (F.col("_offset") + (nth % F.col("_each")) * F.col(length)).cast("long").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every text, closed by ``end_id``; only longer ones are cut, their first piece being the short one.

    A null text counts as empty: a piece with the end id alone. Columns: key, piece, start,
    length, and ids as little-endian unsigned 32-bit integers.
    """
    schema = T.StructType([docs.schema[key], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(source):
        for b in slices(source):
            for k, ids in zip(b.column(0).to_pylist(), json_tokenizer(tokenizer).encode(b.column(1).to_pylist())):
                ids += end
                n = len(ids) // ID_BYTES
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    yield k, piece, start, stop - start, ids[start * ID_BYTES:stop * ID_BYTES]

    return docs.select(key, text).mapInArrow(words_released(lambda source: batches(cut(source), schema, 1_000)), schema)
