"""Hard negatives for contrastive training: vectors of another label that score close to an anchor's positives.

Vectors lie in blocks, one row of numbers for each dimension. For an anchor the dimensions of a
block are read in descending order of the anchor's own components, because these decide most of
the inner product. After every few dimensions the smallest and largest value of each unread one
bound what a vector can still gain, and vectors that can no longer be among the results are
dropped. The few that are left have exact scores.

Anchors are sent to every block; the blocks never move again. Each block returns its best
rows per anchor, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches, slices
from starmart.llm.stored import stored

# Components in a block: 8,192 vectors of 64 dimensions.
BLOCK_VALUES = 1 << 19
# Dimensions read between two looks at the bounds.
STEP = 8
# Whole numbers up to here are exact in double precision.
EXACT = 2 ** 53

BLOCKS = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("size", T.IntegerType()),
                       T.StructField("keys", T.BinaryType()), T.StructField("labels", T.BinaryType()),
                       T.StructField("vector", T.BinaryType())])
FOUND = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("at", T.IntegerType()),
                      T.StructField("other_id", T.LongType()), T.StructField("score", T.LongType())])


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good, F.lit(False))


class Block:
    """Vectors of one length by dimension, with the range of each dimension."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.keys, self.labels, self.columns = keys, labels, columns
        self.low, self.high = columns.min(axis=1), columns.max(axis=1)
        self.most = float(np.maximum(-self.low, self.high).sum())

    def scan(self, anchor: np.ndarray, rows: np.ndarray,
             still_open: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows left of ``rows`` and their exact inner products with the anchor.

        ``still_open`` tells from the lowest and highest score that each row can reach which of them may be results.
        """
        if np.abs(anchor).max(initial=0) * self.most >= EXACT:
            raise ValueError("components are too large for exact scores")
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        rest = np.concatenate([ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        score = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            columns = self.columns[read]
            score += anchor[read] @ (columns if len(rows) == columns.shape[1] else columns[:, rows])
            low, high = rest[:, min(at + STEP, len(order))]
            left = still_open(score + low, score + high)
            if not left.all():
                rows, score = rows[left], score[left]
            if not len(rows):
                break
        return rows, score

    def best(self, rows: np.ndarray, score: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
        """Key and score of the ``most`` highest scores, equal ones by smaller key."""
        for i in np.lexsort((self.keys[rows], -score))[:most]:
            yield int(self.keys[rows[i]]), int(score[i])


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value; minus infinity if there are fewer."""
    return float(np.partition(values, -k)[-k]) if len(values) >= k else -np.inf


def nearest_of_label(block: Block, anchor: np.ndarray, key: int, label: int, most: int) -> Iterator[tuple[int, int]]:
    """The rows of the anchor's label that score highest, without the anchor."""
    rows = np.flatnonzero((block.labels == label) & (block.keys != key))
    return block.best(*block.scan(anchor, rows, lambda low, high: high >= _kth(low, most)), most)


def highest_in_windows(block: Block, anchor: np.ndarray, label: int, windows: list[tuple[int, int]],
                       most: int) -> Iterator[tuple[int, int, int]]:
    """For each window of scores, by its place, the rows of other labels that score highest within it."""

    def still_open(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        left = np.zeros(len(low), bool)
        for least, top in windows:
            # With enough rows sure to be inside, only scores from the last of these on count.
            sure = low[(low >= least) & (high <= top)]
            left |= (high >= max(least, _kth(sure, most))) & (low <= top)
        return left

    rows, score = block.scan(anchor, np.flatnonzero(block.labels != label), still_open)
    for at, (least, top) in enumerate(windows):
        inside = (score >= least) & (score <= top)
        for key, value in block.best(rows[inside], score[inside], most):
            yield at, key, value


def _blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Vectors in blocks of even size, and the number of blocks; vectors of other lengths lie apart."""
    n = max(1, -(-(vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // BLOCK_VALUES))

    def build(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: dict[int, list[tuple]] = {}
        for b in slices(source):
            for key, label, vector in zip(*(c.to_pylist() for c in b.columns)):
                held.setdefault(len(vector), []).append((key, label, np.array(vector, np.int64)))
        for size, rows in held.items():
            keys, labels, rows = zip(*rows)
            yield (TaskContext.get().partitionId(), size, np.array(keys, np.int64).tobytes(),
                   np.array(labels, np.int64).tobytes(), np.stack(rows, axis=1).tobytes())

    return stored(vectors.repartition(n).mapInArrow(lambda s: batches(build(s), BLOCKS, 1), BLOCKS)), n


def _over_blocks(blocks: DataFrame, n: int, anchors: DataFrame, search: Callable) -> DataFrame:
    """``search(block, anchor row)`` for every anchor and block of its vector length.

    ``anchors`` has the columns anchor, anchor_id, label, vector and windows. A task
    holds one block at a time and reads the anchors one after another.
    """
    sent = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    both = (blocks.unionByName(sent.withColumn("size", F.size("vector")).withColumnRenamed("vector", "numbers"),
                               allowMissingColumns=True)
            .repartition("block").sortWithinPartitions("block", F.col("anchor").asc_nulls_first()))

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number, held = None, {}
        for b in slices(source):
            for row in b.to_pylist():
                if row["block"] != number:
                    number, held = row["block"], {}
                if row["anchor"] is None:
                    columns = np.frombuffer(row["vector"], np.int64).reshape(row["size"], -1).astype(float)
                    held[row["size"]] = Block(np.frombuffer(row["keys"], np.int64), np.frombuffer(row["labels"], np.int64), columns)
                elif row["size"] in held:
                    for found in search(held[row["size"]], np.array(row["numbers"], float), row):
                        yield row["anchor"], *found

    return both.mapInArrow(lambda s: batches(run(s), FOUND), FOUND)


def _highest(found: DataFrame, most: int) -> DataFrame:
    """The best rows of all blocks for each anchor and window, with their rank."""
    order = Window.partitionBy("anchor", "at").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score highest within a window.

    ``vectors`` has the columns vec_id, label and vector, an array of whole numbers; ``anchors`` says
    which rows are anchors. Scores are inner products. An anchor's positives are the other rows of its label that
    score highest; a negative scores at least ``least`` and at most ``most`` percent of the positive.
    Equal scores go by smaller vec_id. Rows with a null in any of the columns take no part, other
    columns are left out, and only vectors of one length are compared, empty ones with nothing.
    Rows that repeat a vec_id count one by one. An empty table gives an empty result. Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull())
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<bigint>")]
    blocks, n = _blocks(vectors.where(known).select(*columns))
    asked = stored(vectors.where(known & anchors).select(*columns).select(
        F.monotonically_increasing_id().alias("anchor"), F.col("vec_id").alias("anchor_id"), "label", "vector"))

    near = _over_blocks(blocks, n, asked, lambda block, anchor, row: (
        (0, *found) for found in nearest_of_label(block, anchor, row["anchor_id"], row["label"], positives)))
    best = stored(_highest(near, positives).select("anchor", (F.col("rank") - 1).alias("at"),
                                                   F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # At most ``positives`` scores for each anchor.
    scores = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("at", "positive_score"))).alias("p"))
    with_scores = asked.join(scores, "anchor").select(*asked.columns, F.col("p.positive_score").alias("scores"))

    def in_windows(block: Block, anchor: np.ndarray, row: dict) -> Iterator[tuple]:
        windows = [(-(-least * s // 100), most * s // 100) for s in row["scores"]]
        return highest_in_windows(block, anchor, row["label"], windows, negatives)

    found = _highest(_over_blocks(blocks, n, with_scores, in_windows), negatives)
    return (found.join(best, ["anchor", "at"]).join(asked.select("anchor", "anchor_id"), "anchor")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
