"""Hard negatives against brute force, on made-up vectors with ties, copies and odd rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives
from starmart.llm.queries import hard_negative_vectors
from tests.llm.tables import folder_of

ROWS = "vec_id long, label int, embedding array<float>, anchor string"  # a column that clashes with an inner one


def brute_force(rows, is_anchor, positives=5, negatives=10):
    out = []
    for key, label, vector in rows:
        if not is_anchor(key):
            continue
        score = lambda v: sum(x * y for x, y in zip(vector, v))
        same = sorted((-score(v), k) for k, l, v in rows if l == label and k != key and len(v) == len(vector))[:positives]
        for p, pid in same:
            inside = sorted((-score(v), k) for k, l, v in rows
                            if l != label and len(v) == len(vector) and -30 * p <= 100 * score(v) <= -90 * p)[:negatives]
            out += [(key, pid, i + 1, k, -p, -s) for i, (s, k) in enumerate(inside)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 19, 300])
def test_embeddings(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block)
    rng = random.Random(1)
    centre = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(10)]
    rows = []
    for i in range(600):
        label = rng.randrange(10)
        rows.append((i, label, [c + rng.gauss(0, 1) for c in centre[label]] if rng.random() < 0.8 or not rows else rows[-1][2], "x"))
    odd = [None, [None] * 20, [math.nan] * 20, [math.inf] * 20, [0.0] * 20, [], [1.0, 2.0]]
    rows += [(700 + 100 * i, 1, v, "x") for i, v in enumerate(odd)] + [(1500, None, rows[0][2], "x"), (1600, 3, [1.0, 2.0], "x")]
    folder = folder_of(spark, tmp_path, embeddings=(rows, ROWS))
    good = [(k, (l + (k % 7 == 0)) % 10, [math.floor(256 * x) for x in v]) for k, l, v, _ in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if l is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = brute_force(good, lambda k: k % 100 == 0)
    assert len(want) > 100 and sorted(map(tuple, hard_negative_vectors(spark, folder).collect())) == want


def test_few_rows(spark):
    mine = lambda rows: hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), F.lit(True)).collect()
    assert mine([]) == [] and mine([(1, 1, [1])]) == []
    # The same row twice is two anchors, and neither is a positive of the other.
    assert [tuple(r) for r in mine([(1, 1, [10]), (1, 1, [10]), (2, 1, [10]), (None, 1, [9]), (3, 2, [5])])].count((1, 2, 1, 3, 100, 50)) == 2
    with pytest.raises(Exception, match="too large"):
        mine([(1, 1, [2**40]), (2, 1, [2**40])])
