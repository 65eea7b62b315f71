"""Quality scores of whole documents by attention-based multiple-instance learning.

Only documents are labelled, not their passages. Every passage is encoded, a
gated attention learns from the document labels which passages tell most, and the
weighted mean of the encodings gives the document's score. Features are the kinds of
characters and the repetition of words, so the model works in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import slices, with_columns
from starmart.llm.stored import stored

PASSAGE_WORDS = 128
# Labelled documents that the model is fitted on, chosen by a hash of their key; more change little.
TRAINING_DOCS = 4_000
# Passages that are used to fit, which bounds the driver's memory: documents are taken in the order of that hash
# until they hold so many. One that alone has over a hundredth of them is not used to fit; it is scored like any other.
TRAINING_PASSAGES = 200_000
HIDDEN, STEPS, RATE, SEED = 16, 400, 0.02, 3

# Kinds of bytes: lower case, upper case, digits, space, line end, common marks, and each other mark.
_MARKS = "!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"
_KIND = np.full(256, 6, np.uint8)  # 6: bytes of characters outside ASCII
for _chars, _k in (("abcdefghijklmnopqrstuvwxyz", 0), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), ("0123456789", 2), (" ", 3),
                   (".,", 5), *((c, 7 + i) for i, c in enumerate(_MARKS))):
    _KIND[list(_chars.encode())] = _k
KINDS = 7 + len(_MARKS)
FEATURES = KINDS + 5


def passages(text: str | None) -> np.ndarray:
    """Features of each passage of a text; one without words has a single, marked passage."""
    words = (text or "").split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES))
    if not words:
        rows[0, -1] = 1
    seen: set[str] = set()
    for row, at in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        part = words[at:at + PASSAGE_WORDS]
        chars = np.frombuffer(" ".join(part).encode("utf-8", "surrogatepass"), np.uint8)
        distinct = set(part)
        row[:KINDS] = np.sqrt(np.bincount(_KIND[chars], minlength=KINDS) / len(chars))
        row[KINDS:-1] = (len(distinct) / len(part), len(distinct - seen) / len(distinct),
                         min(len(chars) / len(part), 40) / 10, np.log(len(part)) / 5)
        seen |= distinct
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score, with their gradient."""

    def __init__(self, features: int = FEATURES):
        rng = np.random.default_rng(SEED)
        shapes = {"encode": (features, HIDDEN), "bias": (HIDDEN,), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                  "weigh": (HIDDEN,), "score": (HIDDEN,), "offset": (1,)}
        self.p = {k: rng.normal(0, 0.3, s) if k not in ("bias", "offset") else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(features), np.ones(features)

    def _forward(self, x: np.ndarray, starts: np.ndarray):
        p, n = self.p, np.diff(np.append(starts, len(x)))
        h = np.tanh((x - self.mean) / self.scale @ p["encode"] + p["bias"])
        look, gate = np.tanh(h @ p["look"]), _sigmoid(h @ p["gate"])
        a = (look * gate) @ p["weigh"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), n))
        a /= np.repeat(np.add.reduceat(a, starts), n)
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, look, gate, a, z, _sigmoid(z @ p["score"] + p["offset"]), n

    def scores(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score of each document; ``starts`` are the first passages of the documents."""
        return self._forward(x, starts)[5]

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Minimise the log loss of the document labels with Adam."""
        self.mean, self.scale = x.mean(axis=0), np.maximum(x.std(axis=0), 0.02)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        unit = (x - self.mean) / self.scale
        for step in range(1, STEPS + 1):
            p = self.p
            h, look, gate, a, z, score, n = self._forward(x, starts)
            off = (score - labels) / len(labels)
            dz = np.repeat(off[:, None] * p["score"], n, axis=0)
            da = (dz * h).sum(axis=1)
            da = a * (da - np.repeat(np.add.reduceat(a * da, starts), n))
            dlook = da[:, None] * p["weigh"] * gate * (1 - look**2)
            dgate = da[:, None] * p["weigh"] * look * gate * (1 - gate)
            dh = (a[:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - h**2)
            slopes = {"encode": unit.T @ dh, "bias": dh.sum(axis=0), "look": h.T @ dlook, "gate": h.T @ dgate,
                      "weigh": (look * gate).T @ da, "score": z.T @ off, "offset": off.sum(keepdims=True)}
            for k, g in slopes.items():
                g = g + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                p[k] = p[k] - RATE * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def _stack(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                text: str = "text", usable: Column | None = None) -> AttentionModel:
    """Fit the model on up to ``TRAINING_DOCS`` labelled documents for which ``usable`` holds.

    Labels must be 0 or 1; null ones and documents without a row in ``docs`` are not used. Without any usable label
    the model keeps its starting weights.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & (F.lit(True) if usable is None else usable))
              .select(key, F.col(label).cast("int").alias("_label")).dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(TRAINING_DOCS))

    def features(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(source):
            rows = [passages(t).astype("<f4") for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(1), b.column(2), pa.array(map(len, rows), pa.int64()),
                                              pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["label", "place", "n", "rows"])

    encoded = (docs.select(key, text).join(F.broadcast(chosen), key).select(text, "_label", F.xxhash64(key).alias("_place"))
               .mapInArrow(features, "label int, place long, n long, rows binary").where(F.col("n") <= TRAINING_PASSAGES // 100))
    # A document that is there several times counts once.
    bags = stored(encoded.groupBy("place").agg(F.min(F.struct("n", "rows", "label")).alias("one")).select("place", "one.*"))
    # The running sum goes over one number for each chosen document; their passages stay where they are.
    total = bags.select("place", F.sum("n").over(Window.orderBy("place")).alias("total"))
    last = total.where(F.col("total") <= TRAINING_PASSAGES).agg(F.max("place")).first()[0]
    known = sorted(bags.where(F.col("place") <= F.lit(last)).select("place", "rows", "label").collect())
    model = AttentionModel()
    if not known:
        return model
    rows = [np.frombuffer(r["rows"], "<f4").reshape(-1, FEATURES).astype(np.float64) for r in known]
    return model.fit(*_stack(rows), np.array([r["label"] for r in known]))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", into: str = "score") -> DataFrame:
    """The rows of ``docs`` with the score of their whole text, from 0 to 1, in a column ``into``.

    The score depends on the text alone. Null and blank texts are scored too, all alike. A column called ``into`` is replaced.
    """
    others = [c for c in docs.columns if c != into]
    made = T.StructType([T.StructField(into, T.DoubleType())])

    def scores(texts: list) -> list[list]:
        out: list[float] = []
        for at in range(0, len(texts), 500):
            out += model.scores(*_stack([passages(t) for t in texts[at:at + 500]])).tolist()
        return [out]

    return (docs.select(F.col(text).alias("_text"), *others)
            .mapInArrow(with_columns("_text", made, scores), T.StructType([docs.schema[c] for c in others] + made.fields)))
