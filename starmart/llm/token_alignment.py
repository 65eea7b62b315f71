"""Aligning the tokens that two tokenizers make of the same text, and counting which tokens go together.

Both tokenizers cut the same bytes, so a text has two rising rows of token ends. Where an end of one row
equals one of the other, a group of tokens closes. The rows are merged along their merge path: a
binary search on each diagonal cuts them into pieces with the same number of ends, whatever texts these
belong to. Every piece finds its common ends alone; an end that falls on the border of two pieces is put
together afterwards.

Texts are aligned in chunks of about a quarter of a million links. Each chunk keeps a table of its distinct token pairs,
and its links point into it, so what is counted over the corpus and joined back is one row for each
pair and chunk, not one for each link.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches, slices
from starmart.llm.encoders import json_tokenizer, piece_tokenizer, words_released
from starmart.llm.stored import stored

# Token ends in a piece of the merge path.
PIECE_ENDS = 1 << 16
# Links in a chunk of texts; a single text may have more.
CHUNK_LINKS = 1 << 18


def cut_merge(a: np.ndarray, b: np.ndarray, every: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that cut the merge of two rising rows into pieces of ``every`` values: values of a and of b before each.

    Of equal values that of a comes first.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, every), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (at := np.flatnonzero(low < high)).size:
        middle = (low[at] + high[at]) // 2
        before = a[middle] <= b[diagonal[at] - middle - 1]
        low[at] = np.where(before, middle + 1, low[at])
        high[at] = np.where(before, high[at], middle)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, every: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two strictly rising rows share, in a and in b."""
    cut_a, cut_b = cut_merge(a, b, every)
    found_a, found_b = [], []
    for a0, a1, b0, b1 in zip(cut_a, cut_a[1:], cut_b, cut_b[1:]):
        at = np.searchsorted(b[b0:b1], a[a0:a1])
        hit = np.flatnonzero(at < b1 - b0)
        hit = hit[b[b0 + at[hit]] == a[a0 + hit]]
        found_a.append(a0 + hit)
        found_b.append(b0 + at[hit])
        # The last value of a may have its equal at the start of the next piece.
        if a1 > a0 and b1 < len(b) and a[a1 - 1] == b[b1]:
            found_a.append([a1 - 1])
            found_b.append([b1])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_a]).astype(np.int64), np.concatenate([none, *found_b]).astype(np.int64)


class Side:
    """One tokenizer: its encoder and the bytes that each of its tokens stands for."""

    def __init__(self, tokenizer, tokens: list[bytes]):
        self.tokenizer, self.tokens = tokenizer, tokens
        self.lengths = np.array([len(t) for t in tokens])

    def encode(self, texts: list[str], whole: list[bytes]) -> list[np.ndarray | None]:
        """Ids of each text, or None where their bytes do not give the text."""
        out = []
        for ids, want in zip(self.tokenizer.encode(texts), whole):
            ids = np.frombuffer(ids, "<u4")
            out.append(ids if b"".join(map(self.tokens.__getitem__, ids.tolist())) == want else None)
        return out


@lru_cache(maxsize=2)
def byte_level_side(path: str) -> Side:
    """A ``tokenizers`` file of byte-level BPE; the characters of its tokens stand for bytes."""
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    vocabulary = content["model"]["vocab"]
    # Bytes that are printable characters stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["id"] for t in content["added_tokens"]}
    tokens = [b""] * (max([*vocabulary.values(), *special]) + 1)
    for token, i in vocabulary.items():
        tokens[i] = token.encode() if i in special else bytes(map(byte_of.__getitem__, token))
    return Side(json_tokenizer(path), tokens)


@lru_cache(maxsize=2)
def piece_side(path: str) -> Side:
    """A sentencepiece model, which puts a space before each text; ``▁`` stands for a space and ``<0x41>`` for a byte."""
    tokenizer = piece_tokenizer(path)
    pieces = tokenizer.pieces
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return Side(tokenizer, [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)])


class Aligned(NamedTuple):
    """Aligned texts, one after another: ids, tokens per text, and the last token of each group on both sides."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    end_a: np.ndarray
    end_b: np.ndarray

    def n_groups(self) -> np.ndarray:
        """Groups of each text; none reaches over the end of a text, since there both sides end."""
        return np.diff(np.searchsorted(self.end_a, np.cumsum(self.n_a) - 1, "right"), prepend=0)


def align(texts: list[str | None], a: Side, b: Side) -> Aligned:
    """Align the tokens of each text; texts that are null or empty or that a tokenizer alters have none."""
    spaced = [" " + t if t else "" for t in texts]
    whole = [t.encode() for t in spaced]
    none = np.zeros(0, np.uint32)
    ids = [(x, y) if x is not None and y is not None else (none, none)
           for x, y in zip(a.encode(spaced, whole), b.encode([t or "" for t in texts], whole))]
    ids_a, ids_b = (np.concatenate([none, *side]) for side in zip(*ids)) if ids else (none, none)
    return Aligned(ids_a, ids_b, np.array([len(x) for x, _ in ids], int), np.array([len(y) for _, y in ids], int),
                   *common_ends(np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])))


@lru_cache(maxsize=2)
def _written(size_a: int, size_b: int) -> list[bytes]:
    """Each id as text: within a group and at its end, for both sides."""
    return ([b"%d," % i for i in range(size_a)] + [b"%d|" % i for i in range(size_a)]
            + [b"%d," % i for i in range(size_b)] + [b"%d;" % i for i in range(size_b)])


def group_digests(aligned: Aligned, size_a: int, size_b: int) -> list[str]:
    """SHA-256 of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
    n_a, n_b = len(aligned.a), len(aligned.b)
    last_a, last_b = np.zeros(n_a, bool), np.zeros(n_b, bool)
    last_a[aligned.end_a] = last_b[aligned.end_b] = True
    # A token stands behind all of its side and behind the other side's tokens of earlier groups (b: and of its own).
    ends_a, ends_b = np.append(aligned.end_a + 1, n_a), np.append(aligned.end_b + 1, n_b)
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    row = np.empty(n_a + n_b, np.int64)
    row[np.arange(n_a) + np.append(0, ends_b)[group_a]] = aligned.a + last_a * size_a
    row[np.arange(n_b) + ends_a[group_b]] = aligned.b + 2 * size_a + last_b * size_b
    written, out, at = _written(size_a, size_b), [], 0
    for n in (aligned.n_a + aligned.n_b).tolist():
        text = b"".join(map(written.__getitem__, row[at:at + n].tolist()))
        out.append(hashlib.sha256(text[:-1]).hexdigest() if n else "")
        at += n
    return out


def align_tokens(docs: DataFrame, a: str, b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each text by two tokenizers, and where groups of tokens end together.

    ``a`` is a byte-level ``tokenizers`` file, which is given the text with a space before it, ``b`` a
    sentencepiece model, which adds that space itself. Columns: key, ``a_ids``, ``b_ids``, and ``a_ends`` and ``b_ends``,
    the numbers of tokens up to the end of each group. Texts that are null or empty, or whose bytes a tokenizer alters, have
    empty arrays. Null keys and repeated rows stay, an empty table gives an empty one, and further columns are left out.
    """
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([docs.schema[key]] + [T.StructField(c, numbers) for c in ("a_ids", "b_ids", "a_ends", "b_ends")])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(source):
            found = align(batch.column(1).to_pylist(), byte_level_side(a), piece_side(b))
            at_a, at_b, groups = (np.append(0, np.cumsum(n)) for n in (found.n_a, found.n_b, found.n_groups()))
            for i, k in enumerate(batch.column(0).to_pylist()):
                own = slice(groups[i], groups[i + 1])
                yield (k, found.a[at_a[i]:at_a[i + 1]], found.b[at_b[i]:at_b[i + 1]],
                       found.end_a[own] + 1 - at_a[i], found.end_b[own] + 1 - at_b[i])

    return docs.select(key, text).mapInArrow(words_released(lambda s: batches(run(s), schema, 500)), schema)


def _chunks(docs: DataFrame, a: str, b: str, key: str, text: str) -> DataFrame:
    """Aligned texts in chunks: figures of each text, the distinct pairs of the chunk, and its links as places in these."""
    longs, ints = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("n_a", ints), T.StructField("n_b", ints), T.StructField("n_links", ints),
        T.StructField("groups_sha256", T.ArrayType(T.StringType())),
        T.StructField("pair", longs), T.StructField("times", ints), T.StructField("links", T.BinaryType())])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        number, held, links = TaskContext.get().partitionId() << 32, [[] for _ in range(5)], []

        def close() -> tuple:
            pairs, places, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            return number, *held, pairs, times, places.astype(np.min_scalar_type(len(pairs))).tobytes()

        sides = None
        for batch in slices(source):
            sides = sides or (byte_level_side(a), piece_side(b))
            found = align(batch.column(1).to_pylist(), *sides)
            figures = (batch.column(0).to_pylist(), found.n_a.tolist(), found.n_b.tolist(), found.n_groups().tolist(),
                       group_digests(found, *(len(s.tokens) for s in sides)))
            for column, values in zip(held, figures):
                column.extend(values)
            links.append(found.a[found.end_a].astype(np.int64) << 32 | found.b[found.end_b])
            if sum(map(len, links)) >= CHUNK_LINKS:
                yield close()
                number, held, links = number + 1, [[] for _ in range(5)], []
        if links:
            yield close()

    return stored(docs.select(key, text).mapInArrow(words_released(lambda s: batches(run(s), schema, 1)), schema))


def count_links(docs: DataFrame, a: str, b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well the tokens of each text go together, by what is linked in all texts.

    A link joins the two tokens that close a group; its count is how many links of all texts join the same two ids. Columns:
    key, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest that their token of
    ``b`` has), ``count_sum`` and ``groups_sha256``. Tokenizers and odd rows are as in ``align_tokens``; without
    tokens all numbers are 0 and the digest is empty.
    """
    chunks = _chunks(docs, a, b, key, text)
    pairs = (chunks.select("chunk", F.posexplode(F.arrays_zip("pair", "times")).alias("at", "p"))
             .select("chunk", "at", "p.pair", "p.times"))
    counts = stored(pairs.groupBy("pair").agg(F.sum("times").alias("count")))
    to = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(to.alias("_b")).agg(F.max("count").alias("highest"))
    marked = stored(counts.join(highest, to == F.col("_b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    # As many entries as a chunk has distinct pairs.
    back = (pairs.join(marked, "pair").groupBy("chunk")
            .agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("m"))
            .select("chunk", F.col("m.count").alias("count"), F.col("m.best").alias("best")))
    long = lambda name: T.StructField(name, T.LongType())
    schema = T.StructType([docs.schema[key], *map(long, ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                           T.StructField("groups_sha256", T.StringType())])

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(source, 1):
            row = dict(zip(batch.schema.names, (c[0] for c in batch.columns)))
            n, links = np.array(row["n_links"].as_py(), int), row["links"].as_py()
            links = np.frombuffer(links, f"<u{len(links) // max(1, n.sum()) or 1}")
            array = lambda name: row[name].values.to_numpy(zero_copy_only=False) if len(links) else np.zeros(0, int)
            sums = [np.diff(np.append(0, np.cumsum(array(name).astype(np.int64)[links]))[np.append(0, np.cumsum(n))]).tolist()
                    for name in ("best", "count")]
            yield from zip(row["keys"].as_py(), row["n_a"].as_py(), row["n_b"].as_py(), n.tolist(), n.tolist(), *sums,
                           row["groups_sha256"].as_py())

    return (chunks.select("chunk", "keys", "n_a", "n_b", "n_links", "groups_sha256", "links").join(back, "chunk", "left")
            .mapInArrow(lambda s: batches(run(s), schema), schema))
