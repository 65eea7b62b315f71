"""Removing long passages that occur more than once, by a distributed merge of suffixes.

Sorting the suffixes at every byte of a corpus would multiply it. Instead, anchors
are chosen by content: of all half-length strings in a window of the wanted
length, the one with the smallest hash. Equal passages choose equal anchors, so only
anchors whose string occurs again can lie in a repeated passage:

1. counts of anchor hashes give those that occur again;
2. anchors with equal surroundings are repeated as far as these reach, and one of them
   stands for all against others;
3. each task sorts the suffixes at its anchors and sends them as front-coded runs;
4. loser trees merge the runs; what neighbours share to the right, and to the left
   of the anchor, gives the repeated range around it.

An anchor that still has many different surroundings, as at the edges of a very common passage,
skips the last two steps: all strings of the wanted length around it are counted by their hashes
instead, so that no task needs to hold them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches
from starmart.llm.byte_hash import mixed, substring_hashes
from starmart.llm.key_filter import among
from starmart.llm.suffix_runs import front_code, merge_runs, shared_prefix
from starmart.llm.stored import stored, stored_alone

# Groups up to this size compare each member with each other one.
PAIRWISE = 16
# Groups over this size are not brought together; the strings around their anchors are counted.
LARGE_GROUP = 2_000
# Suffixes that are merged at a time, on average.
MERGED_ROWS = 20_000
# Bytes that stand for a word where passages are measured in words.
WORD = 8

RUNS = T.StructType([T.StructField("target", T.LongType()), T.StructField("shared", T.ArrayType(T.IntegerType())),
                     T.StructField("rests", T.ArrayType(T.BinaryType())), T.StructField("befores", T.ArrayType(T.BinaryType())),
                     T.StructField("docs", T.ArrayType(T.LongType())), T.StructField("places", T.ArrayType(T.LongType()))])
RANGES = T.StructType([T.StructField("doc", T.LongType()), T.StructField("start", T.LongType()),
                       T.StructField("stop", T.LongType())])


def _utf8(text: str | bytes | None) -> bytes:
    return text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")


def _half(span: int, unit: int) -> int:
    """Length of an anchor: half the span in whole units."""
    return span // 2 // unit * unit


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and stop; they end at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])))
    return edges[::2], edges[1::2]


def word_codes(text: str | bytes | None) -> bytes:
    """A text as the hashes of its words, ``WORD`` bytes each."""
    text = _utf8(text)
    return substring_hashes(text, *word_places(text)).tobytes()


def anchors(text: bytes, span: int, unit: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors, strings of half the span: the smallest of each window, the first of equals."""
    k = _half(span, unit)
    if len(text) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(0, len(text) - k + 1, unit)
    hashes = substring_hashes(text, starts, starts + k)
    # The least of all hashes in a window of the span: running minima within blocks of as many
    # hashes, from both ends, with the place of the first hash that has the minimum.
    width = (span - k) // unit + 1
    padded = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(hashes)] = hashes
    blocks, place = padded.reshape(-1, width), np.arange(len(padded)).reshape(-1, width)
    upto, after = np.minimum.accumulate(blocks, axis=1), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1]
    new = np.ones(blocks.shape, bool)
    new[:, 1:] = blocks[:, 1:] < upto[:, :-1]
    first_upto = np.maximum.accumulate(np.where(new, place, 0), axis=1).reshape(-1)
    new[:, -1] = True
    new[:, :-1] = blocks[:, :-1] <= after[:, 1:]
    first_after = np.minimum.accumulate(np.where(new, place, len(padded))[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(hashes) - width + 1
    ends = slice(width - 1, width - 1 + n)
    places = np.where(after.reshape(-1)[:n] <= upto.reshape(-1)[ends], first_after[:n], first_upto[ends])
    places = places[np.concatenate([[True], places[1:] != places[:-1]])]
    return places * unit, hashes[places]


def _anchor_rows(span: int, unit: int, read: Callable):
    """A row per anchor: its place, the bytes from there that a string of the span around it can reach, and hashes of
    the anchor and of all that such strings can reach on both sides."""
    k = _half(span, unit)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in source:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                docs, places, reach, hashes, around = [], [], [], [], []
                for doc, text in zip(part.column(0).to_pylist(), map(read, part.column(1).to_pylist())):
                    if doc is None or len(text) < span:
                        continue
                    where, found = anchors(text, span, unit)
                    first, stop = np.maximum(where + k - span, 0), np.minimum(where + span, len(text))
                    docs.append(np.full(len(where), doc))
                    places.append(where)
                    reach.append(stop - where)
                    hashes.append(found)
                    around.append(mixed(substring_hashes(text, first, stop) + (where - first).astype(np.uint64)))
                if docs:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in (docs, places, reach)]
                        + [pa.array(np.concatenate(c).view(np.int64)) for c in (hashes, around)],
                        names=["doc", "place", "reach", "hash", "around"])

    return run


def _strings(span: int, unit: int, read: Callable):
    """For each wanted anchor all strings of the span around it: where they start, and a hash of string and anchor's place in it."""
    k = _half(span, unit)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in source:
            for doc, text, found in zip(*(b.column(i).to_pylist() for i in range(3))):
                text = read(text)
                for at in range(0, len(found), 500):
                    places = [a["place"] for a in found[at:at + 500]]
                    starts = [np.arange(max(0, p + k - span), min(p, len(text) - span) + 1, unit) for p in places]
                    place, start = np.repeat(places, [len(x) for x in starts]), np.concatenate(starts)
                    hashes = mixed(substring_hashes(text, start, start + span) + (place - start).astype(np.uint64))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(start), doc)), pa.array(place), pa.array(start),
                                                      pa.array(hashes.view(np.int64))], names=["doc", "place", "start", "string"])

    return run


def _runs(span: int, unit: int, read: Callable, targets: int):
    """Sorted, front-coded suffixes at the anchors of a batch of documents, one run per target."""
    k = _half(span, unit)

    def run(source: Iterator[pa.RecordBatch]):
        for b in source:
            rows: dict[int, list] = {}
            for doc, text, found in zip(*(b.column(i).to_pylist() for i in range(3))):
                text = read(text)
                for a in found:
                    at = a["place"]
                    rows.setdefault(a["hash"] % targets, []).append(
                        (text[at:at + span], text[max(0, at + k - span):at], doc, at))
            for target, held in rows.items():
                held.sort(key=lambda r: r[0])
                shared, rests = front_code([r[0] for r in held])
                yield target, shared, rests, [r[1] for r in held], [r[2] for r in held], [r[3] for r in held]

    return run


def repeated_around(shared: list[int], befores: list[bytes], lengths: list[int], span: int,
                    unit: int = 1) -> list[tuple[int, int] | None]:
    """For members of a group with the same anchor: bytes left and right of its start that are repeated, or None.

    ``shared`` is what each suffix shares with the one before in sorted order. A string of ``span`` bytes
    around the anchor is repeated if another member has the same bytes on both sides. Only whole units count.
    """
    m = len(befores)
    back = [b[::-1] for b in befores]
    left, right = np.full(m, -1), np.full(m, -1)
    if m <= PAIRWISE:
        for i in range(m):
            r = lengths[i]
            for j in range(i + 1, m):
                r = min(r, shared[j])
                both, after = (n - n % unit for n in (shared_prefix(back[i], back[j]), r))
                if both + after >= span:
                    for x in (i, j):
                        left[x], right[x] = max(left[x], both), max(right[x], after)
    else:
        # The same by classes: members with equal bytes on the left and on the right of each possible start.
        order = sorted(range(m), key=back.__getitem__)
        apart = np.array([0] + [shared_prefix(back[a], back[b]) for a, b in zip(order, order[1:])])
        size, back_size = np.array(lengths), np.array([len(b) for b in back])
        shared_right = np.array([0, *shared[1:]])
        for before in range(0, span - _half(span, unit) + 1, unit):
            able = np.flatnonzero((back_size >= before) & (size >= span - before))
            if len(able) < 2:
                continue
            of_right = np.cumsum(shared_right < span - before)
            of_left = np.empty(m, np.int64)
            of_left[order] = np.cumsum(apart < before) if before else 0
            _, group, n = np.unique(of_right[able] * (m + 1) + of_left[able], return_inverse=True, return_counts=True)
            twice = able[n[group] > 1]
            left[twice] = np.maximum(left[twice], before)
            right[twice] = np.maximum(right[twice], span - before)
    return [(int(a), int(b)) if a >= 0 else None for a, b in zip(left, right)]


def _merged(span: int, unit: int):
    k = _half(span, unit)

    def ranges(group: list) -> Iterator[tuple[int, int, int]]:
        if len(group) > 1:
            found = repeated_around([g[0] for g in group], [g[2][0] for g in group], [len(g[1]) for g in group],
                                    span, unit)
            for (_, _, (_, doc, at)), r in zip(group, found):
                if r:
                    yield doc, at - r[0], at + r[1]

    def merge(runs: list) -> Iterator[tuple[int, int, int]]:
        group: list = []
        for row in merge_runs(runs):
            if row[0] < k:
                yield from ranges(group)
                group = []
            group.append(row)
        yield from ranges(group)

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        held, target = [], None
        for b in source:
            for t, shared, rests, befores, docs, places in zip(*(b.column(i).to_pylist() for i in range(6))):
                if t != target:
                    yield from merge(held)
                    held, target = [], t
                held.append((shared, rests, list(zip(befores, docs, places))))
        yield from merge(held)

    return run


def _with_anchors(rows: DataFrame, text: str, members: DataFrame) -> DataFrame:
    """Documents with the anchors of theirs that are among ``members``."""
    per_doc = stored(members.groupBy("doc").agg(F.collect_list(F.struct("place", "hash")).alias("anchors")))
    return among(rows, "doc", per_doc).join(per_doc, "doc").select("doc", text, "anchors")


def _merged_ranges(rows: DataFrame, text: str, members: DataFrame, span: int, unit: int, read: Callable, targets: int) -> DataFrame:
    """Repeated ranges around the anchors of ``members``, by merging their suffixes; each group meets in one task."""
    runs = _with_anchors(rows, text, members).mapInArrow(
        lambda source: batches(_runs(span, unit, read, targets)(source), RUNS, 200), RUNS)
    return (runs.repartition("target").sortWithinPartitions("target")
            .mapInArrow(lambda source: batches(_merged(span, unit)(source), RANGES), RANGES))


def _counted_ranges(rows: DataFrame, text: str, members: DataFrame, span: int, unit: int, read: Callable) -> DataFrame:
    """The same by counting all strings around the anchors, for groups of any size."""
    strings = _with_anchors(rows, text, members).mapInArrow(_strings(span, unit, read), "doc long, place long, start long, string long")
    again = stored(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string"))
    # All strings of an anchor hold it, so they cover one range.
    return (strings.join(again, "string", "left_semi").groupBy("doc", "place")
            .agg(F.min("start").alias("start"), (F.max("start") + span).alias("stop")).drop("place"))


def repeated_ranges(docs: DataFrame, span: int = 400, key: str = "doc_id", text: str = "text", unit: int = 1,
                    read: Callable[[str | bytes | None], bytes] = _utf8) -> DataFrame:
    """(doc, start, stop) of byte ranges covered by strings of ``span`` bytes that also start anywhere else.

    Ranges of a document may overlap. Positions are bytes of the UTF-8 text; matches never cross
    documents. Keys must be unique; rows with a null key are left out. ``read`` makes other bytes of a text, which
    may consist of units of ``unit`` bytes, of which the span is a multiple: strings then start at whole units only.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), text)

    def occurring_again() -> DataFrame:
        found = stored(rows.mapInArrow(_anchor_rows(span, unit, read), "doc long, place long, reach long, hash long, around long"))
        common = stored(found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
        return found.join(common, "hash", "left_semi")

    again = stored_alone(occurring_again)
    kinds = stored(again.groupBy("around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place", "hash")).alias("one"))
                   .select("around", "n", "one.*"))
    equal = again.join(kinds.where("n > 1").select("around"), "around", "left_semi").select(
        "doc", F.greatest(F.col("place") + _half(span, unit) - span, F.lit(0)).alias("start"),
        (F.col("place") + F.col("reach")).alias("stop"))

    groups = stored(kinds.groupBy("hash").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    members = kinds.join(groups, "hash").select("doc", "place", "hash", "members")
    small = F.col("members") <= LARGE_GROUP
    n_small, n_large = groups.agg(*(F.coalesce(F.sum(F.when(x, F.col("members"))), F.lit(0)) for x in (small, ~small))).first()
    targets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_small // MERGED_ROWS)
    ranges = equal.unionByName(_merged_ranges(rows, text, members.where(small), span, unit, read, targets))
    return ranges.unionByName(_counted_ranges(rows, text, members.where(~small), span, unit, read)) if n_large else ranges


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the ranges, and the ranges as maximal runs."""
    runs: list[list[int]] = []
    for start, stop in sorted(ranges):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([start, stop])
    edges = [0, *(x for r in runs for x in r), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [(a, b) for a, b in runs]


def _byte_ranges(text: bytes, found: list | None) -> list[tuple[int, int]]:
    """Found ranges as bytes of the text; those of words are given by the numbers of their words."""
    ranges = [(r["start"], r["stop"]) for r in found or () if not r["words"]]
    if len(ranges) < len(found or ()):
        starts, stops = word_places(text)
        ranges += [(int(starts[r["start"]]), int(stops[r["stop"] - 1])) for r in found if r["words"]]
    return ranges


def remove_repeated(docs: DataFrame, span: int = 400, key: str = "doc_id", text: str = "text",
                    words: int | None = None) -> DataFrame:
    """The rows of ``docs`` with ``kept``, the bytes left of the text, and ``removed``, the runs taken out.

    Every byte covered by a string of ``span`` bytes that also starts anywhere else in the table is
    removed, in all places; what counts is the input, not what is left. With ``words``, so is every run of that
    many words that occurs anywhere else, however short in bytes and whatever the white space between them
    (but for collisions of 64-bit hashes of words). A removal may cut a character in two, so ``kept`` is binary. A null text counts as empty; rows with a null key keep their text. Keys must be unique.
    Columns called ``kept`` or ``removed`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("kept", "removed")]

    def ranges_of_docs() -> DataFrame:
        ranges = stored_alone(lambda: repeated_ranges(docs, span, key, text)).withColumn("words", F.lit(False))
        if words:
            # The texts are sent on and not their codes, which are longer and cannot be compressed.
            of_words = stored_alone(lambda: repeated_ranges(docs, words * WORD, key, text, WORD, word_codes))
            ranges = ranges.unionByName(of_words.select(
                "doc", *((F.col(c) / WORD).cast("long").alias(c) for c in ("start", "stop")), F.lit(True).alias("words")))
        return ranges.groupBy("doc").agg(
            F.collect_set(F.struct("start", "stop", "words")).alias("_ranges"))

    spans = stored_alone(ranges_of_docs)
    made = [T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(T.StructType(
        [T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])))]

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in source:
            done = [_cut(t, _byte_ranges(t, found)) for t, found in zip(
                map(_utf8, b.column(others.index(text)).to_pylist()), b.column(len(others)).to_pylist())]
            removed = [[{"start": x, "stop": y} for x, y in runs] for _, runs in done]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(b.column(i) for i in range(len(others))), pa.array([k for k, _ in done], pa.binary()),
                 pa.array(removed, kind)], names=[*others, "kept", "removed"])

    whole = docs.select(*others)
    joined = (among(whole, key, spans).join(spans.withColumnRenamed("doc", "_doc"), F.col(key) == F.col("_doc"), "left")
              .select(*others, "_ranges")
              .unionByName(among(whole, key, spans, "left_anti")
                           .withColumn("_ranges", F.lit(None).cast(spans.schema["_ranges"].dataType))))
    return joined.mapInArrow(cut, T.StructType([docs.schema[c] for c in others] + made))
