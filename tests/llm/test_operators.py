"""Operators against brute force on small made-up tables with nulls, copies, ties and empty texts."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hamming_search, ngram_join, packing, quality, repeated_text, token_files, tool_calls, vector_dedup
from starmart.llm.components import connected_components
from starmart.llm.encoders import json_tokenizer, piece_tokenizer, tokenizer_file
from starmart.llm.suffix_runs import front_code, merge_runs, shared_prefix
from starmart.llm.token_counts import count_tokens

DOCS = "doc_id long, text string, n_tokens string"  # a column that clashes with a result
ROWS = [(3, "one two three", "x"), (1, None, None), (2, "", "y"), (5, "one two three", "z"), (None, "null key", "n"),
        (4, "word " * 3000, "long")]


def roots(keys, linked):
    parent = {k: k for k in keys}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(keys, 2):
        if linked(a, b):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {k: root(k) for k in keys}


def test_token_counts_come_from_the_cache(spark, tmp_path):
    model, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "cache")
    docs = spark.createDataFrame(ROWS, DOCS)
    want = Counter((r[0], n) for r, n in zip(ROWS, piece_tokenizer(model).count([r[1] for r in ROWS])))
    for _ in range(2):
        assert Counter((r.doc_id, r.n_tokens) for r in count_tokens(docs, model, cache).collect()) == want
        assert spark.read.parquet(cache).count() == 4  # each distinct text once, also after a second run
    assert count_tokens(docs.limit(0), model, cache).count() == 0


def test_token_files_keep_order_and_ids(spark, tmp_path):
    name = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame(ROWS, DOCS), name, str(tmp_path / "f"), end_id=1)
    read = sorted(token_files.read_token_files(spark, str(tmp_path / "f")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [None, 1, 2, 3, 4, 5]
    assert [r.start for r in read] == [sum(x.n_tokens for x in read[:i]) for i in range(6)]
    texts = {r[0]: r[1] for r in ROWS}
    for r in read:
        assert bytes(r.ids) == json_tokenizer(name).encode([texts[r.doc_id]])[0] + (1).to_bytes(4, "little")
    token_files.write_token_files(spark.createDataFrame([], DOCS), name, str(tmp_path / "none"), end_id=None)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_fills_sequences_without_gaps(spark):
    name = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.token_pieces(spark.createDataFrame(ROWS, DOCS), name, end_id=0)
    placed = packing.pack(pieces, ["doc_id", "piece"]).collect()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for rows in by_sequence.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    total = sum(r.length for r in placed)
    assert len(by_sequence) == -(-total // packing.SEQUENCE_TOKENS)
    long = sorted((r for r in placed if r.doc_id == 4), key=lambda r: r.piece)
    assert [r.length for r in long[1:]] == [packing.SEQUENCE_TOKENS] * (len(long) - 1)
    assert zlib.crc32(b"".join(bytes(r.ids) for r in long)) == zlib.crc32(json_tokenizer(name).encode([ROWS[-1][1]])[0] + bytes(4))


# Lengths like those of texts leave hardly any gap; evenly spread ones, half of them over half a sequence, are the hard case.
@pytest.mark.parametrize("lengths, over", [(lambda r: min(2048, int(r.lognormvariate(6.3, 1)) + 1), 1.002),
                                           (lambda r: r.randint(1, 2048), 1.02)])
def test_plan_uses_every_piece_once(lengths, over):
    rng = random.Random(1)
    counts = Counter(lengths(rng) for _ in range(20_000))
    plan = packing.plan_sequences(counts, 2048)
    used = Counter()
    for lengths, times in plan:
        assert sum(k * n for k, n in lengths.items()) <= 2048
        for k, n in lengths.items():
            used[k] += n * times
    assert used == counts
    # No plan can do with fewer sequences than the tokens fill, nor than there are pieces over half a sequence.
    least = max(sum(k * n for k, n in counts.items()) / 2048, sum(n for k, n in counts.items() if k > 1024))
    assert sum(times for _, times in plan) <= over * least + 1


def test_components(spark):
    links = [(5, 4), (4, 3), (9, 8), (8, 8), (None, 1), (7, 6), (6, 5), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component_id for r in found} == {3: 3, 4: 3, 5: 3, 6: 3, 7: 3, 8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_documents(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(30):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 5, 9, 30, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 8])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            texts.append(" ".join(words))
    rows = [*enumerate(texts), (900, None), (901, " \n"), (902, texts[0].upper()), (None, texts[0])]
    got = {r.doc_id: r for r in ngram_join.link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    sets = {k: {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set()
            for k, t in rows if k is not None}
    want = roots(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert {k: (got[k].component_id, got[k].n_shingles) for k in sets} == {k: (want[k], len(sets[k])) for k in sets}
    assert got[None].component_id is None


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("size", [30, 200, 1000, 5000])
def test_unrelated_sets_do_not_meet(size, percent):
    rng = np.random.default_rng(size)
    grams = lambda: np.unique(rng.integers(0, 2**64, int(size * rng.uniform(1, 1.2)), np.uint64))
    met = [set(ngram_join.segment_hashes(grams(), percent).tolist()) for _ in range(100)]
    assert sum(bool(a & b) for a, b in itertools.combinations(met, 2)) <= 5  # of 4,950 pairs


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    vectors = [(v + rng.standard_normal(16) * rng.choice([0, 0.1, 0.3])).tolist() for v in base for _ in range(5)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = list(enumerate([*vectors, *odd]))
    got = {r.vec_id: r for r in vector_dedup.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    want = roots(range(len(vectors)), lambda a, b: near[a, b])
    assert {k: (got[k].n_links, got[k].component_id) for k in want} == {k: (near[k].sum() - 1, want[k]) for k in want}
    assert all(got[len(vectors) + i].n_links == 0 and got[len(vectors) + i].kept for i in range(len(odd)))


def test_nearest_codes(spark):
    rng = random.Random(4)
    rows = [(i, rng.getrandbits(64) - 2**63) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(15)] + [(300, None), (None, 5)]
    codes = spark.createDataFrame(rows, "vec_id long, code long")
    got = {}
    for r in hamming_search.nearest_codes(codes, codes.where("vec_id % 50 = 0"), k=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.neighbour_id))
    known = [(i, c) for i, c in rows if i is not None and c is not None]
    for q, code in known:
        if q % 50 == 0:
            best = sorted((((code ^ c) & (2**64 - 1)).bit_count(), i) for i, c in known if i != q)[:10]
            assert [x[1:] for x in sorted(got[q])] == best


def test_sign_code_refuses_wide_vectors(spark):
    code = lambda *vectors: [r[0] for r in spark.createDataFrame([(v,) for v in vectors], "v array<double>")
                             .select(hamming_search.sign_code(F.col("v"))).collect()]
    assert code([1.0, -1.0, 2.0], [1.0] * 64, [], None, [None]) == [5, -1, None, None, None]
    with pytest.raises(Exception, match="64 components at most"):
        code([1.0] * 65)


def test_merging_runs_gives_sorted_suffixes():
    rng = random.Random(5)
    for _ in range(100):
        runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(rng.randint(0, 9)))
                for _ in range(rng.randint(0, 7))]
        last, out = b"", []
        for shared, suffix, item in merge_runs([(*front_code(r), r) for r in runs]):
            assert suffix == item and shared == shared_prefix(last, suffix)
            last = suffix
            out.append(suffix)
        assert out == sorted(itertools.chain(*runs))


@pytest.mark.parametrize("large", [2_000, 5, 0])
def test_repeated_passages(spark, monkeypatch, large):
    monkeypatch.setattr(repeated_text, "LARGE_GROUP", large)
    rng, span = random.Random(5), 40
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(10, 90))) for _ in range(9)] + ["a" * 60, "ab" * 40]
    rows = []
    for i in range(200):
        text = "".join(rng.choice(passages) if rng.random() < 0.3 else "".join(rng.choices("abcdefghijk é", k=rng.randint(1, 30)))
                       for _ in range(rng.randint(0, 9)))
        if rows and rng.random() < 0.4:
            text = rng.choice(rows)[1]
            text = text[:9] + rng.choice(["", "x"]) + text[9:]
        rows.append((i, text))
    rows += [(900, None), (None, "a" * 90)]
    bytes_of = {k: (t or "").encode() for k, t in rows if k is not None}
    counts = Counter(t[i:i + span] for t in bytes_of.values() for i in range(len(t) - span + 1))
    got = {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), span).collect()}
    for k, t in bytes_of.items():
        covered = [False] * len(t)
        for i in range(len(t) - span + 1):
            if counts[t[i:i + span]] > 1:
                covered[i:i + span] = [True] * span
        assert got[k] == bytes(b for b, c in zip(t, covered) if not c), k
    assert got[None] == b"a" * 90


def test_common_passage_is_not_merged_in_one_task(spark, monkeypatch):
    rng, merge, sizes = random.Random(6), repeated_text._merged_ranges, []

    def watched(rows, text, members, *rest):
        sizes.append(max((r["count"] for r in members.groupBy("hash").count().collect()), default=0))
        return merge(rows, text, members, *rest)

    monkeypatch.setattr(repeated_text, "LARGE_GROUP", 50)
    monkeypatch.setattr(repeated_text, "_merged_ranges", watched)
    own = lambda letters: "".join(rng.choices(letters, k=300))
    passage = own("abcdefgh") + own("abcdefgh")
    docs = spark.createDataFrame([(i, own("ijklmnop") + "<" + passage + ">" + own("ijklmnop")) for i in range(300)], "doc_id long, text string")
    for r in repeated_text.remove_repeated(docs).collect():
        # Neighbouring characters may be the same by chance in two documents.
        assert not set(bytes(r.kept).decode()) & set(passage) and len(r.kept) > 580
    assert sizes and max(sizes) <= 50


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, usable=~held_out)).join(labels, "doc_id").where(held_out)
    right = scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right >= 0.9
    odd = quality.score_quality(spark.createDataFrame(ROWS, DOCS), quality.AttentionModel()).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.score <= 1 for r in odd)


def test_quality_fits_on_a_bounded_number_of_passages(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_PASSAGES", 200)
    fitted = []
    monkeypatch.setattr(quality.AttentionModel, "fit", lambda self, x, starts, labels: fitted.append((len(x), len(starts))) or self)
    # Passages per document: 1 in most, 3 in one that is too long to fit on, and one that is there fifty times.
    docs = [(i, "word " * (300 if i == 7 else 100)) for i in range(300)] + [(8, "word " * 100)] * 49
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    quality.fit_quality(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert fitted == [(200, 200)]
    quality.fit_quality(spark.createDataFrame([], "doc_id long, text string"), labels)
    assert len(fitted) == 1


def test_quality_fit_lowers_the_loss():
    rng = np.random.default_rng(6)
    x, starts, labels = rng.standard_normal((12, 5)), np.array([0, 3, 4, 9]), np.array([1, 0, 0, 1])
    loss = lambda m: -np.mean(np.log(np.where(labels == 1, m.scores(x, starts), 1 - m.scores(x, starts))))
    model = quality.AttentionModel(5)
    before = loss(model)
    assert loss(model.fit(x, starts, labels)) < before / 10


def test_tool_calls(spark):
    # Made-up chat: b builds on a, c and d on each other, e has bad arguments and no result.
    call = lambda i, args, after=(), name="add": {"id": i, "name": name, "arguments": args, "after": list(after)}
    calls = [call("b", '{"y": 2, "x": 1}', ["a"]), call("a", '{ "x" : 1 }'), call("c", '{"x":1}', ["d"]), call("d", '{"x":1}', ["c"]),
             call("e", '{"x": "1", "z": null}'), call("f", "no json"), call("g", "{}", name="other")]
    said = [(1, 0, "assistant", "", calls, None), (1, 1, "tool", "3", None, "b"), (1, 2, "tool", "late", None, "b"),
            (1, 3, "tool", "lost", None, "zz"), (None, 0, "assistant", "", calls, None)]
    messages = spark.createDataFrame(said, "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,"
                                           "name:string,arguments:string,after:array<string>>>, tool_call_id string")
    tools = spark.createDataFrame([("add", [("x", "integer", True), ("y", "integer", False)])],
                                  "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(messages, tools).collect()}
    assert {k: r.level for k, r in rows.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": 0, "f": 0, "g": 0}
    assert rows["b"].line == '{"arguments":{"x":1,"y":2},"call_id":"b","conv_id":1,"name":"add","result":"3"}'
    assert rows["e"].problems == ["not integer: x", "unknown: z"] and not rows["e"].answered
    assert rows["f"].problems == ["not a JSON object"] and rows["g"].problems == ["unknown tool"]


def test_chat_lines_leave_nothing_out(spark):
    # Made-up chat with a repeated call id, a call without id, and results that are late or belong to no call.
    call = lambda i, x: {"id": i, "name": "add", "arguments": f'{{"x":{x}}}', "after": []}
    said = [(1, 0, "system", "be brief", None, None), (1, 1, "user", "add", None, None),
            (1, 2, "assistant", None, [call("a", 1), call(None, 2)], None), (1, 3, "tool", "3", None, "a"),
            (1, 4, "tool", "late", None, "a"), (1, 5, "tool", "lost", None, "zz"), (1, 6, "tool", "whose", None, None),
            (1, 7, "assistant", "again", [call("a", 5)], None), (None, 0, "assistant", "", [call("a", 6)], None)]
    messages = spark.createDataFrame(said, "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,"
                                           "name:string,arguments:string,after:array<string>>>, tool_call_id string")
    tools = spark.createDataFrame([("add", [("x", "integer", True)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = tool_calls.chat_lines(messages, tools).collect()
    assert [(r.conv_id, r.turn, r.part, r.problems) for r in rows] == [
        (None, 0, 0, []), (None, 0, 1, ["call without conversation"]), (1, 0, 0, []), (1, 1, 0, []), (1, 2, 0, []), (1, 2, 1, []),
        (1, 2, 2, ["call without id"]), (1, 3, 0, []), (1, 4, 0, ["repeated result"]), (1, 5, 0, ["result without call"]),
        (1, 6, 0, ["result without call id"]), (1, 7, 0, []), (1, 7, 1, ["repeated call id"])]
    assert rows[2].line == '{"conv_id":1,"role":"system","text":"be brief","tool_call_id":null}'
    assert rows[5].line == '{"arguments":{"x":1},"call_id":"a","conv_id":1,"name":"add","result":"3"}' and rows[5].answered
    assert rows[12].line == '{"arguments":{"x":5},"call_id":"a","conv_id":1,"name":"add","result":null}' and not rows[12].answered


@pytest.mark.parametrize("job", [lambda d: ngram_join.link_similar_documents(d), lambda d: repeated_text.remove_repeated(d),
                                 lambda d: packing.token_pieces(d, tokenizer_file("byte_bpe_50k.json"), 0)])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
