"""Every column of the jobs on whole tables, against the tokenizer libraries and brute force on small made-up tables."""

import hashlib
import itertools
import random
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.byte_bpe import SPLIT_PATTERN, byte_bpe
from starmart.llm.encoders import tokenizer_file
from tests.llm.tables import folder_of
from tests.llm.test_operators import roots


def texts() -> dict[int, str | None]:
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("aeinstéü", k=rng.randint(1, 8))) for _ in range(n))
    made = [words(rng.choice([1, 3, 30, 200])) for _ in range(25)]
    passage = words(120)
    made += [made[0], made[1], f"{words(20)} {passage} {words(20)}", f"{words(5)} {passage}{words(30)}", "ab" * 300]
    made += [None, "", " \n", "<|endoftext|> <s> a", words(5000)]
    near = words(100)
    return dict(enumerate([*made, near, near + " more"], start=3))


TEXTS = texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    vectors = [*base, *(base[:20] + rng.standard_normal((20, 16)) * 0.05), base[0]]
    return folder_of(
        spark, tmp_path_factory.mktemp("jobs"),
        documents=([(k, t, "en") for k, t in TEXTS.items()], "doc_id long, text string, lang string"),
        labels=([(k, k % 2) for k in TEXTS if k % 3] + [(999, 1), (4, None)], "doc_id long, quality int"),
        embeddings=([(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.0] * 16)],
                    "vec_id long, embedding array<double>"))


def rows(df, key="doc_id", columns=None):
    """Rows by key, as tuples of the other columns."""
    found = df.select(key, *columns).collect()
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: tuple(r[1:]) for r in found}


def library_ids(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    return {k: library.encode(t or "", add_special_tokens=False).ids for k, t in TEXTS.items()}


def checksum(ids) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def test_token_counts(spark, folder):
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    count = {k: len(pieces.encode(t or "")) for k, t in TEXTS.items()}
    assert any(n > 4096 for n in count.values())
    assert rows(queries.document_token_counts(spark, folder), columns=["n_bytes", "n_tokens", "over_limit"]) == {
        k: (len((t or "").encode()), count[k], count[k] > 4096) for k, t in TEXTS.items()}


def test_token_files(spark, folder):
    ids, want, start = library_ids("word_bpe_49k.json"), {}, 0
    for k in sorted(ids):
        want[k] = (start, len(ids[k]) + 1, checksum([*ids[k], 1]))
        start += len(ids[k]) + 1
    assert rows(queries.document_token_files(spark, folder), columns=["start", "n_tokens", "ids_crc32"]) == want


def test_packed_documents(spark, folder):
    ids, pieces, sequences = library_ids("byte_bpe_50k.json"), {}, {}
    for r in queries.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for k, found in pieces.items():
        whole, at = [*ids[k], 0], 0
        for number, r in enumerate(sorted(found, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (number, at, checksum(whole[at:at + r.length]))
            assert r.length == 2048 or number == 0
            at += r.length
        assert at == len(whole) and len(found) == -(-len(whole) // 2048)
    for held in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(held)))
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_round_trip(spark, folder):
    name = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe(name).ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = {}
    for k, t in TEXTS.items():
        ids = library.encode_ordinary(t or "")
        want[k] = (len(ids), sha(",".join(map(str, ids)).encode()), sha((t or "").encode()))
    assert rows(queries.document_round_trip(spark, folder), columns=["n_tokens", "ids_sha256", "decoded_sha256"]) == want


def test_quality(spark, folder):
    found = rows(queries.document_quality(spark, folder), columns=["held_out", "score", "predicted"])
    assert found.keys() == TEXTS.keys()
    for k, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(k).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_similar_documents(spark, folder):
    words = {k: (t or "").lower().split() for k, t in TEXTS.items()}
    sets = {k: {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for k, w in words.items()}
    same = roots(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert len(set(same.values())) == len(same) - 3
    assert rows(queries.near_duplicate_documents(spark, folder), columns=["n_shingles", "component_id"]) == {
        k: (len(sets[k]), same[k]) for k in sets}


def test_repeated_passages(spark, folder):
    data = {k: (t or "").encode() for k, t in TEXTS.items()}
    counts = Counter(t[i:i + 400] for t in data.values() for i in range(len(t) - 399))
    want = {}
    for k, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 399):
            if counts[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[k] = (len(t), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), hashlib.sha256(kept).hexdigest())
    assert sum(w[2] for w in want.values()) >= 4
    assert rows(queries.repeated_passages(spark, folder), columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"]) == want


def test_near_vectors(spark, folder):
    known = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
             if r.embedding and any(r.embedding)}
    near = lambda a, b: known[a] @ known[b] >= 0.95 * np.linalg.norm(known[a]) * np.linalg.norm(known[b])
    same = roots(sorted(known), near)
    want = {a: (sum(near(a, b) for b in known if b != a), same[a], same[a] == a) for a in known}
    assert rows(queries.near_duplicate_vectors(spark, folder), "vec_id", ["n_links", "component_id", "kept"]) == (
        want | {500: (0, 500, True), 501: (0, 501, True)})
