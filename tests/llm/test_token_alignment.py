"""Aligned tokens against a plain walk over the library's tokens, on made-up texts full of odd spacing."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm import token_alignment
from starmart.llm.encoders import tokenizer_file
from starmart.llm.queries import aligned_documents
from tests.llm.tables import folder_of
from tests.llm.test_encoding import texts

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.mark.parametrize("every", [1, 2, 7, 1000])
def test_common_ends(every):
    rng = random.Random(every)
    for _ in range(200):
        a, b = (np.array(sorted(rng.sample(range(60), rng.randint(0, 40))), int) for _ in range(2))
        at_a, at_b = token_alignment.common_ends(a, b, every)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        cut_a, cut_b = token_alignment.cut_merge(a, b, every)
        assert set(np.diff(cut_a + cut_b)[:-1]) <= {every}


def plain_groups(text, a, b, names):
    """Groups of ids, found token by token; the bytes of a token of A are known from decoding ever longer rows."""
    if not text:
        return []
    want = (" " + text).encode()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    ends = lambda parts: [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
    byte_of = {chr(i): i for i in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    byte_of |= {chr(256 + n): i for n, i in enumerate(i for i in range(256) if chr(i) not in byte_of)}
    parts_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    parts_b = [bytes([int(names[i][3:5], 16)]) if b.is_byte(i) else names[i].replace("▁", " ").encode() for i in ids_b]
    if b"".join(parts_a) != want or b"".join(parts_b) != want:
        return []
    ends_a, ends_b, groups, at_a, at_b = ends(parts_a), ends(parts_b), [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[at_a:to_a], ids_b[at_b:to_b]))
        at_a, at_b = to_a, to_b
    return groups


@pytest.mark.parametrize("links", [1 << 20, 50])
def test_documents(spark, tmp_path, monkeypatch, links):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", links)
    a, b = Tokenizer.from_file(tokenizer_file(A)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    a.encode_special_tokens = True
    names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    rows = [(None if i == 3 else i, t, "x") for i, t in enumerate([*texts(200), "the cat sat on the mat. " * 40, "the cat", "the cat"])]
    folder = folder_of(spark, tmp_path, documents=(rows, "doc_id long, text string, n_links string"))
    groups = [(k, plain_groups(t, a, b, names)) for k, t, _ in rows]
    counts = Counter((x[-1], y[-1]) for _, g in groups for x, y in g)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    want = []
    for key, g in groups:
        n = [counts[x[-1], y[-1]] for x, y in g]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        want.append((key, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(g),
                     sum(c == best[y[-1]] for c, (_, y) in zip(n, g)), sum(n), hashlib.sha256(text.encode()).hexdigest() if g else ""))
    assert sorted(map(tuple, aligned_documents(spark, folder).collect()), key=str) == sorted(want, key=str)
    tokens = {r.doc_id: r for r in token_alignment.align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(A), tokenizer_file(B)).collect()}
    for key, g in groups:
        assert tokens[key].a_ids == [i for x, _ in g for i in x] and tokens[key].b_ids == [i for _, y in g for i in y]
        assert tokens[key].a_ends == np.cumsum([len(x) for x, _ in g]).tolist() and tokens[key].b_ends == np.cumsum([len(y) for _, y in g]).tolist()


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.count_links(none, tokenizer_file(A), tokenizer_file(B)).count() == 0
    assert token_alignment.align_tokens(none, tokenizer_file(A), tokenizer_file(B)).count() == 0
