"""Encoders against the libraries whose ids they must give, on made-up texts full of odd spacing and letters."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from starmart.llm import packed_ids
from starmart.llm.byte_bpe import SPLIT_PATTERN, byte_bpe
from starmart.llm.encoders import WordTable, json_tokenizer, piece_tokenizer, tokenizer_file
from starmart.llm.packing import token_pieces

ODD = ["", None, " ", "a", " a", " a b", " \n", " a\nb", "a ", "a  b", "\n", "a\n\nb", "a \nb", "it's 'tis", "a\tb,c. d.", "É. é,", "Σ. ΑΣ.", "İ. x",
       "<|endoftext|> a<|endoftext|>", "a.\x1cb", "a\x85b", "日本。語,", "Übe###", "ª×.é!", "É'S.'s,", "i̇.", "ÿĀ--", "▁a b▁ c", "a​b.", "a" * 3000, "=-" * 500]


def texts(n=1500):
    rng = random.Random(2)
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40)))
                  for letters in ("ab Z'\n.,é1́s\t ▁", "éÉßµª×÷ aB.'s#!", "aeinst ,.\n", "aaaab", "日本語ab ") for _ in range(n // 4)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_gives_the_ids_of_the_library(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    for text, ids in zip(texts(), json_tokenizer(tokenizer_file(name)).encode(texts())):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_pieces_equal_the_library():
    name = tokenizer_file("piece_bpe_32k.model")
    ids = [sentencepiece.SentencePieceProcessor(model_file=name).encode(t or "") for t in texts()]
    assert piece_tokenizer(name).count(texts()) == [len(i) for i in ids]
    assert [np.frombuffer(row, "<u4").tolist() for row in piece_tokenizer(name).encode(texts())] == ids


def test_longest_match_encoding_equals_the_merge_loop_and_decodes():
    own = byte_bpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for text, ids in zip(texts(), own.encode(texts())):
        assert ids == library.encode_ordinary(text or ""), text
        assert own.decode(ids) == (text or "").encode()


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_packed_ids_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.where(rng.random(n) < 0.1, rng.integers(0, 2**32, n), rng.integers(0, 50_000, n)).astype(np.uint32)
    read = packed_ids.PackedIds(packed_ids.pack(ids, np.array([n]), np.array([7]), np.array([0])))
    assert (read.ids(0, n) == ids).all() and (read.ids(n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_a_full_word_table_keeps_the_words_used_lately():
    made = []
    table = WordTable(lambda w: made.append(w) or len(w), most=4)
    for words in (["a", "bb", "ccc"], ["a"], ["a", "dd", "ee"], ["a", "ccc"]):
        assert list(table.of(words)) == [len(w) for w in words]
        assert len(table) + len(table.older) <= 4 + len(words)
    assert made == ["a", "bb", "ccc", "dd", "ee", "ccc"]


def test_a_worker_keeps_no_words_after_a_task(spark):
    name = tokenizer_file("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, f"some words and number {i}") for i in range(40)], "doc_id long, text string")
    assert token_pieces(docs, name, end_id=0).count() == 40

    def kept(source):
        for _ in source:
            words = json_tokenizer(name).words
            yield pa.RecordBatch.from_pydict({"n": [len(words) + len(words.older)]})

    # More tasks than workers, so every worker is asked.
    assert {r.n for r in spark.range(0, 64, 1, 64).mapInArrow(kept, "n long").collect()} == {0}
