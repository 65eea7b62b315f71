"""The corpus pipeline on a small made-up corpus whose repeated passages begin and end inside characters."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_cut_inside_a_character_leaves_valid_text(spark):
    rng = random.Random(1)
    words = lambda n, letters: " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))
    passage = words(90, "abcdef")
    # "é" and "è" share their first byte, which belongs to the repeated string before them.
    rows = [(1, f"{words(9, 'xyz')} {passage}é {words(9, 'xyz')}"), (2, f"{words(9, 'uvw')} {passage}è {words(9, 'uvw')}"), (3, words(50, "pqr"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left[3].text == rows[2][1]
    for i in (1, 2):
        assert passage not in left[i].text and len(left[i].text) == left[i].n_chars
        assert set(left[i].text) <= set("uvwxyz ") and left[i].text.startswith(rows[i - 1][1][:60])


def test_short_words_make_a_repeated_passage(spark):
    rng = random.Random(2)
    words = lambda n, letters: ["".join(rng.choices(letters, k=5)) for _ in range(n)]
    passage, short, tiny = words(51, "abcdef"), words(50, "ghijkl"), [rng.choice("mno") for _ in range(51)]
    assert 300 <= len(" ".join(passage)) < 400
    texts = [[*words(9, "pqr"), *part, *words(9, "pqr")] for part in (passage, passage, short, short, tiny, tiny)]
    rows = [(i, ("\n" if i % 2 else " ").join(t)) for i, t in enumerate(texts)] + [(6, "\n" + " ".join(passage))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {i: t if i in (2, 3) else t[:9] + t[-9:] for i, t in enumerate(texts)}
