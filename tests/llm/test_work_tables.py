"""What operators on texts leave in the shared scratch folder, and which texts they send between tasks."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from starmart.llm import ngram_join, repeated_text
from starmart.llm.key_filter import among
from starmart.llm.stored import stored, stored_alone
from starmart.session import checkpoint_root


@pytest.fixture
def docs(spark):
    """Made-up texts, of which two share a long passage."""
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage = words(90)
    texts = [f"{words(20)} {passage} {words(20)}", f"{words(20)} {passage} {words(20)}", *(words(130) for _ in range(8))]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def tables(spark) -> set[Path]:
    return set(Path(checkpoint_root(spark).removeprefix("file:"), "starmart").glob("step-*"))


def test_tables_stored_on_the_way_are_removed(spark):
    before = tables(spark)
    inner = lambda: stored(stored(spark.range(5)).where("id > 1"))
    outer = stored_alone(lambda: stored_alone(inner).unionByName(stored(spark.range(1))))
    assert sorted(r.id for r in outer.collect()) == [0, 2, 3, 4]
    assert len(tables(spark) - before) == 1


@pytest.mark.parametrize("job", [ngram_join.link_similar_documents, lambda d: repeated_text.remove_repeated(d, words=51)],
                         ids=["similar", "repeated"])
def test_only_what_the_result_reads_stays(spark, docs, job):
    before = tables(spark)
    result = job(docs)
    assert len(tables(spark) - before) == 1
    assert result.count() == 10


def test_only_documents_with_a_common_passage_are_sent(spark, docs):
    wanted = spark.createDataFrame([(0,), (1,), (77,)], "doc long")
    near, far = (among(docs, "doc_id", wanted, how) for how in ("left_semi", "left_anti"))
    assert {r.doc_id for r in near.collect()} == {0, 1}
    assert {r.doc_id for r in far.collect()} == set(range(2, 10))


def test_first_of_similar_documents_stays(spark, docs):
    twice = docs.unionByName(docs.where("doc_id < 3").selectExpr("doc_id + 20 AS doc_id", "text")).unionByName(
        spark.createDataFrame([(None, "no key")], docs.schema))
    kept = corpus_pipeline.keep_one_of_similar(spark, twice, "").collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept) == [-1, *range(10)]
