"""Cleaning a corpus for training: quality filter, near duplicates, repeated passages, packing.

``run(spark, folder)`` applies the stages to the documents table of a folder. Each stage gets all that the
one before kept, read back from Parquet, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import ngram_join, packing, quality, repeated_text
from starmart.llm.encoders import tokenizer_file
from starmart.llm.key_filter import among
from starmart.llm.queries import GOOD
from starmart.session import scratch_path

# Passages of so many words are taken out where they occur more than once.
REPEATED_WORDS = 51


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_quality(docs, model, into="_score").where(F.col("_score") >= GOOD).drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word sequences."""
    dropped = (ngram_join.link_similar_documents(docs).where("component_id < doc_id")
               .select(F.col("doc_id").alias("_dropped")))
    # Most texts are surely kept and need not be sent to the keys of dropped ones.
    keys = dropped.withColumnRenamed("_dropped", "doc")
    return (among(docs, "doc_id", keys, "left_anti")
            .unionByName(among(docs, "doc_id", keys).join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of over 50 words or of 400 bytes that occur more than once, and documents of which nothing is left.

    The limit in bytes is for texts that put no white space between words.
    A cut inside a character leaves bytes that are no text; these are dropped, as are replacement characters.
    """
    cut = repeated_text.remove_repeated(docs, words=REPEATED_WORDS)
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.size("removed") > 0, left).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("long"))
                                                    .otherwise(F.col("n_chars")))
            .where((F.size("removed") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packing.pack(pieces, ["doc_id", "piece"])


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result is the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = f"{scratch_path(spark, 'corpus')}-{number}"
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
