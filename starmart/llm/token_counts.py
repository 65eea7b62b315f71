"""Token counts of texts, kept in a cache so that no text is ever counted twice.

The cache is a Parquet table of (tokenizer digest, content digest, tokens). A
count joins the digests of the normalised texts with it, encodes each distinct
text that is missing once, and appends the new counts. Texts themselves are
never stored, and a new tokenizer version gets counts of its own.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import with_columns
from starmart.llm.encoders import piece_tokenizer, words_released

CACHE = T.StructType([T.StructField("tokenizer", T.StringType()), T.StructField("content", T.BinaryType()),
                      T.StructField("n_tokens", T.LongType())])


def normalised(text: Column) -> Column:
    """Texts that the tokenizer cannot tell apart become equal: null is empty, "▁" is its sign for a space."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("▁"), F.lit(" "))


def tokenizer_digest(path: str) -> str:
    """Version of a tokenizer: the digest of its model file."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Cached counts of one tokenizer version; a cache not yet written is empty."""
    try:
        rows = spark.read.schema(CACHE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE)
    return rows.where(F.col("tokenizer") == tokenizer).select("content", "n_tokens").dropDuplicates(["content"])


def count_misses(texts: DataFrame, cache: str, model: str) -> None:
    """Count the texts that the cache lacks, each distinct one once, and append them.

    A text with many copies is cut to one per task before anything is
    shuffled. Two jobs that miss the same text at once both append the same count.
    """
    version = tokenizer_digest(model)
    missing = (texts.select("_text", "_content")
               .join(read_cache(texts.sparkSession, cache, version), F.col("_content") == F.col("content"), "left_anti")
               .dropDuplicates(["_content"]))
    count = with_columns("_text", T.StructType([CACHE["n_tokens"]]), lambda t: [piece_tokenizer(model).count(t)])
    counted = missing.mapInArrow(words_released(count), "_content binary, n_tokens long")
    (counted.select(F.lit(version).alias("tokenizer"), F.col("_content").alias("content"), "n_tokens")
     .write.mode("append").parquet(cache))


def count_tokens(docs: DataFrame, model: str, cache: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Every row of ``docs`` with the number of tokens of its text in a new column ``into``.

    ``model`` is a sentencepiece model, ``cache`` the folder of the cache
    table, which outlives the job. Begin and end tokens are not counted. A null
    text counts as empty, with 0 tokens. Repeated rows and null keys stay as
    they are; an empty table gives an empty result. A column already called
    ``into`` is replaced.
    """
    rows = docs.withColumn("_content", F.unhex(F.sha2(normalised(F.col(text)), 256)))
    count_misses(rows.withColumn("_text", normalised(F.col(text))), cache, model)
    known = read_cache(docs.sparkSession, cache, tokenizer_digest(model))
    kept = [c for c in docs.columns if c != into]
    return (rows.drop(into).join(known.withColumnRenamed("n_tokens", into), F.col("_content") == F.col("content"))
            .select(*kept, into))
