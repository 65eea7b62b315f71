"""Jobs on a folder of tables: each takes (spark, folder) and returns a DataFrame.

They apply the operators of this package to whole tables and return short
digests of what these give, so that results can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (byte_bpe, hamming_search, hard_negatives, ngram_join, packing, quality, repeated_text, token_alignment,
                          token_files, vector_dedup, warc_archive)
from starmart.llm.encoders import tokenizer_file
from starmart.llm.token_counts import count_tokens
from starmart.session import scratch_path

# Longest context that a document should fit in.
TOKEN_LIMIT = 4096
# Score from which a document counts as good.
GOOD = 0.3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for the context; starts with an empty cache."""
    docs = _documents(spark, folder).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))
                                            .cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), scratch_path(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files and check them: place, length and checksum of each document read back."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), files, end_id=1)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").cast("long").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few training sequences of 2048 tokens as possible: the place of each piece."""
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids").cast("long")).drop("ids"), ["doc_id", "piece"])


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document byte by byte pair and decode it again: digests of its ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = byte_bpe.encode_texts(_documents(spark, folder).select("doc_id", "text"), ranks)
    digests = ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    return byte_bpe.decode_ids(digests, ranks).select("doc_id", "n_tokens", "ids_sha256",
                                                      F.sha2("bytes", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; one in five labels is held out to measure the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, folder)
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), usable=~held_out)
    return (quality.score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by sign code for one vector in fifty, against all."""
    codes = (spark.read.parquet(f"{folder}/embeddings.parquet")
             .select("vec_id", hamming_search.sign_code(F.col("embedding")).alias("code")))
    return hamming_search.nearest_codes(codes, codes.where("vec_id % 50 = 0"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more: links of each and the one that is kept."""
    return vector_dedup.link_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85% of their four-word sequences."""
    return ngram_join.link_similar_documents(_documents(spark, folder), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes or more that occur elsewhere too."""
    cut = repeated_text.remove_repeated(_documents(spark, folder).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: size and digest of each payload, and which record it refers to."""
    archive = scratch_path(spark, "pages")
    warc_archive.archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), archive, fetched="2024-01-01T00:00:00Z")
    field = lambda name: warc_archive.header_field(F.col("header"), name)
    other = F.regexp_extract(field("WARC-Refers-To"), rf"<{warc_archive.PAGE_ID}(\d+)>", 1).cast("long")
    return warc_archive.read_archive(spark, archive).select(
        "page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"), field("WARC-Type").alias("record_type"),
        other.alias("refers_to"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens that two tokenizers make of each document, and tell how usual its token pairs are."""
    return token_alignment.count_links(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"),
                                       tokenizer_file("piece_bpe_32k.model"))


def hard_negative_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one vector in a hundred, on components in steps of 1/256.

    One label in seven is moved on by one, so that labels and neighbourhoods differ.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(hard_negatives.usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives.mine_hard_negatives(rows.select("vec_id", label.alias("label"), steps.alias("vector")),
                                              anchors=F.col("vec_id") % 100 == 0)
