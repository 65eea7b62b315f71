"""An archive of WARC records that stores every payload once.

Pages are fetched again and again, and many sites serve the same bytes. The archive has
two tables: ``payloads`` holds each distinct payload under its SHA-256 digest, and
``records`` the exact header text of every record with the digest of its payload. A join
brings them together again. The digest is checked whenever a payload is read, so a damaged
payload is never handed out.

A record's header text goes up to its payload: the WARC header and, in records of HTTP
responses, the HTTP header. A revisit record has no payload in a WARC file, but its page had
one; the archive keeps the digest of it, so that every page can be given back whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.stored import stored

END = "\r\n\r\n"
# Payloads of fewer bytes are not worth a reference to another record.
SMALLEST_REVISIT = 1000
PAGE_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def content(payload: Column) -> Column:
    """The address of a payload."""
    return F.sha2(payload, 256)


def store_payloads(payloads: DataFrame, folder: str) -> None:
    """Add the payloads (column ``payload``) that the archive lacks, each once. Copies are cut to one per task first."""
    new = payloads.select(content(F.col("payload")).alias("digest"), "payload")
    try:
        known = payloads.sparkSession.read.parquet(f"{folder}/payloads").select("digest")
        new = new.join(known, "digest", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    new.dropDuplicates(["digest"]).write.mode("append").parquet(f"{folder}/payloads")


def split_record(record: Column) -> tuple[Column, Column]:
    """Header text and payload of a whole record, the bytes of one entry of a WARC file.

    Both are cut at the byte, so that any encoding is kept. A record that holds no HTTP
    message has only a WARC header.
    """
    text = record.cast("string")
    warc = F.substring_index(text, END, 1)
    http = warc.rlike(r"(?i)\r\nContent-Type: *application/http")
    header = F.concat(F.when(http, F.substring_index(text, END, 2)).otherwise(warc), F.lit(END))
    size = F.octet_length(record) - F.octet_length(header) - len(END)
    return header, F.substring(record, F.octet_length(header) + 1, F.greatest(size, F.lit(0)))


def whole_record(header: Column, payload: Column) -> Column:
    """The bytes of a record as a WARC file has them; a revisit comes without its payload."""
    body = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header.cast("binary"), body, F.lit(END).cast("binary"))


def header_field(header: Column, name: str) -> Column:
    """The value of a field of the WARC header, or null."""
    value = F.regexp_extract(F.substring_index(header, END, 1), rf"(?i)\r\n{name}: *([^\r]*)", 1)
    return F.when(value != "", value)


def archive_records(records: DataFrame, folder: str, record: str = "record") -> None:
    """Add whole WARC records, given as bytes, to the archive at ``folder``; other columns are kept beside their headers.

    Null records are left out, repeated ones are kept as often as they come. A column
    called ``header`` or ``digest`` is replaced.
    """
    header, payload = split_record(F.col(record))
    rows = records.where(F.col(record).isNotNull())
    store_payloads(rows.select(payload.alias("payload")), folder)
    (rows.withColumns({"header": header, "digest": content(payload)}).drop(record)
     .write.mode("append").parquet(f"{folder}/records"))


def page_header(key: Column, url: Column, n_bytes: Column, sha1: Column, refers_to: Column, fetched: str) -> Column:
    """Header text of the record of a page; with ``refers_to`` it revisits the payload of that page."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    n_bytes.cast("string"), F.lit(END))
    name = lambda k: F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(k.cast("string"), F.lit("")), F.lit(">"))
    # A line break in a URL would start a new field.
    target = F.replace(F.replace(F.coalesce(url, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = refers_to.isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(key)), line("WARC-Date", F.lit(fetched)), line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1)),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(SAME_PAYLOAD)), line("WARC-Refers-To", name(refers_to))))
        .otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), (F.octet_length(http) + F.when(revisit, 0).otherwise(n_bytes)).cast("string"),
        F.lit(END), http)


def archive_pages(pages: DataFrame, folder: str, fetched: str, key: str = "page_id", url: str = "url",
                  text: str = "html", smallest: int = SMALLEST_REVISIT) -> None:
    """Add a record for each page to the archive at ``folder``.

    Of pages with equal payloads of at least ``smallest`` bytes the one with the greatest key is a
    response and the others revisit it. A null text is an empty payload. Pages without a key
    revisit others but are never referred to; rows repeated under the greatest key are all responses.
    Other columns are not kept. ``fetched`` is the time of the crawl, such as ``2024-05-01T00:00:00Z``.
    """
    payload = F.coalesce(F.col(text), F.lit("")).cast("binary")
    store_payloads(pages.select(payload.alias("payload")), folder)
    # Without the payloads; stored, so that the join with a very common page can be split.
    rows = stored(pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), content(payload).alias("digest"),
                               F.sha1(payload).alias("_sha1"), F.octet_length(payload).alias("_bytes")))
    first = stored(rows.where(F.col("_bytes") >= smallest).groupBy("digest").agg(F.max("_key").alias("_first"),
                                                                               F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1).drop("_n"))
    refers_to = F.when(~F.col("_key").eqNullSafe(F.col("_first")), F.col("_first"))
    header = page_header(F.col("_key"), F.col("_url"), F.col("_bytes"), F.col("_sha1"), refers_to, fetched)
    (rows.join(first, "digest", "left").select(F.col("_key").alias(key), header.alias("header"), "digest")
     .write.mode("append").parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive with ``header``, ``payload``, ``payload_bytes`` and ``payload_sha1``.

    Payloads whose bytes do not give their digest any more raise an error. Columns of the payload are
    made before the join, so whoever leaves ``payload`` out moves no payload between tasks.
    """
    bytes_ = F.when(content(F.col("payload")) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    payloads = (spark.read.parquet(f"{folder}/payloads").select("digest", bytes_.alias("payload"))
                .select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                        F.sha1("payload").alias("payload_sha1")))
    return spark.read.parquet(f"{folder}/records").join(payloads, "digest")
