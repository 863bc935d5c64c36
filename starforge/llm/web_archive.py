"""WARC records of web pages in a content-addressed archive: each payload is stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.inputs import table, work_path

BASE32_HEX, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as WARC files write digests."""
    digest = F.sha1(data)
    fifths = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*fifths)), BASE32_HEX, BASE32)


def _record_headers(page_id: Column, response_id: Column, url: Column, digest: Column, size: Column, date: str) -> Column:
    """The WARC and HTTP headers of a record, up to where its payload begins."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = lambda x: F.concat(F.lit("<urn:page:"), F.coalesce(x.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n"))
    revisit = response_id.isNotNull() & ~response_id.eqNullSafe(page_id)
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record(page_id)),
        # A line break in an address would end its header.
        F.when(url.isNotNull(), line("WARC-Target-URI", F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))).otherwise(""),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, F.concat(line("WARC-Refers-To", record(response_id)), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(size)).cast("string")),
        F.lit("\r\n"),
        http,
    )


def write_web_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Store pages as WARC records under ``path``: ``payloads`` by content, ``records`` with exact headers.

    A payload's key is its SHA-256 and length. Of the pages that share a payload of
    ``min_bytes`` or more, the one with the largest id is the response and the others
    revisit it; below that size every page is a response. A null page is an empty
    payload; rows that repeat both id and payload are the same kind of record; a null id
    is a response unless another page has its payload. ``date`` is written into every
    record. Payload bytes are thinned to one copy per task before they are shuffled, so
    a page that fills a third of the table costs no more than another. An empty table gives
    an archive without records.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("content_key", F.concat_ws(":", F.sha2("payload", 256), F.length("payload")))
    stored = rows.groupBy("content_key").agg(F.max("page_id").alias("response_id"), F.first("payload").alias("payload"))
    stored.write.parquet(f"{path}/payloads")

    response = pages.sparkSession.read.parquet(f"{path}/payloads").select("content_key", "response_id")
    size = F.length("payload")
    records = rows.select("page_id", "url", "content_key", size.alias("size"), base32_sha1(F.col("payload")).alias("digest")).join(response, "content_key")
    refers = F.when(F.col("size") >= min_bytes, F.col("response_id"))
    headers = _record_headers(F.col("page_id"), refers, F.col("url"), F.col("digest"), F.col("size"), date)
    records.select("page_id", "content_key", headers.alias("headers")).write.parquet(f"{path}/records")


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The archive's payloads, each checked against its key; a damaged one fails the read."""
    found = F.concat_ws(":", F.sha2("payload", 256), F.length("payload"))
    checked = F.when(found == F.col("content_key"), F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "content_key")).cast("binary"))
    return spark.read.parquet(f"{path}/payloads").select("content_key", checked.alias("payload"))


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Every page's full record again: ``page_id``, ``headers`` and ``payload``, revisits included."""
    return spark.read.parquet(f"{path}/records").join(stored_payloads(spark, path), "content_key").select("page_id", "headers", "payload")


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its kind and reference from the headers, size and digest from the stored bytes.

    Bytes are measured where they are stored, once per payload; only the figures are
    joined to the records.
    """
    records = spark.read.parquet(f"{path}/records")
    measured = stored_payloads(spark, path).select("content_key", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    refers = F.regexp_extract("headers", r"\r\nWARC-Refers-To: <urn:page:(.*?)>\r\n", 1)
    return records.join(measured, "content_key").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        F.regexp_extract("headers", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.nullif(refers, F.lit("")).cast(records.schema["page_id"].dataType).alias("refers_to"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all crawled pages, read the archive back, and list its records."""
    path = work_path(spark, "web-archive")
    write_web_archive(table(spark, sf_dir, "pages"), path)
    return list_records(spark, path)
