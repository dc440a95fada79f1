"""A content-addressed WARC archive: payloads stored once, record headers kept exactly.

``payloads`` holds every distinct payload under its SHA-256; ``headers`` holds, for each page,
the bytes that come before the payload in its WARC record. The original records come back
from a join of the two. A payload is checked against its address whenever it is read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAYLOADS = "address string, response_id bigint, payload binary"
HEADERS = "page_id bigint, url string, address string, header string"
_ID = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC headers give it: 20 bytes are four times 8 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(kind: Column, date: str) -> Column:
    """WARC and HTTP header of one record, up to the empty line before the payload."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page_urn = lambda c: F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("bytes").cast("string")),
        F.lit("\r\n"),
    )
    revisit = kind == "revisit"
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", page_urn("page_id")),
        line("WARC-Date", F.lit(date)),
        # Line breaks would end the header early.
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(
            revisit,
            F.concat(
                F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
                line("WARC-Refers-To", page_urn("response_id")),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
    )


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Archives one record per row of ``pages`` (page_id, url, html) under ``folder``.

    The payload is the html in UTF-8; null counts as empty. Of rows with equal payloads of at
    least ``min_revisit_bytes``, the one with the largest ``page_id`` is the response and the
    others revisit it; a smaller payload makes every row a response. Rows that repeat the
    largest id are responses too, as are rows without an id if no copy has one.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    page_id = F.col("page_id").cast("bigint")
    # Grouping by the bytes themselves: copies are combined before the shuffle.
    payloads = pages.groupBy(html.alias("payload")).agg(F.max(page_id).alias("response_id"))
    payloads.select(F.sha2("payload", 256).alias("address"), "response_id", "payload").write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/payloads")

    responses = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads").select("address", "response_id")
    rows = pages.select(
        page_id.alias("page_id"),
        "url",
        F.sha2(html, 256).alias("address"),
        F.octet_length(html).cast("bigint").alias("bytes"),
        base32_sha1(html).alias("sha1"),
    ).join(responses, "address")
    again = ~F.col("page_id").eqNullSafe(F.col("response_id")) & (F.col("bytes") >= min_revisit_bytes)
    kind = F.when(again, "revisit").otherwise("response")
    rows.select("page_id", "url", "address", _header(kind, date).alias("header")).write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/headers")


def _field(name: str, pattern: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records with their payloads joined back, one row per record.

    Reading fails if a stored payload no longer has its digest. Columns: page_id, url, header,
    payload (the full one, also for revisits), payload_bytes, payload_digest, record_type,
    refers_to.
    """
    intact = F.sha2("payload", 256) == F.col("address")
    payloads = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads").select(
        F.when(intact, F.col("address")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address"))).alias("address"),
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    refers_to = _field("WARC-Refers-To", f"<{_ID}(\\d+)>")
    return spark.read.schema(HEADERS).parquet(f"{folder}/headers").join(payloads, "address").select(
        "page_id",
        "url",
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        _field("WARC-Type", "(\\w+)").alias("record_type"),
        F.when(refers_to != "", refers_to.cast("bigint")).alias("refers_to"),
    )


def warc_records(archive: DataFrame) -> DataFrame:
    """The records as a WARC file holds them: ``page_id`` and the ``record`` bytes."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return archive.select("page_id", F.concat(F.encode("header", "utf-8"), body, F.lit(b"\r\n\r\n")).alias("record"))
