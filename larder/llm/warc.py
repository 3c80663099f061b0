"""Deduplicated WARC archives of web pages.

Only headers are shuffled to find equal payloads; of each group one page stays a response
record and the others become revisit records that refer to it. Archives are gzip files of
WARC records, written and read through Spark, so they can lie in any store it reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.operators.joins import join_bounded, join_counted
from larder.session import ensure_checkpoint_dir

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"
# Largest payload and records of a file, so that no archive holds over about 1 GB of payloads but for a single larger one.
FILE_LIMITS = ((100_000, 10_000), (10_000_000, 100), (None, 1))
BATCH_BYTES = 32 << 20


def payload(html: Column) -> Column:
    return F.coalesce(html, F.lit("")).cast("binary")


def page_headers(pages: DataFrame) -> DataFrame:
    """page_id, digest (SHA-1 of the payload in hexadecimal) and bytes (of the payload) per row."""
    return pages.select("page_id", F.sha1(payload(F.col("html"))).alias("digest"), F.octet_length(payload(F.col("html"))).alias("bytes"))


def find_revisits(headers: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, digest, refers_to) of ``headers`` whose payload an original with a larger page_id has too.

    Payloads under ``least_bytes`` bytes are never revisits. ``headers`` is read several times: pass a stored table.
    """
    long = headers.where(F.col("bytes") >= least_bytes).select("page_id", "digest")
    originals = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = join_counted(long, originals.checkpoint(), "digest", "copies").where("page_id < refers_to")
    return revisits.select("page_id", "digest", "refers_to").distinct()


def record_text(page_id: Column, url: Column, html: Column, digest: Column, refers_to: Column, date: str) -> Column:
    """A page's WARC record up to its end mark; a revisit if ``refers_to`` is not null."""
    size = F.octet_length(payload(html))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(RECORD_END))
    body = F.when(refers_to.isNull(), F.coalesce(html, F.lit(""))).otherwise("")
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(refers_to.isNull(), "response").otherwise("revisit")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_URN}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        # Left out for a null url; characters that would break the header are escaped.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(refers_to.isNotNull(), F.concat(F.lit(f"WARC-Refers-To: <{RECORD_URN}"), refers_to, F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(body)))
    return F.concat(lines, F.lit(RECORD_END), http, body)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzip files in the new folder ``path``.

    Among rows with equal payloads of at least ``least_bytes`` bytes, those with the largest
    page_id are responses and the others revisits; all other rows are responses. Null html is
    an empty payload. Rows that repeat a page stay rows of their own, and null ids never revisit.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    ensure_checkpoint_dir(pages.sparkSession)
    headers = page_headers(pages).checkpoint()
    largest = headers.agg(F.max("bytes")).first()[0] or 0
    rows = pages.select("page_id", "url", "html", F.sha1(payload(F.col("html"))).alias("digest"))
    # At most 200,000 narrow rows are broadcast; beyond that the join shuffles.
    decided = join_bounded(rows, find_revisits(headers, least_bytes).checkpoint(), ["page_id", "digest"], "left", max_rows=200_000)
    size, above = F.octet_length(payload(F.col("html"))), -1
    for limit, records_per_file in FILE_LIMITS:
        sized = decided.where(size > above) if limit is None else decided.where((size > above) & (size <= limit))
        if above < largest:
            records = sized.select(record_text(*(F.col(c) for c in ("page_id", "url", "html", "digest", "refers_to")), date))
            (records.write.mode("error" if above < 0 else "append").option("lineSep", RECORD_END).option("compression", "gzip")
             .option("maxRecordsPerFile", records_per_file).text(path))
        above = limit


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers (names in lower case) and block of each record."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = {}
        while line := archive.readline().strip(b"\r\n"):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))
        archive.read(len(RECORD_END))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``: page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to.

    A response's size and digest are those of the payload found; a revisit has no payload and
    states those of the page it revisits.
    """
    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(RECORD_URN)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch["content"]:
                for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    http, _, body = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(body)
                    digest = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(body).hexdigest()
                    rows.append({"page_id": number(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
                                 "record_type": headers["warc-type"], "payload": None if revisit else body,
                                 "payload_bytes": size, "payload_digest": digest,
                                 "refers_to": number(headers.get("warc-refers-to"))})
                    held += len(body)
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, fields)

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                                  "payload_digest string, refers_to long")
