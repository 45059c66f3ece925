"""Archive web pages as WARC files with payload deduplication."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.llm.documents import let
from tillbook.llm.shared_files import create_file, create_output_folder
from tillbook.llm.warc_records import pack_record
from tillbook.llm.workers import prepare_workers, iter_rows
from tillbook.sources.files import HadoopFileSystem
from tillbook.workspace import materialize

COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
# Extension headers: the page id, a revisit's original page id, and the full payload size.
PAGE_ID_HEADER = "Page-Id"
REFERS_TO_PAGE_ID_HEADER = "Refers-To-Page-Id"
PAYLOAD_LENGTH_HEADER = "Payload-Length"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``pages(page_id, url, html)`` and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the rest become revisit records. ``folder`` must not
    contain any files. Each task writes one file, and ``_SUCCESS`` is written last. Records are
    timestamped with ``captured_at``, which defaults to the current time.

    A null ``html`` becomes an empty payload, and a null URL becomes ``about:blank``. Whitespace and
    control characters in URLs are percent-encoded. A null id is omitted from the record and sorts
    last. Rows that match on all three columns produce identical records. Other columns are
    ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = create_output_folder(spark, folder)
    page_id = F.col("page_id").cast("long")
    url = F.coalesce("url", F.lit("about:blank"))
    page = F.struct(
        page_id.isNull().alias("unnamed"), page_id.alias("id"), url.alias("url")
    )
    payloads = pages.select(
        page.alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 (expected in WARC headers) has known collisions.
    payloads = payloads.withColumn("content", F.sha2("payload", 256))
    originals = materialize(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    records = join_null_safe(payloads, originals, ["content"], "left").select(
        "page",
        F.nullif("original", "page").alias("original"),
        "content",
        base32_sha1(F.col("payload")).alias("digest"),
        "payload",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts = records.mapInArrow(
        partial(_write_file, folder=folder, date=date), "records long"
    )
    num_records = counts.agg(F.sum("records")).first()[0] or 0
    HadoopFileSystem(spark, folder).create_text(f"{folder}/_SUCCESS", "")
    return num_records


def base32_sha1(payload: Column) -> Column:
    """Return the uppercase base32 SHA-1 used by WARC. Ten hex digits map to eight base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        parts = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    digits = let(F.sha1(payload), hex_to_base32)
    return F.translate(digits, *BASE32_ALPHABETS)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = iter_rows(batches)
    first_row = next(rows, None)
    if first_row is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with create_file(f"{folder}/{filename}") as out:
        out.write(
            pack_record(warcinfo_headers, b"software: tillbook\r\n", COMPRESSION_LEVEL)
        )
        for num_records, row in enumerate(chain([first_row], rows), 1):
            out.write(_build_page_record(date, *row))
    yield pa.record_batch({"records": [num_records]})


def _build_page_record(
    date: str,
    page: dict,
    original: dict | None,
    content_hash: str,
    digest: str,
    payload: bytes,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page["id"], page["url"], content_hash),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["id"],
        PAYLOAD_LENGTH_HEADER: len(payload),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                date, original["id"], original["url"], content_hash
            ),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID_HEADER: original["id"],
        }
    block = HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    return pack_record(headers, block, COMPRESSION_LEVEL)


def _make_record_id(*parts: object) -> str:
    """Build a deterministic record id that task retries and revisit records can reproduce."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts))}>"


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
