"""Test WARC round trips and reading archives from other crawlers. All pages are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_sorted_tuples
from tillbook.llm import jobs
from tillbook.llm.warc_archive import write_warc
from tillbook.llm.warc_records import pack_record
from tillbook.llm.warc_source import read_warc

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (7, None, None),
    (8, "http://d.example/ x\r\nPage-Id: 1", ""),
    (9, "", WARC_LIKE_PAYLOAD),
    (-1, "http://e.example/ü", random.Random(1).randbytes(1_500_000).hex()),
]


def make_external_record(record_type, uri, block):
    uri_line = f"warc-target-uri: {uri}\r\n" if uri else ""
    folded_line = "Content-Type: application/http;\r\n\tx=1\r\n"
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{uri_line}{folded_line}"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.fixture
def crawl(tmp_path):
    """Write the same three records to an uncompressed file and a standard multi-member gzip file."""
    body = gzip.compress(b"hello world")
    headers = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part) for part in (body[:9], body[9:], b"")
    )
    records = [
        make_external_record("request", "http://a/", b"GET / HTTP/1.1\r\n\r\n"),
        make_external_record("metadata", None, b"x" * 200_000),
        make_external_record("response", "http://b/", headers + chunks),
    ]
    (tmp_path / "below").mkdir()
    (tmp_path / "below" / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "notes.txt").write_text("not an archive")
    return str(tmp_path)


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    conflicting_columns = {
        name: F.lit(1) for name in ("page", "payload", "content", "original")
    }
    pages_df.withColumns(conflicting_columns).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for (page_id, _, html), original_id in zip(
        EDGE_CASE_PAGES, [3, None, None, 3, None, 7, None, None]
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    archive_dir = tmp_path / "an archive"
    result_df = jobs.archive_pages(spark, str(tmp_path), str(archive_dir))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)

    records = read_warc(spark, str(archive_dir)).collect()
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    for row in (row for row in records if row.record_type == "revisit"):
        assert (
            row.payload == b""
            and responses[row.refers_to].payload_digest == row.payload_digest
        )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(records)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    assert (
        write_warc(
            spark.createDataFrame(EDGE_CASE_PAGES[:6], PAGES_SCHEMA), str(tmp_path), 11
        )
        == 6
    )
    revisits_df = read_warc(spark, str(tmp_path), payloads=False).filter(
        "record_type = 'revisit'"
    )
    assert to_sorted_tuples(revisits_df, "target_uri") == [
        ("http://a.example/",),
        ("http://c.example/",),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_external_archives_are_partitioned_and_decoded(spark, crawl):
    expected = [
        ("request", None, b""),
        ("metadata", None, b""),
        ("response", 404, b"hello world"),
    ]
    records_df = read_warc(spark, crawl)
    actual = to_sorted_tuples(records_df, "record_type", "http_status", "payload")
    assert actual == to_sorted_tuples(expected * 2)
    assert records_df.rdd.getNumPartitions() == 1
    assert read_warc(spark, crawl, partition_bytes=100).rdd.getNumPartitions() == 2


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        ("record_type IN ('request', 'metadata') AND content_length < 99", ["request"]),
        ("target_uri <> 'http://a/'", ["response"]),
        ("target_uri IS NULL", ["metadata"]),
        ("target_uri NOT IN ('http://a/', NULL)", []),
        ("target_uri LIKE 'http:%' AND http_status = 404", ["response"]),
    ],
)
def test_predicate_pushdown_follows_sql_semantics(spark, crawl, condition, kinds):
    filtered_df = read_warc(spark, crawl).filter(condition)
    assert to_sorted_tuples(filtered_df, "record_type") == list(zip(kinds * 2))


def test_pushed_filter_does_not_leak_into_next_query(spark, crawl):
    records_df = read_warc(spark, crawl)
    assert records_df.filter("record_type = 'request'").count() == 2
    assert records_df.count() == 6


def test_skipped_payloads_are_not_decoded(spark, tmp_path):
    # Deliberately corrupt a byte near the end of the first record's block.
    block = random.Random(1).randbytes(99_999)
    corrupt_record = bytearray(pack_record({"WARC-Type": "resource"}, block, 6))
    corrupt_record[-99] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + pack_record({"WARC-Type": "metadata"}, b"ok", 6)
    )
    metadata_df = read_warc(spark, str(tmp_path)).filter("record_type = 'metadata'")
    assert to_sorted_tuples(metadata_df, "offset", "payload") == [
        (len(corrupt_record), b"ok")
    ]
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 2
    with pytest.raises(Exception, match="a.warc.gz: a record cannot be inflated"):
        read_warc(spark, str(tmp_path)).collect()


def test_truncated_file_fails_even_when_payloads_are_skipped(spark, tmp_path):
    record = pack_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(99_999), 6
    )
    (tmp_path / "a.warc.gz").write_bytes(record[:-9])
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path), payloads=False).collect()
