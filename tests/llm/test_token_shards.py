"""Test token shards against the reference tokenizer and a standard Zstandard reader."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillbook.llm import jobs
from tillbook.llm.seekable_zstd import DamagedFile, FrameReader, FrameWriter
from tillbook.llm.token_shards import TextEncoder, read_token_shards, write_token_shards

FRAGMENTS = (*" \na'.,7\xa0\u2003\x1c×漢", "  ", "Zé", "'s")


@pytest.fixture(scope="module")
def byte_bpe():
    return jobs.get_vocabulary_path(jobs.BYTE_BPE_FILE)


def text_hash(text):
    return int.from_bytes(xxh64_digest((text or "").encode(), 42), signed=True)


def expected_shard_rows(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], text_hash(row[1])))
    ids = [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [end_id]
        for row in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(rows, offsets, ids)
    ]


@pytest.mark.parametrize(
    ("file", "end_id"), [(jobs.BYTE_BPE_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_round_trip_matches_tokenizer(odd_docs, tmp_path, file, end_id):
    path = jobs.get_vocabulary_path(file)
    write_token_shards(odd_docs, str(tmp_path), path, end_id, shards=4)
    stored_df = read_token_shards(odd_docs.sparkSession, str(tmp_path))
    assert to_sorted_tuples(stored_df) == to_sorted_tuples(
        expected_shard_rows(make_edge_case_rows(), path, end_id)
    )
    assert len(list(tmp_path.glob("*.zst"))) == 4


def test_per_word_encoding_matches_full_text_encoding(byte_bpe):
    encoder = TextEncoder(byte_bpe)
    tokenizer = Tokenizer.from_file(byte_bpe)
    text_strategy = (
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text()
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(text_strategy, max_size=5))
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected

    assert_encodings_match()


def test_reads_only_frames_of_requested_documents(spark, byte_bpe, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(0, 40, 2)]
    write_token_shards(documents(spark, rows), str(tmp_path), byte_bpe, 0, shards=3)
    # Deliberately corrupt the first document's frame.
    first_shard = min(tmp_path.glob("*.zst"))
    content = bytearray(first_shard.read_bytes())
    content[40] ^= 1
    first_shard.write_bytes(content)

    requested_df = documents(spark, [(2,), (2,), (38,), (7,), (99,), (None,)])
    expected = [
        row for row in expected_shard_rows(rows, byte_bpe, 0) if row[0] in (2, 38)
    ]
    assert (
        to_sorted_tuples(read_token_shards(spark, str(tmp_path), requested_df))
        == expected
    )
    with pytest.raises(Exception, match="DamagedFile"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_skewed_doc_id_is_split_across_shards_and_fully_read(spark, byte_bpe, tmp_path):
    rows = [(1, "first"), *((5, str(n)) for n in range(30)), (9, "last")]
    write_token_shards(documents(spark, rows), str(tmp_path), byte_bpe, 0, shards=4)
    result_df = read_token_shards(spark, str(tmp_path), documents(spark, [(5,)]))
    assert len(list(tmp_path.glob("*.zst"))) == 4
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        expected_shard_rows(rows, byte_bpe, 0)[1:-1]
    )


def test_standard_zstd_reader_returns_concatenated_frames():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer)
    for content in (b"one", b"", b"three" * 999):
        writer.add(content)
    writer.finish(b"index")
    standard_reader = zstandard.ZstdDecompressor().stream_reader(
        buffer.getvalue(), read_across_frames=True
    )
    assert standard_reader.read() == b"one" + b"three" * 999

    reader = FrameReader(pa.BufferReader(buffer.getvalue()))
    assert (reader.index, reader.read(0)) == (b"index", b"one")
    assert reader.plain_sizes.tolist() == [3, 0, 4995]
    with pytest.raises(DamagedFile):
        FrameReader(pa.BufferReader(buffer.getvalue()[:-1]))


def test_writes_empty_table_and_rejects_existing_output(no_docs, byte_bpe, tmp_path):
    write_token_shards(no_docs, str(tmp_path), byte_bpe, 0)
    for requested_df in (None, no_docs.sparkSession.range(3).toDF("doc_id")):
        assert (
            read_token_shards(no_docs.sparkSession, str(tmp_path), requested_df).count()
            == 0
        )
    with pytest.raises(FileExistsError):
        write_token_shards(no_docs, str(tmp_path), byte_bpe, 0)


def test_job_reports_offset_and_checksum_per_document(spark, sample_dir, byte_bpe):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    rows = expected_shard_rows(zip(*table.to_pydict().values()), byte_bpe, 0)
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in rows]
    assert to_sorted_tuples(
        jobs.store_token_ids(spark, sample_dir)
    ) == to_sorted_tuples(expected)
