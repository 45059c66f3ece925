"""Tests for n-best segmentation against brute force and SentencePiece, and for round-trip decoding."""

import random
import struct
from itertools import islice

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import to_sorted_tuples, make_edge_case_rows
from tillbook.llm import jobs, sentence_pieces
from tillbook.llm.piece_lattice import SCORE_UNIT, PieceLattice, get_piece_scores
from tillbook.llm.sentence_pieces import (
    PieceCodec,
    reconstruct_alternative_ids,
    decode_pieces,
    encode_pieces,
)


@pytest.fixture(scope="module")
def model():
    return jobs.get_vocabulary_path(jobs.PIECE_MODEL_FILE)


def write_unigram_model(folder, scores):
    """Write a synthetic unigram model in SentencePiece's protobuf format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        fields = encode_field(1, text.encode()) + struct.pack(
            "<BfBB", 0x15, score, 0x18, piece_type
        )
        return encode_field(1, fields)

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    path = folder / "unigram.model"
    path.write_bytes(
        b"".join(pieces) + encode_field(2, b"\x18\x01") + encode_field(3, b"\x20\x00")
    )
    return str(path)


def enumerate_segmentations(text, scores):
    if not text:
        yield 0, []
    for length in range(1, len(text) + 1):
        if text[:length] in scores:
            for score, suffix_pieces in enumerate_segmentations(text[length:], scores):
                yield scores[text[:length]] + score, [text[:length], *suffix_pieces]


def get_n_best_segmentations(codec, text, n_best):
    ids, scores, alternatives = codec.encode(pa.array([text]), n_best)
    paths = [(scores[0], ids[0].as_py())]
    for alternative in alternatives[0].as_py():
        path = ids[0].as_py()
        for edit in reversed(alternative["edits"]):
            path[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
        paths.append((alternative["score"], path))
    return paths


@pytest.mark.parametrize(
    "text", ["unbelievable", "to be or not", "a a a a", "  x   yz", "I"]
)
def test_n_best_paths_match_brute_force(model, text):
    processor = SentencePieceProcessor(model_file=model)
    scores = {
        processor.id_to_piece(id_): score
        for id_, score in get_piece_scores(processor).items()
    }
    expected = sorted(
        enumerate_segmentations(processor.normalize(text), scores), reverse=True
    )[:12]
    actual = get_n_best_segmentations(PieceCodec(model), text, 12)
    assert [path[0] for path in actual] == pytest.approx(
        [path[0] for path in expected], abs=1e-4
    )
    assert len({tuple(ids) for _, ids in actual}) == len(actual)
    for score, ids in actual:
        assert sum(map(scores.get, processor.id_to_piece(ids))) == pytest.approx(
            score, abs=1e-4
        )
        assert processor.decode(ids) == text


@pytest.mark.parametrize(
    "extra_pieces", [[], ["b▁a"]], ids=["within words", "across words"]
)
def test_unigram_path_scores_match_sentencepiece(tmp_path, extra_pieces):
    rng = random.Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "▁b",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁ca",
        *extra_pieces,
    ]
    model_path = write_unigram_model(
        tmp_path, {piece: -rng.uniform(1, 6) for piece in pieces}
    )
    processor = SentencePieceProcessor(model_file=model_path)
    codec = PieceCodec(model_path)
    for _ in range(50):
        text = "a" + "".join(rng.choices("abc ", k=30))
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode(text, nbest_size=8)
        ]
        actual = [score for score, _ in get_n_best_segmentations(codec, text, 8)]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_search_terminates_with_many_tied_paths(tmp_path):
    model_path = write_unigram_model(tmp_path, {"▁": -1, "a": -1, "aa": -2})
    paths = list(
        islice(
            PieceLattice(SentencePieceProcessor(model_file=model_path)).paths(
                "a" * 5000
            ),
            5,
        )
    )
    assert {round(score * SCORE_UNIT) for score, _ in paths} == {-5000}
    assert len({tuple(ids) for _, ids in paths}) == 5


def test_all_paths_round_trip_for_edge_case_rows(odd_docs, model):
    encoded_df = encode_pieces(odd_docs, model)
    expected_texts = [
        (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        decode_pieces(encoded_df, model), "doc_id", "text"
    ) == to_sorted_tuples(expected_texts)

    alternative_ids = F.transform(
        "alternatives", lambda alt: reconstruct_alternative_ids(F.col("ids"), alt)
    )
    processor = SentencePieceProcessor(model_file=model)
    for row in encoded_df.withColumn("others", alternative_ids).collect():
        assert row.round_trip and row.n_tokens == len(row.ids)
        # Document 5 contains only whitespace and has just two paths.
        expected_path_count = 2 if row.doc_id == 5 else 4 if row.ids else 1
        assert (
            len({tuple(ids) for ids in [row.ids, *row.others]}) == expected_path_count
        )
        assert all(
            (row.doc_id, processor.decode(ids)) in expected_texts for ids in row.others
        )


def test_decode_handles_invalid_token_ids(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    # Synthetic token ids: control tokens, an invalid UTF-8 byte, and out-of-range ids.
    rows = [
        (0, None),
        (1, [1, *processor.encode("hi"), None, 2]),
        (2, [258]),
        (3, [-1, 99_999]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "n int, ids array<int>"), model
    )
    assert [row.text for row in decoded_df.orderBy("n").collect()] == [
        "",
        "hi",
        "\ufffd",
        "⁇  ⁇ ",
    ]


def test_full_cache_does_not_change_results(model, monkeypatch):
    expected = get_n_best_segmentations(PieceCodec(model), "one two three two one", 3)
    monkeypatch.setattr(sentence_pieces, "MEMO_BYTES", 400)
    codec = PieceCodec(model)
    assert [
        get_n_best_segmentations(codec, "one two three two one", 3) for _ in range(3)
    ] == [expected] * 3


def test_empty_input_returns_no_rows(no_docs, model):
    assert decode_pieces(encode_pieces(no_docs, model), model).count() == 0


def test_job_round_trips_every_document(spark, sample_dir):
    counts_df = (
        jobs.piece_segmentations(spark, sample_dir).groupBy("round_trip").count()
    )
    assert to_sorted_tuples(counts_df) == [
        (True, jobs.read_table(spark, sample_dir, "documents").count())
    ]
