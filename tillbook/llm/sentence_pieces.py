"""SentencePiece encoding and decoding with N-best segmentation.

No piece spans two words, so a text's lattice is the concatenation of its word lattices, and its
best path is built from cached per-word best paths. The next N - 1 paths can differ from it only in
the N - 1 words with the smallest margin between their top two scores, so only those are searched.
"""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from tillbook.llm.documents import valid_utf8_text
from tillbook.llm.piece_lattice import SCORE_UNIT, PieceLattice
from tillbook.llm.word_memo import WordEncodingCache, split_into_words
from tillbook.llm.workers import (
    from_byte_buffers,
    to_byte_buffers,
    split_batches,
    prepare_workers,
)

N_BEST = 4
# Per-worker size limits for the word cache and for each batch of text.
MEMO_BYTES = 40 << 20
STEP_BYTES = 1 << 20
# SentencePiece represents a space with this character.
SPACE_MARKER = "▁"

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("ids", _IDS_TYPE)]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", _IDS_TYPE),
        ("score", pa.float64()),
        ("alternatives", _ALTERNATIVES_TYPE),
        ("round_trip", pa.bool_()),
    ]
)
# A cache entry holds a word's best score and margin as two 64-bit integers, then its token ids.
_SCORE_BYTES = 16


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = N_BEST) -> DataFrame:
    """Tokenize each full text with a SentencePiece model, which all executors must be able to read.

    Returns one row per input row with ``doc_id``, the best path's ``n_tokens, ids, score``, and
    ``round_trip``, which is true if the ids decode to the original text. ``alternatives`` holds up
    to ``n_best`` - 1 next-best paths, best first. Each has a ``score`` and ``edits`` relative to
    the best path, which ``reconstruct_alternative_ids`` applies. Tie-breaking is deterministic.

    For unigram models, the paths match the SentencePiece library. BPE models are scored by
    ``get_piece_scores``, so the best path is valid but may differ from the result of BPE merges.

    Null or empty texts produce no ids or alternatives. Out-of-vocabulary characters use byte
    fallback if the model supports it, otherwise the unknown id. As in the library, a literal U+2581
    decodes as a space. Document ids may be null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    prepare_workers(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model_path)
        for batch in split_batches(batches, STEP_BYTES):
            ids, scores, alternatives = codec.encode(batch["text"], n_best)
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            columns = [
                batch["doc_id"],
                ids.value_lengths(),
                ids,
                scores,
                alternatives,
                round_trip,
            ]
            yield pa.record_batch(columns, schema=_ENCODED_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(encode, from_arrow_schema(_ENCODED_SCHEMA))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column, replacing it if it already exists.

    A null array decodes to an empty string. Control pieces and null elements are skipped, invalid
    UTF-8 bytes become U+FFFD, and out-of-vocabulary ids are treated as the unknown piece.
    """
    prepare_workers(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model_path).decode(ids)

    return encoded.withColumn("text", decode("ids"))


def reconstruct_alternative_ids(ids: Column, alternative: Column) -> Column:
    """Return an alternative's full token ids by applying its edits to the best path's ``ids``."""

    def apply_edit(path: Column, edit: Column) -> Column:
        suffix = F.slice(path, edit.start + edit.length + 1, F.size(path))
        return F.concat(F.slice(path, 1, edit.start), edit.ids, suffix)

    return F.aggregate(F.reverse(alternative.edits), ids, apply_edit)


class PieceCodec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, model_path: str):
        self._processor = processor = SentencePieceProcessor(model_file=model_path)
        self._lattice = PieceLattice(processor)
        self._by_word = not any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
            for piece in self._lattice.pieces
        )
        # ASCII character pairs that are never adjacent in a piece, such as a letter and a period.
        self._never_joined = np.zeros((256, 256), bool)
        self._never_joined[:128, :128] = True
        for piece in self._lattice.pieces:
            for pair in pairwise(piece.encode()):
                self._never_joined[pair] = False
        self._adds_space = processor.normalize("a").startswith(SPACE_MARKER)
        self._memo = WordEncodingCache(self._encode_words, MEMO_BYTES)
        piece_bytes = [*map(self._spelling, range(len(processor))), b""]
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def encode(
        self, texts: pa.Array, n_best: int
    ) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return the best path's token ids, its score, and the alternatives for each text."""
        normalized = pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.large_string()
        )
        words = split_into_words(normalized, self._word_starts)
        encodings = self._memo.look_up(words.distinct)
        ids, offsets = words.gather(
            pc.binary_replace_slice(encodings, 0, _SCORE_BYTES, b"")
        )
        headers = to_byte_buffers(pc.binary_slice(encodings, 0, _SCORE_BYTES))[0].view(
            np.int64
        )
        margins = headers[1::2][words.codes]
        scores = np.diff(np.append(0, headers[::2][words.codes].cumsum())[words.bounds])

        get_word_alternatives = lru_cache(None)(
            lambda code: self._detours(words.distinct[code], n_best)
        )
        alternatives = []
        for score, (first, end) in zip(
            scores.tolist(), pairwise(words.bounds.tolist())
        ):
            candidates = first + np.sort(
                margins[first:end].argsort(kind="stable")[: n_best - 1]
            )
            paths = [(score, [])]
            for word_index in candidates.tolist():
                start, stop = (
                    offsets[word_index : word_index + 2] - offsets[first]
                ).tolist()
                paths += [
                    (total - penalty, [*edits, (start, stop - start, replacement_ids)])
                    for total, edits in paths
                    for penalty, replacement_ids in get_word_alternatives(
                        words.codes[word_index]
                    )
                ]
                paths = sorted(paths, key=lambda path: -path[0])[:n_best]
            alternatives.append(
                [(total * SCORE_UNIT, edits) for total, edits in paths[1:]]
            )
        best_ids = pa.ListArray.from_arrays(offsets[words.bounds], ids)
        return best_ids, scores * SCORE_UNIT, pa.array(alternatives, _ALTERNATIVES_TYPE)

    def decode(self, paths: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        vocab_size = len(self._processor)
        ids = paths.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, vocab_size))
        ids = pc.if_else(in_vocab, ids, self._processor.unk_id()).fill_null(vocab_size)
        data, offsets = to_byte_buffers(self._spellings.take(ids))
        bounds = np.append(0, paths.value_lengths().fill_null(0).to_numpy().cumsum())
        dummy_prefix = b" " if self._adds_space else b""
        raw_texts = from_byte_buffers(data, offsets[bounds]).to_pylist()
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag the start of each run of space markers and other boundaries that no piece spans."""
        is_start = np.zeros(len(data), bool)
        if self._by_word:
            first, second, third = SPACE_MARKER.encode()
            is_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        is_start[1:] |= self._never_joined[data[:-1], data[1:]]
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        paths = map(self._lattice.best, words.to_numpy(zero_copy_only=False))
        packed = [
            struct.pack(f"=qq{len(ids)}i", score, margin, *ids)
            for score, margin, ids in paths
        ]
        return pa.array(packed, pa.large_binary())

    def _detours(self, word: pa.Scalar, n_best: int) -> list[tuple[int, list[int]]]:
        """Return a word's next-best paths as (score penalty, token ids) pairs."""
        text = word.as_py().decode()
        best_score, _, best_ids = self._lattice.best(text)
        alternatives = (
            path for path in self._lattice.paths(text) if path[1] != best_ids
        )
        return [
            (best_score - score, ids) for score, ids in islice(alternatives, n_best - 1)
        ]

    def _spelling(self, piece_id: int) -> bytes:
        processor = self._processor
        piece = self._processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()


@lru_cache(maxsize=1)
def _get_codec(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)
