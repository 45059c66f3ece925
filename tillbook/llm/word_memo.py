"""Batch tokenization with word-level deduplication and caching.

If no token can span a word boundary, a text's tokens are the concatenation of its words' tokens.
Words repeat often, so encoding each once and gathering the results with Arrow saves most of the work.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.workers import from_byte_buffers, to_byte_buffers

WORDS_PER_CALL = 4096


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where text t is ``distinct[codes[bounds[t] : bounds[t + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def gather(self, ids_by_word: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated int32 token IDs of all words and each word's start offset."""
        data, offsets = to_byte_buffers(ids_by_word.take(self.codes))
        return data.view(np.int32), offsets // 4


def split_into_words(
    texts: pa.Array, find_word_starts: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split the texts before each UTF-8 byte flagged by ``find_word_starts``."""
    data, offsets = to_byte_buffers(texts)
    boundary_mask = np.append(find_word_starts(data), True)
    boundary_mask[offsets] = True
    word_offsets = np.flatnonzero(boundary_mask)
    encoded = from_byte_buffers(data, word_offsets).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets.searchsorted(offsets),
    )


class WordEncodingCache:
    """Cache of the bytes returned by ``encode`` for each word.

    Entries are stored in arrays, which are much smaller and faster than a dict. Lookups search by
    hash and then check equality, so a hash collision only causes a word to be re-encoded.

    When full, the cache evicts the newest half, since frequent words tend to be inserted first.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._encode = encode
        self._max_bytes = max_bytes
        # The sentinel entry matches no word and has the maximum hash, keeping searches in bounds.
        self._words = self._values = pa.nulls(1, pa.large_binary())
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.zeros(1, np.int32)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the encoding of each of the distinct ``words``, encoding any cache misses."""
        while self._bytes() > self._max_bytes and len(self._words) > 1:
            self._keep_first(len(self._words) // 2)
        hashes = _hashes(words)
        sort_order = hashes.argsort()
        hashes = hashes[sort_order]
        words = words.take(sort_order)
        positions = self._hashes.searchsorted(hashes)
        entries = self._entries[positions]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).fill_null(True)
        )
        if len(misses):
            entries[misses] = len(self._words) + np.arange(len(misses))
            self._append(words.take(misses))
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._entries = np.insert(self._entries, positions[misses], entries[misses])
        return self._values.take(entries[sort_order.argsort()])

    def _bytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self._words, self._values, self._hashes, self._entries)
        )

    def _append(self, words: pa.Array) -> None:
        texts = words.cast(pa.large_string())
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        values = [
            self._encode(texts.slice(start, WORDS_PER_CALL)) for start in batch_starts
        ]
        self._values = pa.concat_arrays([self._values, *values])
        self._words = pa.concat_arrays([self._words, words])

    def _keep_first(self, count: int) -> None:
        keep_mask = self._entries < count
        self._hashes, self._entries = self._hashes[keep_mask], self._entries[keep_mask]
        self._words, self._values = self._words[:count], self._values[:count]


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )
