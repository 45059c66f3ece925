"""Test the word encoding cache's capacity and hash collision handling."""

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import jobs, token_shards, word_memo
from tillbook.llm.token_shards import TextEncoder
from tillbook.llm.word_memo import WordEncodingCache


def test_words_are_encoded_once_with_sixty_cache_bytes_per_word(monkeypatch):
    encode_words = TextEncoder._encode_words
    counts = []

    def count_and_encode(encoder, words):
        counts.append(len(words))
        return encode_words(encoder, words)

    monkeypatch.setattr(TextEncoder, "_encode_words", count_and_encode)
    monkeypatch.setattr(token_shards, "MEMO_BYTES", 60 * 10_000)
    encoder = TextEncoder(jobs.get_vocabulary_path(jobs.BYTE_BPE_FILE))
    texts = pa.array(["".join(f" w{n}" for n in range(10_000))])
    assert encoder.encode(texts)[0].tolist() == encoder.encode(texts)[0].tolist()
    assert sum(counts) == 10_000


@pytest.mark.parametrize("max_bytes", [0, 2000, 1 << 20])
def test_lookup_returns_correct_values_on_hash_collision(monkeypatch, max_bytes):
    monkeypatch.setattr(
        word_memo, "_hashes", lambda words: np.zeros(len(words), np.int64)
    )
    cache = WordEncodingCache(lambda words: words.cast(pa.large_binary()), max_bytes)
    for numbers in (range(90), range(0), range(40, 200), range(200, 0, -3)):
        words = pa.array(map(str, numbers), pa.large_binary())
        assert cache.look_up(words) == words
