"""Deterministic random sampling for data mixing that needs no coordination between tasks."""

from collections.abc import Iterator, Sequence

import numpy as np

FEISTEL_ROUNDS = 4


def sample_shard_counts(
    quotas: np.ndarray, shards: range, target_shards: range, seed: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Allocate each source's block quota across equal-sized ``shards`` by multinomial sampling.

    Yields each shard in ``target_shards`` with the per-source counts in all preceding shards and in
    that shard. The range is bisected recursively, so one shard takes a logarithmic number of draws.
    """
    if shards.stop <= target_shards.start or target_shards.stop <= shards.start:
        return
    if len(shards) == 1:
        yield shards.start, np.zeros_like(quotas), quotas
        return
    mid = len(shards) // 2
    rng = np.random.default_rng([*seed, shards.start, shards.stop])
    left_quotas = _sample_capped_multinomial(
        quotas, int(quotas.sum()) * mid // len(shards), rng
    )
    yield from sample_shard_counts(left_quotas, shards[:mid], target_shards, seed)
    for shard, offsets, counts in sample_shard_counts(
        quotas - left_quotas, shards[mid:], target_shards, seed
    ):
        yield shard, left_quotas + offsets, counts


def _sample_capped_multinomial(
    quotas: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw ``n_samples`` in proportion to the quotas, resampling any draws that exceed a quota."""
    counts = np.zeros_like(quotas)
    while remaining := n_samples - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indexes, sizes, keys))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = _splitmix64(key)
            left, right = right, left ^ (_splitmix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
