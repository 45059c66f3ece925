"""Tests for source mixing: targets, shard sampling, permutations and block contents."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    split_words,
)
from tillbook.llm import jobs, mixing
from tillbook.llm.mixing import (
    plan_mixture,
    build_training_blocks,
    build_mixed_documents,
    assign_cyclic_weights,
)
from tillbook.llm.shard_draws import permute, sample_shard_counts


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


def assert_meets_targets(rows):
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = expected_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_counts[row.source] - row.target) <= 0.5


def numbered_words(spark):
    """Build 60 documents across five sources in which every word is globally unique."""
    texts = (" ".join(f"{n}-{k}" for k in range(n * 7 % 23)) for n in range(60))
    return documents(
        spark, [(n, text, "en", f"s{n % 5}") for n, text in enumerate(texts)], True
    )


def test_edge_case_rows_meet_targets(odd_docs):
    rows = jobs.build_default_mixture(odd_docs).documents.collect()
    assert_meets_targets(rows)
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert to_sorted_tuples((row.doc_id, row.size) for row in rows) == to_sorted_tuples(
        expected_sizes
    )


def test_job_meets_targets_regardless_of_partitioning(spark, uncoalesced, sample_dir):
    rows = jobs.report_source_mix(spark, sample_dir).collect()
    assert_meets_targets(rows)
    uncoalesced.conf.set("spark.sql.shuffle.partitions", "5")
    assert to_sorted_tuples(
        jobs.report_source_mix(uncoalesced, sample_dir)
    ) == to_sorted_tuples(rows)


@pytest.mark.parametrize("sources_per_panel", [2, 100])
def test_blocks_and_documents_contain_sampled_words(
    spark, monkeypatch, sources_per_panel
):
    monkeypatch.setattr(mixing, "SOURCES_PER_PANEL", sources_per_panel)
    docs = numbered_words(spark)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mixture = plan_mixture(docs, weights, 1.5, 2, block_tokens=4, blocks_per_shard=3)
    rows = mixture.documents.collect()
    blocks = build_training_blocks(docs, mixture).collect()
    assert_meets_targets(rows)

    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert max(word_counts.values()) == 2
    sampled_counts = Counter(
        int(word.partition("-")[0]) for word in word_counts.elements()
    )
    assert sampled_counts == Counter({row.doc_id: row.taken for row in rows})
    assert (
        max(
            Counter(block.source for block in blocks if len(block.tokens) != 4).values()
        )
        <= 2
    )

    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
    assert max(slots_by_shard) >= mixing.SHARDS_PER_REQUEST
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )

    mixed_df = build_mixed_documents(docs, mixture)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(word for row in mixed_df.collect() for word in split_words(row.text))
        == word_counts
    )


def test_sources_without_positive_weight_are_not_sampled(spark):
    weight_rows = [
        ("s0", 1.0),
        ("s1", 0.0),
        ("s2", None),
        ("s3", float("nan")),
        ("other", 9.0),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    for row in plan_mixture(numbered_words(spark), weights).documents.collect():
        assert row.taken == (row.size if row.source == "s0" else 0)


def test_empty_input_returns_empty_mixture(no_docs):
    mixture = jobs.build_default_mixture(no_docs)
    assert (
        mixture.documents.count()
        == build_training_blocks(no_docs, mixture).count()
        == 0
    )


def test_shard_counts_are_balanced_and_sum_to_quotas():
    quotas = np.array([50_000, 20_000, 10_000, 3, 0])
    shards = list(sample_shard_counts(quotas, range(100), range(100), [7]))
    offsets, counts = (np.array([shard[index] for shard in shards]) for index in (1, 2))
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert set(counts.sum(axis=1)) == {800, 801}
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 8 < counts[:, 0].std() < 30

    [(_, _, single_shard_counts)] = sample_shard_counts(
        quotas, range(100), range(41, 42), [7]
    )
    assert (single_shard_counts == counts[41]).all()


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (-5, 6)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 17 or (permutations[0] != permutations[1]).mean() > 0.7
