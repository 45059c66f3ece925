"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import to_sorted_tuples, make_edge_case_rows, split_words
from tillbook.distributed import graphs
from tillbook.llm import jobs, simhash
from tillbook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_near_duplicate_edges,
)
from tillbook.workspace import materialize


def fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def expected_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {value for _, value in fingerprints}
    components = expected_components(distinct, find_near_duplicate_pairs(distinct, 3))
    component_ids = {
        components[v]: n
        for n, v in sorted(p for p in fingerprints if p[0] is not None)[::-1]
    }
    return [
        (doc_id, value, component_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def test_edge_case_fingerprints_and_clusters_match_reference(odd_docs):
    rows = find_near_duplicates(odd_docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        expected_clusters(make_edge_case_rows())
    )


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(3, 512), (3, 4), (0, 8), (1, 512), (4, 64)]
)
def test_edges_yield_same_components_as_brute_force(uncoalesced, distance, tile_side):
    rng = random.Random(5)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(600)
    )
    fingerprints = [(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks]
    df = uncoalesced.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_near_duplicate_edges(df, distance, tile_side).collect()
    assert expected_components(fingerprints, edges) == expected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_does_not_emit_all_pairwise_edges(spark):
    fingerprints = [(1 << a | 1 << b,) for a in range(40) for b in range(a + 1)]
    assert build_near_duplicate_edges(
        spark.createDataFrame(fingerprints, "fingerprint long")
    ).count() < 8 * len(fingerprints)


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == to_sorted_tuples(
        zip([1, 1, 3, 6, 7, 8, 9, -10, None])
    )


@pytest.fixture
def signature_joins(monkeypatch, capsys):
    """Return a callable reporting the signature join strategies in the plans materialized so far."""

    def explain_and_materialize(df):
        df.collect()
        df.explain()
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", explain_and_materialize)
    return lambda: set(re.findall(r"(\w+Join) \S*signature", capsys.readouterr().out))


def test_deduplication_does_not_broadcast_signatures(odd_docs, signature_joins):
    drop_near_duplicates(odd_docs)
    assert signature_joins() == {"SortMergeJoin"}


def test_job_does_not_broadcast_signatures(spark, odd_docs, tmp_path, signature_joins):
    odd_docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    jobs.report_near_duplicates(spark, str(tmp_path))
    assert signature_joins() == {"SortMergeJoin"}


def test_clustering_does_not_broadcast_fingerprints(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.collect()
        df.explain()
        return materialize(df)

    rows = [(1, 0, 0b111111), (2, 0, 0b111), (3, 0, 0), (4, 0, -1)]
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, variant long, fingerprint long"
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)
    monkeypatch.setattr(graphs, "materialize", explain_and_materialize)
    clusters_df = explain_and_materialize(find_near_duplicates(fingerprints_df))
    assert dict(clusters_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
    }
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {"SortMergeJoin"}


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    rows = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_clusters(rows)
    ]
    assert to_sorted_tuples(
        jobs.report_near_duplicates(spark, sample_dir).drop("kept")
    ) == to_sorted_tuples(expected)
