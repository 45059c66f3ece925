"""Tests for exact deduplication against a reference implementation that groups by full text."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows
from tillbook.llm import exact_copies
from tillbook.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected_dedup_results(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    results = []
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text).hexdigest()
        results += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    return to_sorted_tuples(results)


def test_groups_edge_case_rows_by_text(odd_docs):
    assert to_sorted_tuples(
        find_exact_duplicates(odd_docs), *COLUMNS
    ) == expected_dedup_results(make_edge_case_rows())


@pytest.mark.parametrize("copies_per_salt", [2, 1000], ids=["salted", "unsalted"])
def test_distinguishes_texts_with_shared_blocks(
    uncoalesced, monkeypatch, copies_per_salt
):
    monkeypatch.setattr(exact_copies, "COPIES_PER_SALT", copies_per_salt)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["ab", "AB", "é", "É"], k=rng.randrange(7)))
        for _ in range(300)
    ]
    rows = list(enumerate(texts + ["a" * length for length in range(14)]))
    result_df = find_exact_duplicates(documents(uncoalesced, rows), block_bytes=2)
    assert to_sorted_tuples(result_df, *COLUMNS) == expected_dedup_results(rows)


def test_salts_hot_block_across_shuffle_keys(spark):
    columns = ("id AS doc_id", "0 AS variant", "0 AS place", "X'AB' AS block")
    blocks_df = spark.range(3000).selectExpr(*columns)
    group_sizes = [
        row["count"]
        for row in exact_copies._add_shuffle_keys(blocks_df)
        .groupBy("route")
        .count()
        .collect()
    ]
    assert len(group_sizes) == 8 and max(group_sizes) < 500


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [
        (1, "Tie", "en"),
        (1, "tIE", "en"),
        (2, "x", "de"),
        (2, "x", "fr"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "lang") == [
        (1, "en"),
        (2, "de"),
        (4, None),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).count() == 0
