"""Tests for repeated passage removal against brute force, and the k-way merge against a full sort."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillbook.llm import jobs, sorted_runs
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.sorted_runs import common_prefix, front_code, merge_runs


def expected_removals(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    windows = (
        text[n : n + length] for _, text in texts for n in range(len(text) - length + 1)
    )
    counts = Counter(windows)
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        retained_bytes = bytes(byte for byte, masked in zip(text, mask) if not masked)
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", mask)
        ], retained_bytes


def assert_passages_removed(docs, rows, length=200, **kwargs):
    result_rows = remove_repeated_passages(docs, length, **kwargs).collect()
    actual = (
        (doc_id, size, list(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in result_rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected_removals(rows, length))


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_passages_removed(odd_docs, make_edge_case_rows())


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=600))
    exact = passage[:200]
    short = passage[200:399]
    split = passage[400:]
    texts = [
        f"<{exact}>",
        exact,
        f"<{short}>",
        f"[{short}]",
        split,
        split[:99],
        split[99:],
    ]
    result_df = remove_repeated_passages(documents(spark, enumerate(texts))).filter(
        "size(spans) > 0"
    )
    assert to_sorted_tuples(result_df, "doc_id", "kept") == [(0, b"<>"), (1, b"")]


@pytest.mark.parametrize(
    ("length", "per_bucket"), [(1, 999), (5, 999), (14, 9999), (14, 150), (30, 99)]
)
def test_binary_alphabet_texts_match_brute_force(uncoalesced, length, per_bucket):
    rng = random.Random(length)
    patterns = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(40)]
    texts = (
        "".join(rng.choices(patterns, k=rng.randrange(9))) + chr(200 + n)
        for n in range(99)
    )
    rows = list(enumerate(texts))
    docs = documents(uncoalesced, rows)
    assert_passages_removed(docs, rows, length, suffixes_per_bucket=per_bucket)


@pytest.mark.parametrize("per_bucket", [20, 9999], ids=["hot", "not hot"])
def test_removes_overlapping_substrings_of_shared_passage(uncoalesced, per_bucket):
    rng = random.Random(4)
    passage = generate_text(0, 90)
    substrings = (
        passage[start : start + rng.randint(150, 260)]
        for start in rng.choices(range(350), k=90)
    )
    rows = [
        (n, generate_text(n, 9) + substring + generate_text(-n, 9))
        for n, substring in enumerate(substrings, 1)
    ]
    assert_passages_removed(
        documents(uncoalesced, rows), rows, suffixes_per_bucket=per_bucket
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    removals = expected_removals(
        jobs.read_table(spark, data_dir, "documents").collect(), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in removals
    ]
    assert to_sorted_tuples(
        jobs.report_repeated_passages(spark, data_dir)
    ) == to_sorted_tuples(expected)


def run_of(strings):
    strings = sorted(strings)
    return iter(
        [
            (prefix_length, s, None)
            for (prefix_length, _), s in zip(front_code(strings), strings)
        ]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.text("\0ab", max_size=6).map(str.encode)), max_size=7))
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert [item[:2] for item in merge_runs(list(map(run_of, runs)))] == list(
        zip(prefix_lengths, strings)
    )


def test_merge_scans_common_prefix_only_once_per_run(monkeypatch):
    runs = [
        run_of(b"p" * 1000 + b"%03d" % n for n in range(start, 400, 8))
        for start in range(8)
    ]
    compared_lengths = []

    def common_prefix_spy(first, second, known_length):
        compared_lengths.append(min(len(first), len(second)) - known_length)
        return common_prefix(first, second, known_length)

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(runs))) == 400
    assert sum(length > 3 for length in compared_lengths) == len(runs) - 1
