"""Tests for quality metrics against a Python reference, and for filtering low-quality text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillbook.llm import jobs
from tillbook.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)

BASE_METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
GERMAN_STOPWORDS = ("der", "die", "und", "zu", "ist")


def expected_base_metrics(doc_id, text, *_):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    unique_words = [f"w{n}" for n in range(50)]
    rows = [
        *make_edge_case_rows(),
        (20, "a #\n \n \na #\na # \n\na #\r\n<b>&\na #"),
        (21, " ".join(unique_words)),
        (22, " ".join(unique_words[1:])),
        (23, " ".join(["x"] * 50 + unique_words)),
        (24, " ".join(["x"] * 51 + unique_words)),
    ]
    actual = evaluate_quality(documents(spark, rows, clashing=True)).collect()
    expected = [expected_base_metrics(*row) for row in rows]
    assert to_sorted_tuples(
        map(row.__getitem__, BASE_METRIC_COLUMNS) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row[-1] for row in expected[-4:]] == [False, True, False, True]
    assert all(row.kept is False for row in actual if row.base_failed)


def test_drops_low_quality_text_and_keeps_prose_regardless_of_language_label(spark):
    clean_rows = [(n, generate_text(n, 60 + 9 * n), "en") for n in range(30)]
    clean_rows += [
        (n, generate_text(n, 200, GERMAN_STOPWORDS), "de") for n in range(30, 45)
    ]
    clean_rows += [
        (n, generate_text(n, 900, GERMAN_STOPWORDS), lang)
        for n, lang in enumerate(["en", None], 45)
    ]
    # Synthetic low-quality texts: all caps, a navigation menu, numbers, and a list with no stopwords.
    low_quality_texts = [
        generate_text(50, 200).upper(),
        generate_text(51, 200).replace(" ", " | "),
        " ".join(str(n * n) for n in range(200)),
        generate_text(
            52,
            400,
            [f"x{chr(97 + a)}{chr(97 + b)}" for a in range(26) for b in range(26)],
        ),
    ]
    docs = documents(
        spark,
        clean_rows + [(n, text, "en") for n, text in enumerate(low_quality_texts, 100)],
    )
    assert to_sorted_tuples(
        evaluate_quality(docs).where("NOT kept"), "doc_id", "base_failed"
    ) == [(n, False) for n in range(100, 104)]


def test_distances_are_null_for_short_texts_or_missing_profiles(spark, no_docs):
    docs = documents(
        spark,
        [(1, " ".join(map(str, range(50))), "en"), (2, generate_text(1, 99), "en")],
    )
    columns = ("doc_id", "char_distance", "word_distance", "kept")
    assert to_sorted_tuples(evaluate_quality(docs), *columns)[0] == (
        1,
        None,
        None,
        True,
    )
    no_profile_df = evaluate_quality(docs, build_language_profiles(no_docs))
    assert to_sorted_tuples(no_profile_df, *columns)[1] == (2, None, None, True)


def test_oversized_word_is_counted_but_excluded_from_common_words(spark):
    profiles_df = build_language_profiles(
        documents(spark, [(1, f"to be, {'a' * 99_999} To", "en")])
    )
    assert to_sorted_tuples(profiles_df, "common_words", "word_counts") == [
        (["to", "be"], [2, 1, 1])
    ]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(*map(F.lit, p)) for p in pairs)
    )
    assert list(distances_df.first()) == [0, 1, pytest.approx(0.557923, abs=1e-6), None]


def test_empty_input_returns_no_rows(no_docs):
    assert evaluate_quality(no_docs).collect() == []


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    results_pdf = jobs.report_quality(spark, sample_dir).toPandas()
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    actual = results_pdf[list(BASE_METRIC_COLUMNS)].itertuples(index=False)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        expected_base_metrics(*row) for row in docs
    )
    labels_pdf = jobs.read_table(spark, sample_dir, "labels").toPandas()
    joined_pdf = results_pdf[~results_pdf.base_failed].merge(labels_pdf)
    assert (joined_pdf.kept == joined_pdf.quality).mean() > 0.98
