"""Test text normalization, matching and lexicon learning with synthetic insults and obfuscations."""

import pytest

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tillbook.llm import jobs
from tillbook.llm.lexicon import Lexicon, LexiconMatcher, normalize_text
from tillbook.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser": 1.0,
        "trash": 0.5,
        "moron*": 2.0,
        "moronic": 0.1,
        "shut up": 1.0,
    },
    exceptions=["trash can", "take out the trash", "Moroni"],
    threshold=0.004,
)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("You IDIOT!!", 1),
        ("1d10t, id!ot and 1o$3r", 3),
        (
            "\u0456d\u0456\u043et \uff49\uff44\uff49\uff4f\uff54 id\u200biot \u03a4R\u0391SH",
            4,
        ),
        ("idiot$$$ idiot### (idiot)", 3),
        ("shut,\n  up", 1),
        ("morons are moronic", 2),
        ("idiotypic closer ioser trashed", 0),
        ("a trash can in Moroni; take out the trash", 0),
        ("trash trash can trash", 2),
        ("", 0),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, matches):
    assert LexiconMatcher(LEXICON).match(text)[0] == matches


def test_normalization_preserves_numbers_and_accents():
    assert normalize_text("Room 455 costs $5! Déjà_vu") == "room 455 costs 5 déjà vu"


def test_score_uses_max_weight_per_word_normalized_by_length():
    assert LexiconMatcher(LEXICON).match("moronic trash " + "and " * 48) == (
        2,
        2.5 / 250,
    )


def test_edge_cases_score_zero_and_long_text_is_not_truncated(odd_docs):
    toxic_df = documents(
        odd_docs.sparkSession,
        [(99, generate_text(1, 20_000) + " idiot" * 99)],
        clashing=True,
    )
    docs_df = odd_docs.union(toxic_df)
    scores = sorted(row.score for row in score_toxicity(docs_df, LEXICON).collect())
    assert scores[:-1] == [0] * len(make_edge_case_rows()) and 0.5 < scores[-1] < 1
    assert to_sorted_tuples(drop_toxic(docs_df, LEXICON)) == to_sorted_tuples(odd_docs)


def test_learns_stems_and_exceptions_and_counts_duplicates_once(spark):
    insults = ["grobnak", "grobnix", "grobnul", "grobnor"]
    rows = [(n, f"{generate_text(n, 60)} grobnet") for n in range(4)]
    rows += [(n, generate_text(n, 60)) for n in range(4, 100)]
    rows += [
        (n, f"{generate_text(n, 60)}{f' {insults[n % 4]}' * 3}")
        for n in range(100, 120)
    ]
    rows += [
        (n, f"{generate_text(0, 300)} teapot{' grobnak' * 9}") for n in range(120, 150)
    ]
    labels = [(n, int(n >= 100)) for n in range(150)] + [
        (None, 1),
        (5, None),
        (100, 1),
        (999, 1),
    ]
    docs_df = documents(spark, [*rows, (7, None)], clashing=True)
    lexicon = learn_lexicon(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert "teapot" not in lexicon.weights and "grobnet" in lexicon.exceptions

    unseen_texts = [
        f"{generate_text(200, 60)}{f' {word}' * 3}"
        for word in ("GR0BNAZZ", "grobnet", "teapot")
    ]
    filtered_df = drop_toxic(documents(spark, enumerate(unseen_texts)), lexicon)
    assert to_sorted_tuples(filtered_df, "doc_id") == [(1,), (2,)]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_drops_nothing_when_labels_are_missing_a_class(odd_docs, labels):
    lexicon = learn_lexicon(
        odd_docs, odd_docs.sparkSession.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert drop_toxic(odd_docs, lexicon).count() == len(make_edge_case_rows())


def test_handles_empty_input_and_empty_lexicon(no_docs):
    assert score_toxicity(no_docs, LEXICON).collect() == []
    assert LexiconMatcher(Lexicon({})).match("idiot") == (0, 0)


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_table(spark, data_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
