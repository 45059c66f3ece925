"""DuckDB parity tests for jobs with a SQL equivalent, and end-to-end pipeline tests."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillbook.llm import jobs
from tillbook.workspace import materialize


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_copies, jobs.EXACT_COPIES_SQL),
        (jobs.url_verdicts, jobs.URL_VERDICTS_SQL),
    ],
    ids=["exact_copies", "url_verdicts"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    assert_tables_equal(job(spark, sample_dir).toArrow(), pa.table(connection.sql(sql)))


def write_corpus(docs, labels, folder):
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = docs.sparkSession.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n, 80) for n in range(60)}
    # "grobnak" is a synthetic toxic term.
    texts |= {n: f"{generate_text(n, 80)} grobnak grobnak" for n in range(60, 76)}
    texts |= {
        80: texts[1].replace("k", "K"),
        81: generate_text(81, 3000),
        82: generate_text(81, 3000) + " more",
    }
    rows = [(n, text, "en", f"source {n % 4}") for n, text in texts.items()]
    labels = [(n, int(n >= 60)) for n in range(72)]
    data_dir = write_corpus(documents(spark, rows, clashing=True), labels, tmp_path)

    stage_dfs = [jobs.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    *filtered, mixed, encoded = (df.collect() for df in stage_dfs)
    ids_by_stage = [{row.doc_id for row in stage_rows} for stage_rows in filtered]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [set(range(60, 76)), {1}, {82}]

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (filtered[-1], mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip for row in encoded)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    data_dir = write_corpus(documents(spark, rows, clashing=True), [], tmp_path)
    round_trip_df = corpus_pipeline.run(spark, data_dir).select("round_trip").distinct()
    assert to_sorted_tuples(round_trip_df) == [(True,)] * bool(rows)


def test_invalid_utf8_does_not_crash_python_workers(spark, tmp_path):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = documents(spark, [(1,)]).withColumn("text", F.expr("string(X'61FF62')"))
    data_dir = write_corpus(docs, [(1, 0)], tmp_path)
    for job in (jobs.store_token_ids, jobs.piece_segmentations, jobs.toxicity_scores):
        assert len(job(spark, data_dir).collect()) == 1
