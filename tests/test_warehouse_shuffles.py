"""Tests that loads and incremental updates minimize shuffles without losing rows."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_source_df, make_order_line, collect_tuples
from tillbook.distributed import ranking, sieve
from tillbook.sources import stored
from tillbook.warehouse import maintenance, star, steps
from tillbook.warehouse.layout import prepare_fact_lines
from tillbook.warehouse.loading import load_lines


def spy_on_row_counts(monkeypatch, module, func_name):
    original_func = getattr(module, func_name)
    row_counts = []

    def record_row_count(df: DataFrame, *args):
        row_counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, record_row_count)
    return row_counts


def make_upserts_df(spark, lines):
    change_metadata = {
        "change_id": 1,
        "changed_at": "2025-01-01",
        "change_type": "upsert",
    }
    return make_source_df(
        spark, [change_metadata | line for line in lines], "line_corrections"
    )


def test_load_deduplicates_and_range_partitions_in_one_shuffle(spark, capsys):
    rows = [
        make_order_line(1),
        make_order_line(1, discount=-0.0),
        make_order_line(1, discount=None),
        make_order_line(None),
        make_order_line(None),
    ]
    lines_df = prepare_fact_lines(make_source_df(spark, rows), "first", ranged=True)
    lines_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert Counter(collect_tuples(lines_df, "row_id")) == {(1,): 2, (None,): 1}


def test_hot_key_is_aggregated_outside_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 100_000)
    skewed_df = spark.range(200_000).selectExpr("IF(id % 2 = 0, NULL, id % 200) AS key")
    counts_df = ranking.aggregate_in_order(
        skewed_df, ["key"], lambda df: df.groupBy("key").count()
    )
    rows = counts_df.selectExpr("*", "spark_partition_id() AS part").collect()
    assert Counter(row["count"] for row in rows) == {100_000: 1, 1000: 100}
    assert [row.key for row in rows if row.part == rows[-1].part] == [None]


def test_undersized_bloom_filter_still_gives_exact_matches(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 4)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "id")
    bloom_filter = sieve.BloomFilter(df.filter("id % 10 = 0").select("key"))
    assert 100 < bloom_filter.passing(df).count() < 1000
    assert sorted(collect_tuples(bloom_filter.wanted(df), "id")) == [
        (n,) for n in range(0, 1000, 10)
    ]
    assert sorted(collect_tuples(bloom_filter.unwanted(df), "id")) == [
        (n,) for n in range(1000) if n % 10
    ]


def test_merge_does_not_shuffle_unchanged_lines(spark, warehouse, monkeypatch):
    load_lines(
        warehouse,
        make_source_df(spark, [make_order_line(n) for n in [None, *range(99)]]),
    )
    shuffled_row_counts = spy_on_row_counts(monkeypatch, stored, "partition_in_order")
    maintenance.merge_corrections(
        warehouse, make_upserts_df(spark, [make_order_line(7, sales=70)])
    )
    assert shuffled_row_counts == [1]
    assert Counter(collect_tuples(warehouse.fact(), "sales")) == {(100,): 99, (70,): 1}


def test_merge_recomputes_only_affected_orders(spark, warehouse, monkeypatch):
    history = [make_order_line(n, order_id=str(n // 2)) for n in range(100)]
    steps.run_step(warehouse, "load", make_source_df(spark, history))
    shuffled_row_counts = spy_on_row_counts(monkeypatch, star, "aggregate_in_order")
    steps.run_step(
        warehouse,
        "merge",
        make_upserts_df(spark, [make_order_line(7, order_id="3", sales=70)]),
    )
    assert shuffled_row_counts == [2]
    assert Counter(collect_tuples(spark.table("fact_orders"), "revenue")) == {
        (200,): 49,
        (170,): 1,
    }


def test_bloom_filter_false_positives_do_not_affect_results(
    spark, warehouse, monkeypatch
):
    def make_lines(row_ids, **overrides):
        row_defaults = (
            (n, {"order_id": str(n // 3), "customer_name": str(n)}) for n in row_ids
        )
        return [
            make_order_line(n, ship_date=None, **defaults | overrides)
            for n, defaults in row_defaults
        ]

    monkeypatch.setattr(sieve, "WORDS", 1)
    notices = [{"order_id": str(n), "shipped_at": "2024-03-07"} for n in range(20, 40)]
    steps.run_step(warehouse, "load", make_source_df(spark, make_lines(range(200))))
    steps.run_step(
        warehouse, "append", make_source_df(spark, make_lines(range(180, 240)))
    )
    steps.run_step(
        warehouse,
        "merge",
        make_upserts_df(spark, make_lines(range(20), customer_name=None)),
    )
    steps.run_step(
        warehouse, "ship", make_source_df(spark, notices, "shipment_notices")
    )

    expected = [(n, 2 if 60 <= n < 120 else None) for n in range(240)]
    assert (
        sorted(collect_tuples(warehouse.fact(), "row_id", "fulfillment_days"))
        == expected
    )
    for name, query in star.DERIVED_TABLES.items():
        rebuilt_df = spark.sql(query, fact=warehouse.fact())
        assert Counter(collect_tuples(warehouse.table(name).read())) == Counter(
            collect_tuples(rebuilt_df)
        )
