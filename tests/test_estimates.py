"""Test sketch estimates and samples against exact results computed by DuckDB."""

from math import ceil, sqrt

import numpy as np
import pytest

from tests.builders import make_fact_df, make_source_df, make_order_line, collect_tuples
from tests.comparison import build_expected_fact_table, query
from tillbook.operators.orders import sample_orders
from tillbook.operators.sketches import column_profile, frequent_products
from tillbook.plans import products, publishing, quality, revenue
from tillbook.sources.csv_files import read_export
from tillbook.warehouse.exports import export_order_sample


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def lines(data_dir):
    return build_expected_fact_table(data_dir)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_period_estimates_are_within_five_percent(spark, data_dir, lines):
    dated_lines = lines.dropna(subset="order_ym").fillna({"region": "?"})
    expected = {
        (region, period): (
            pytest.approx(group.sales.sum()),
            approx_count(group.order_id.nunique()),
            approx_count(group.customer_name.nunique()),
        )
        for periods in (dated_lines.order_ym, dated_lines.order_ym.str[:4], "all")
        for (region, period), group in dated_lines.assign(period=periods).groupby(
            ["region", "period"]
        )
    }
    actual = collect_tuples(
        revenue.approx_orders_and_customers(spark, data_dir).fillna("?")
    )
    assert {row[:2]: row[2:] for row in actual} == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir, lines):
    groups = lines.assign(margin=lines.profit / lines.sales).groupby(
        lines.sub_category.fillna("?")
    )
    actual = collect_tuples(revenue.approx_line_quantiles(spark, data_dir).fillna("?"))
    assert len(actual) == 10 * groups.ngroups
    for sub_category, measure, percentile, count, estimate in actual:
        values = np.sort(groups.get_group(sub_category)[measure])
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.005 * count + 1


def test_frequent_products_have_full_recall_and_bounded_error(spark, data_dir, lines):
    counts = lines.groupby(["order_year", "product_name"]).size()
    shares = counts / counts.groupby("order_year").transform("sum")
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(products.approx_frequent_products(spark, data_dir))
    }
    assert (
        set(shares.index[shares >= 0.002])
        <= set(actual)
        <= set(shares.index[shares >= 0.001])
    )
    for (year, product), (year_line_count, estimate) in actual.items():
        assert year_line_count == counts[year].sum()
        assert abs(estimate - counts[year, product]) <= 0.0005 * year_line_count


def test_frequent_products_stay_accurate_beyond_sketch_capacity(spark):
    product_expr = "IF(id % 500 = 0, 'edge', IF(id % 1100 = 1, 'rare', string(id)))"
    fact_df = spark.range(400_000).selectExpr(
        "2024 AS order_year", f"{product_expr} AS product_name"
    )
    actual = collect_tuples(frequent_products(fact_df), "product_name", "approx_lines")
    assert actual == [("edge", pytest.approx(800, abs=200))]


def test_column_profile_matches_exact_counts(spark, data_dir):
    raw_pdf = query(data_dir, "FROM order_lines").to_pandas()
    actual = collect_tuples(
        quality.approx_column_profile(spark, data_dir).drop("max_length")
    )
    assert actual == [
        (c, len(raw_pdf), raw_pdf[c].isna().sum(), approx_count(raw_pdf[c].nunique()))
        for c in raw_pdf
    ]


def test_column_profile_counts_empty_strings_and_code_points(spark):
    cities = ["", None, "\N{PACKAGE}" * 3]
    raw_df = make_source_df(
        spark, [make_order_line(1, city=city, discount=float("nan")) for city in cities]
    )
    profile = collect_tuples(column_profile(raw_df.select("city", "discount")))
    assert profile == [("city", 3, 1, 3, 2), ("discount", 3, 3, None, 0)]


def test_sample_has_exact_stratum_sizes_and_estimates_total_revenue(
    spark, data_dir, lines
):
    orders = (
        lines.fillna({"order_ym": "undated"})
        .groupby("order_id")
        .agg(order_ym=("order_ym", "min"), revenue=("sales", "sum"))
    )
    sample = (
        publishing.sample_orders_for_bi(spark, data_dir).fillna("undated").toPandas()
    )
    stratum_sizes = orders.order_ym.value_counts().to_dict()
    assert sample.order_ym.value_counts().to_dict() == {
        m: ceil(n / 20) for m, n in stratum_sizes.items()
    }
    assert sample.groupby("order_ym").weight.sum().to_dict() == pytest.approx(
        stratum_sizes
    )
    assert list(sample.revenue) == pytest.approx(list(orders.revenue[sample.order_id]))
    error = (sample.weight * sample.revenue).sum() - orders.revenue.sum()
    assert abs(error) <= 5 * sqrt(19 * (orders.revenue**2).sum())


def test_sample_is_deterministic_and_exports_complete_orders(
    spark, uncoalesced, tmp_path
):
    rows = [make_order_line(n, order_id=f"ORD-{n // 2}") for n in range(100)]
    rows += [
        make_order_line(n, order_id=f"Q{n // 2}", order_date=f"2023-0{n // 2}-01")
        for n in range(2, 12)
    ]
    sample_df = export_order_sample(
        make_source_df(spark, rows * 2), str(tmp_path / "sample")
    )
    rerun_df = sample_orders(make_fact_df(uncoalesced, reversed(rows)))
    assert sorted(collect_tuples(sample_df)) == sorted(collect_tuples(rerun_df))

    exported_df = read_export(spark, str(tmp_path / "sample")).selectExpr(
        "order_id", "double(weight)"
    )
    assert sorted(collect_tuples(exported_df)) == sorted(
        collect_tuples(sample_df, "order_id", "weight") * 2
    )
