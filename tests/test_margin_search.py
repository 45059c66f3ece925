"""Test that margin change attribution scores every product's slices without materializing them."""

from datetime import date

import pytest

from tests.builders import make_fact_df, make_order_line, collect_tuples, write_tables
from tillbook.models import margin_change
from tillbook.plans import predictions
from tillbook.workspace import materialize

INJECTED_ANOMALY = (
    "region = South and product_name = P7",
    "cost",
    pytest.approx(-60 * 9 / 416),
)


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each intermediate table that the search materializes."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(margin_change, "materialize", materialize_and_count)
    return row_counts


def make_order_lines_for_year(year, changed=False):
    region_products = [
        (region, f"P{n}")
        for region in ("North", "South")
        for n in [*range(200), *[7] * 8]
    ]
    rows = [
        make_order_line(
            n, order_date=date(year, 1, 1), region=region, product_name=product
        )
        | {"profit": -40 if changed and (region, product) == ("South", "P7") else 20}
        for n, (region, product) in enumerate(region_products)
    ]
    if changed:
        # Raise profit on two lines so that neither region nor product alone explains the drop as well.
        for region_product in (("North", "P7"), ("South", "P8")):
            rows[region_products.index(region_product)]["profit"] = 30
    return rows


def test_intermediate_tables_do_not_exceed_input_row_count(spark, stored_rows):
    rows = make_order_lines_for_year(2024) + make_order_lines_for_year(
        2025, changed=True
    )
    result_df = margin_change.explain_margin_change(
        make_fact_df(spark, rows), date(2025, 1, 1), n=2
    )
    assert (
        collect_tuples(result_df, "slice", "effect", "contribution_pts")[0]
        == INJECTED_ANOMALY
    )
    assert max(stored_rows) == len(rows)


def test_explain_later_margins_does_not_materialize_product_slices(
    spark, tmp_path, stored_rows
):
    baseline_rows = make_order_lines_for_year(2025)
    later_rows = make_order_lines_for_year(2026, changed=True)
    data_dir = write_tables(tmp_path, order_lines=baseline_rows, later_lines=later_rows)
    result_df = predictions.explain_later_margins(spark, data_dir)
    assert (
        collect_tuples(result_df, "slice", "effect", "contribution_pts")[0]
        == INJECTED_ANOMALY
    )
    assert max(stored_rows) == len(baseline_rows + later_rows)


def test_explain_later_margins_does_not_materialize_product_aggregates(
    spark, tmp_path, stored_rows
):
    baseline_rows = make_order_lines_for_year(2025)
    later_rows = make_order_lines_for_year(2026, changed=True)
    data_dir = write_tables(tmp_path, order_lines=baseline_rows, later_lines=later_rows)
    predictions.explain_later_margins(spark, data_dir)
    assert [count for count in stored_rows if count >= 200] == [
        len(baseline_rows + later_rows)
    ]


def test_medians_and_sums_share_a_single_shuffle(spark, capsys):
    lines_df = margin_change._flag_period(
        make_fact_df(spark, make_order_lines_for_year(2024)), date(2025, 1, 1)
    )
    margin_change._aggregate_by_product(lines_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_skewed_products_are_aggregated_separately_with_same_result(
    spark, monkeypatch, capsys
):
    rows = make_order_lines_for_year(2024) + make_order_lines_for_year(
        2025, changed=True
    )
    rows += [make_order_line(n, product_name=None, sales=90 + n) for n in range(30)]
    rows += [
        make_order_line(1, product_name=product, sales=1000) for product in ("P7", "P9")
    ]
    fact_df = make_fact_df(spark, rows)
    cutoff = date(2025, 1, 1)
    expected = collect_tuples(margin_change.explain_margin_change(fact_df, cutoff, n=1))
    monkeypatch.setattr(margin_change, "LINES_PER_TASK", 25)
    actual = collect_tuples(margin_change.explain_margin_change(fact_df, cutoff, n=1))
    assert actual == [pytest.approx(row) for row in expected]

    product_totals_df = margin_change._aggregate_by_product(
        margin_change._flag_period(fact_df, cutoff)
    )
    with margin_change._cached(product_totals_df) as cached_df:
        cached_df.groupBy("product_name").count().explain()
        assert cached_df.groupBy("product_name").count().count() == 201
    downstream_plan, _, cached_plan = capsys.readouterr().out.partition(
        "InMemoryRelation"
    )
    assert "Union" in cached_plan and "Exchange" not in downstream_plan
