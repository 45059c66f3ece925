"""Test cleaning and KPIs on a 13-row dataset with hand-computed expected results."""

from decimal import Decimal

import pytest

from tests.builders import make_fact_df, make_source_df, make_order_line, collect_tuples
from tillbook.functions.amounts import rounded_ratio
from tillbook.operators import cleaning, dimensions, kpis
from tillbook.operators.measures import measures_by
from tillbook.schema import FACT_COLUMNS, LINE_COLUMNS, LINE_KEY
from tillbook.sources.csv_files import ingest_csv
from tillbook.workspace import materialize

# Synthetic orders with a duplicate, rounding ties, discount band boundaries, nulls and five invalid rows.
ORDERS_CSV = '''\
1,A1,2023-12-31,2024-01-02,First,Ana Ström,Consumer,East,E1,Furniture,Chairs,X,2,0.0,100.00,20.00
1,A1,2023-12-31,2024-01-02,First,Ana Ström,Consumer,East,E1,Furniture,Chairs,X,2.0,0,100,20
2,A1,2023-12-31,2024-01-02,First,Ana Ström,Consumer,East,E1,Furniture,Chairs,X,2,0.0,100.00,20.00
3,A2,2024-02-28,2024-03-05,Standard,Ana Ström,Corporate,West,W1,Tech,Phones,"P, 6""",1,0.15,32,1
4,A3,2024-02-29,2024-02-29,Same Day,Bo Li,Consumer,West,W1,Tech,Phones,Y,3,0.30,210.00,-10.00
5,A4,2024-04-01,2024-03-31,Same Day,Bo Li,Consumer,South,S1,Furniture,Tables,Z,1,0.31,50,-10
6,A5,2024-04-15,,Second,Cy Oh,Home Office,South,S1,Supplies,Paper,Q,5,,18.00,
7,A6,2024-04-20,2024-04-24,Second,,Consumer,East,E1,Supplies,Paper,Q,1,-0.05,40.00,8.00
8,A7,2024-05-01,2024-05-01,Same Day,Di Wu,Consumer,East,E1,Furniture,Chairs,X,1,0.0,0.00,0.00
9,A7,2024-05-01,2024-05-01,Same Day,Di Wu,Consumer,East,E1,Furniture,Chairs,X,0,0.0,10.00,1.00
10,A7,2024-05-01,2024-05-01,Same Day,Di Wu,Consumer,East,E1,Furniture,Chairs,X,1,0.0,NaN,1.00
11,A7,2024-05-01,2024-05-01,Same Day,Di Wu,Consumer,East,E1,Furniture,Chairs,X,,0.0,10.00,1.00
12,A7,2024-05-01,2024-05-01,Same Day,Di Wu,Consumer,East,E1,Furniture,Chairs,X,1,0.0,-5.00,-1.00
'''

EXPECTED_KPIS = {
    kpis.summary: [(550.0, 29.0, 5.27, 6, 91.67, 3)],
    kpis.monthly_trend: [
        ("2023-12", 200, 40),
        ("2024-02", 242, -9),
        ("2024-04", 108, -2),
    ],
    kpis.by_region: [
        ("West", 242, -9, -3.72),
        ("East", 240, 48, 20),
        ("South", 68, -10, -14.71),
    ],
    kpis.by_category: [
        ("Tech", "Phones", 242, -9, 4),
        ("Furniture", "Chairs", 200, 40, 4),
        ("Supplies", "Paper", 58, 8, 6),
        ("Furniture", "Tables", 50, -10, 1),
    ],
    kpis.top_customers: [
        ("Bo Li", "Consumer", 260, -20, 2),
        ("Ana Ström", "Consumer", 200, 40, 1),
        (None, "Consumer", 40, 8, 1),
        ("Ana Ström", "Corporate", 32, 1, 1),
        ("Cy Oh", "Home Office", 18, 0, 1),
    ],
    kpis.segment_mix: [
        ("Consumer", 500, 90.9),
        ("Corporate", 32, 5.8),
        ("Home Office", 18, 3.3),
    ],
    kpis.discount_impact: [
        ("No discount", 13.33, 218, 3),
        ("Medium (16-30%)", -4.76, 210, 1),
        ("Low (<=15%)", 11.56, 72, 2),
        ("High (>30%)", -20, 50, 1),
    ],
    kpis.fulfillment_by_ship_mode: [
        ("Same Day", -0.5, 2),
        ("First", 2, 2),
        ("Second", 4, 2),
        ("Standard", 6, 1),
    ],
    kpis.region_revenue_index: [
        ("West", 242, 100),
        ("East", 240, 99),
        ("South", 68, 28),
    ],
    kpis.reporting_period: [("2023-12", "2024-04", 3, 6)],
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("delivery") / "orders.csv"
    path.write_text(",".join(LINE_COLUMNS) + "\n" + ORDERS_CSV, encoding="utf-8")
    return materialize(ingest_csv(spark, str(path)))


@pytest.fixture(scope="module")
def fact(raw):
    return materialize(cleaning.build_fact(raw))


@pytest.mark.parametrize("kpi", EXPECTED_KPIS, ids=lambda kpi: kpi.__name__)
def test_kpi_rows_and_order(fact, kpi):
    assert collect_tuples(kpi(fact)) == EXPECTED_KPIS[kpi]


def test_derived_columns(fact):
    assert tuple(fact.columns) == FACT_COLUMNS
    assert sorted(
        collect_tuples(
            fact, "row_id", "profit_margin", "fulfillment_days", "order_quarter"
        )
    ) == [
        (1, 0.2, 2, "Q4"),
        (2, 0.2, 2, "Q4"),
        (3, 0.0312, 6, "Q1"),
        (4, -0.0476, 0, "Q1"),
        (5, -0.2, -1, "Q2"),
        (6, 0.0, None, "Q2"),
        (7, 0.2, 4, "Q2"),
    ]


def test_audit_counts_duplicates_and_invalid_rows_together(raw):
    assert collect_tuples(cleaning.load_audit(raw)) == [(13, 7, 6)]


def test_loss_lines_break_ties_on_remaining_columns(fact):
    assert collect_tuples(kpis.loss_lines(fact), "order_id") == [("A3",), ("A4",)]
    assert collect_tuples(kpis.loss_lines(fact, n=1), "order_id") == [("A3",)]


def test_dimension_row_counts(fact):
    builders = (dimensions.dim_product, dimensions.dim_customer, dimensions.dim_date)
    assert [build_dimension(fact).count() for build_dimension in builders] == [5, 6, 6]


def test_measures_with_filter(fact):
    result_df = measures_by(fact, ["segment"], where="region = 'East'")
    assert collect_tuples(result_df) == [("Consumer", 240, 48, 0.2)]


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        ("1.005", "1", 1.01),
        ("-1.005", "1", -1.01),
        ("1004999.9", "1000000", 1.0),
        ("1", "0", None),
    ],
)
def test_ratio_rounds_exactly_once(spark, numerator, denominator, expected):
    ratio_expr = rounded_ratio(f"{numerator}BD", f"{denominator}BD", 2)
    assert spark.sql(f"SELECT {ratio_expr}").first()[0] == expected


def test_deduplication_treats_null_and_zero_as_distinct(spark):
    discounts = (None, float("nan"), 0.0, -0.0)
    rows = [make_order_line(1, discount=discount) for discount in discounts]
    assert collect_tuples(make_fact_df(spark, rows), "discount") == [(0.0,), (0.0,)]
    assert collect_tuples(
        cleaning.build_fact_columns(make_source_df(spark, rows), "discount")
    ) == [(0.0,), (0.0,)]


def test_double_amounts_are_cast_to_decimal_and_nan_is_invalid(spark):
    raw_df = make_source_df(spark, [make_order_line(1), make_order_line(2)]).selectExpr(
        "* EXCEPT (sales)", "IF(row_id = 1, 0.1D + 0.2D, double('NaN')) AS sales"
    )
    assert collect_tuples(cleaning.build_fact(raw_df), "sales") == [(Decimal("0.3"),)]


def test_fingerprint_distinguishes_values_shifted_across_columns(spark):
    locations = [("a", None), (None, "a"), ("ab", "c"), ("a", "bc")]
    locations += [("", None), (None, ""), (None, None)]
    raw_df = make_source_df(
        spark,
        [make_order_line(1, region=region, city=city) for region, city in locations],
    )
    assert len(set(collect_tuples(cleaning.add_line_key(raw_df), *LINE_KEY))) == len(
        locations
    )


def test_fingerprint_ignores_column_order_and_extra_null_columns(spark):
    raw_df = make_source_df(spark, [make_order_line(1)])
    reordered_df = raw_df.selectExpr("string(NULL) AS memo", *reversed(raw_df.columns))
    keys = [
        collect_tuples(cleaning.add_line_key(df), *LINE_KEY)
        for df in (raw_df, reordered_df)
    ]
    assert keys[0] == keys[1]
