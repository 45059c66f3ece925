"""Test reports on small inputs against hand-computed expected results."""

from datetime import date, timedelta

import pytest
from pytest import approx

from tests.builders import make_fact_df, make_order_line, collect_tuples, write_tables
from tillbook.operators.quality import delivery_drift
from tillbook.plans import (
    customers,
    products,
    publishing,
    quality,
    revenue,
    shipping,
    updates,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_job(job, lines=(), **tables):
        order_lines = [
            make_order_line(row_id, **overrides)
            for row_id, overrides in enumerate(lines)
        ]
        return job(spark, write_tables(tmp_path, order_lines=order_lines, **tables))

    return run_job


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def date_from_offset(days):
    return date(2024, 1, 1) + timedelta(days)


def test_pareto_class_uses_cumulative_share_of_preceding_customers(report):
    lines = table(
        "customer_name sales", ("D", 80), ("C", 10), ("B", 5), ("A", 5), (None, 900)
    )
    assert sorted(collect_tuples(report(customers.customer_pareto, lines))) == [
        ("A", 5, 3, 0.95, "B"),
        ("B", 5, 4, 1.0, "C"),
        ("C", 10, 2, 0.9, "B"),
        ("D", 80, 1, 0.8, "A"),
    ]


def test_tied_customers_get_the_same_rfm_score(report):
    lines = table(
        "customer_name order_id order_date sales",
        ("A", "1", "2025-12-31", 10),
        ("B", "2", "2025-12-31", 10),
        ("C", "3", "2025-12-01", 10),
        ("D", None, "2025-11-01", 5),
        ("E", "4", "2025-10-01", 10),
        ("E", "5", "2025-12-01", 10),
        ("E", "6", "2026-01-01", 99),
    )
    assert sorted(collect_tuples(report(customers.customer_rfm, lines))) == [
        ("A", 1, 1, 10, 4, 2, 2),
        ("B", 1, 1, 10, 4, 2, 2),
        ("C", 31, 1, 10, 2, 2, 2),
        ("D", 61, 0, 5, 1, 1, 1),
        ("E", 31, 2, 20, 2, 5, 5),
    ]


CUSTOMER_PURCHASES = table(
    "customer_name order_date sales",
    ("A", "2023-12-31", 10),
    ("B", "2023-12-01", 30),
    ("A", "2024-01-01", 20),
    ("B", "2024-03-01", 40),
    ("C", "2024-03-01", 7),
)


def test_cohort_retention_uses_calendar_months(report):
    assert sorted(
        collect_tuples(report(customers.cohort_retention, CUSTOMER_PURCHASES))
    ) == [
        ("2023-12", 0, 2, 40, 2, 1.0, 20),
        ("2023-12", 1, 1, 20, 2, 0.5, 30),
        ("2023-12", 3, 1, 40, 2, 0.5, 50),
        ("2024-03", 0, 1, 7, 1, 1.0, 7),
    ]


def test_customer_flows_track_lapse_and_reactivation_across_empty_month(report):
    assert sorted(
        collect_tuples(report(customers.monthly_customer_flows, CUSTOMER_PURCHASES))
    ) == [
        ("2023-12", 2, 0, 0, 0, 40, 0),
        ("2024-01", 0, 1, 0, 1, 0, 20),
        ("2024-02", 0, 0, 0, 1, 0, 0),
        ("2024-03", 1, 0, 1, 0, 7, 40),
    ]


def test_customer_is_active_on_day_30_but_not_on_day_31(report):
    lines = table(
        "customer_name order_date",
        ("A", date_from_offset(1)),
        ("A", date_from_offset(1)),
        ("B", date_from_offset(92)),
    )
    result_df = report(customers.rolling_active_customers, lines).drop("region")
    active_counts = {
        as_of: tuple(counts) for as_of, *counts in collect_tuples(result_df)
    }
    assert len(active_counts) == 92
    assert [active_counts[date_from_offset(n)] for n in (30, 31, 90, 91)] == [
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
    ]


def test_location_history_adds_version_on_return_to_previous_city(report):
    purchases = [
        (0, "Y", 5),
        (0, "X", 5),
        (1, "X", 5),
        (2, "Y", 9),
        (2, "X", 5),
        (3, "X", 5),
    ]
    lines = table(
        "order_date city sales",
        *((date_from_offset(n), *rest) for n, *rest in purchases),
    )
    result_df = report(customers.customer_location_history, lines).drop(
        "customer_name", "region"
    )
    expected = [
        (1, "X", date_from_offset(0), date_from_offset(2)),
        (2, "Y", date_from_offset(2), date_from_offset(3)),
        (3, "X", date_from_offset(3), None),
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_growth_is_null_when_comparison_month_is_missing(report):
    monthly_sales = [
        ("2023-03-01", 50),
        ("2023-12-01", 100),
        ("2024-01-01", 150),
        ("2024-03-01", 200),
    ]
    result_df = report(
        revenue.monthly_growth, table("order_date sales", *monthly_sales, (None, 9))
    )
    assert sorted(collect_tuples(result_df.drop("region", "category"))) == [
        ("2023-03", 50, None, None, 50),
        ("2023-12", 100, None, None, 150),
        ("2024-01", 150, 0.5, None, 150),
        ("2024-03", 200, None, 3.0, 350),
    ]


def test_rolling_sums_use_calendar_day_windows(report):
    result_df = report(
        revenue.rolling_daily_trend,
        table("order_date", [date_from_offset(1)], [date_from_offset(30)]),
    )
    trend = {day: tuple(metrics) for _, day, *metrics in collect_tuples(result_df)}
    expected = [(0, 100, 100, 0.2), (0, 0, 100, 0.2), (0, 0, 100, 0.2), (0, 0, 0, None)]
    assert [trend[date_from_offset(n)] for n in (7, 8, 28, 29)] == expected


def test_day_without_orders_can_be_flagged_as_anomaly(report):
    baseline_sales = [
        (date_from_offset(n), 90 + 20 * (n % 2)) for n in [*range(28), 29]
    ]
    result_df = report(
        revenue.daily_revenue_anomalies, table("order_date sales", *baseline_sales)
    )
    stddev = (28 * 10**2 / 27) ** 0.5
    assert collect_tuples(result_df) == [
        ("North", date_from_offset(28), 0, 100, approx(stddev), approx(-100 / stddev))
    ]


def test_seasonality_index_counts_only_days_in_reporting_period(report):
    lines = table("order_date sales", ("2024-01-30", 240), ("2024-03-01", 80))
    result_df = report(revenue.seasonality_index, lines).drop("category")
    assert sorted(collect_tuples(result_df)) == [
        (1, 240, 2, 12),
        (2, 0, 29, 0),
        (3, 80, 1, 8),
    ]


def test_previous_month_rank_includes_products_outside_top_n(report):
    january_rows = [(name, date_from_offset(0)) for name in "ABCDEFG"]
    lines = table("product_name order_date", *january_rows, ("G", date_from_offset(31)))
    result_df = report(products.top_products_by_region_month, lines)
    ranks = sorted(
        collect_tuples(result_df, "product_name", "position", "previous_position")
    )
    assert ranks == [*zip("ABCDE", range(1, 6), [None] * 5), ("G", 1, 7)]


def test_losses_are_attributed_by_discount_band(report):
    lines = table("discount profit", (0.15, -10), (0.15, 0), (0.05 * 3, -30), (None, 5))
    assert sorted(
        collect_tuples(
            report(revenue.loss_drivers, lines).drop("category", "sub_category")
        )
    ) == [
        ("Low (<=15%)", 2, 1, 0.5, 10, 0.25),
        ("Medium (16-30%)", 1, 1, 1.0, 30, 0.75),
        ("No discount", 1, 0, 0, 0, 0),
    ]


def test_discount_cap_recovers_only_the_excess_discount(report):
    lines = table("discount sales", (0.5, 100), (0.2, 80), (1.0, 5), (-0.1, 5))
    result_df = report(revenue.discount_leakage, lines).drop(
        "region", "segment", "category"
    )
    assert collect_tuples(result_df) == [approx((180, 40, 300, 120, 75, 40))]


def test_price_volume_mix_effects_sum_to_revenue_change(report):
    product_sales = [("A", 10, 100), ("B", 10, 300), ("Old", 1, 7)]
    product_sales += [("A", 10, 120), ("B", 20, 600), ("New", 1, 9)]
    dated_sales = [
        (*row, f"{2024 + index // 3}-06-01") for index, row in enumerate(product_sales)
    ]
    lines = table("product_name quantity sales order_date", *dated_sales)
    result_df = report(revenue.price_volume_mix, lines)
    assert collect_tuples(result_df.drop("category")) == [
        approx((322, 20, 200, 100, 9, 7))
    ]


def test_line_is_late_only_after_promised_date(report):
    lines = [
        {"order_date": date_from_offset(1), "ship_date": n and date_from_offset(n)}
        for n in (4, 5, 8, 1, -1, None)
    ]
    ship_terms = [{"ship_mode": "Ground", "promised_days": 3}]
    result_df = report(shipping.late_shipments, lines, ship_terms=ship_terms)
    assert collect_tuples(result_df) == [
        ("2024-01", "North", "Ground", 6, 4, 2, 0.5, 2.5)
    ]


def test_backlog_excludes_line_starting_on_ship_date(report):
    shipments = [
        (date_from_offset(0), date_from_offset(2), 10),
        (date_from_offset(1), None, 5),
        (date_from_offset(3), date_from_offset(3), 99),
    ]
    result_df = report(
        shipping.open_order_backlog, table("order_date ship_date sales", *shipments)
    )
    expected = [
        (date_from_offset(0), 1, 10),
        (date_from_offset(1), 2, 15),
        (date_from_offset(2), 1, 5),
        (date_from_offset(3), 1, 5),
    ]
    assert sorted(collect_tuples(result_df.drop("region", "city"))) == expected


def test_slice_bounds_are_inclusive_and_reversed_ranges_match_nothing(report):
    lines = table(
        "order_date sales",
        (date_from_offset(1), 1),
        (date_from_offset(2), 2),
        (date_from_offset(3), 4),
        (None, 8),
    )
    slices = table(
        "slice_id date_from date_to region",
        (1,),
        (2, date_from_offset(1), date_from_offset(2)),
        (3, date_from_offset(3), date_from_offset(1)),
        (4, date_from_offset(2)),
        (5, None, None, "north"),
    )
    result_df = report(publishing.measures_by_slice, lines, report_slices=slices)
    assert dict(collect_tuples(result_df, "slice_id", "total_revenue")) == {
        1: 15,
        2: 3,
        3: None,
        4: 6,
        5: None,
    }


def test_cube_distinguishes_totals_from_nulls_and_counts_distinct_orders(report):
    cube_df = report(publishing.measures_cube, table("region", ["North"], [None]))
    assert cube_df.count() == 8 * 2 + 8
    by_region_df = cube_df.filter("rolled_up IN (11, 15)")
    cells = collect_tuples(
        by_region_df, "rolled_up", "region", "total_revenue", "orders"
    )
    assert set(cells) == {(11, "North", 100, 1), (11, None, 100, 1), (15, None, 200, 1)}


def test_adjustment_is_booked_in_month_of_change(report):
    updated_line = make_order_line(0, order_date="2024-04-01", sales=70, profit=None)
    change_log = [
        {
            "change_id": 1,
            "changed_at": "2024-05-02",
            "change_type": "upsert",
            **make_order_line(0, sales=1),
        },
        {
            "change_id": 2,
            "changed_at": "2024-05-03",
            "change_type": "upsert",
            **updated_line,
        },
        {
            "change_id": 3,
            "changed_at": "2024-07-01",
            "change_type": "delete",
            "row_id": 0,
        },
    ]
    assert sorted(
        collect_tuples(
            report(updates.prior_period_adjustments, [{}], line_corrections=change_log)
        )
    ) == [
        ("2024-05", "2024-03", 0, 1, -100, -20),
        ("2024-05", "2024-04", 1, 0, 70, 0),
        ("2024-07", "2024-04", 0, 1, -70, 0),
    ]


def test_duplicate_is_counted_on_its_arrival_date(report):
    feed = table(
        "row_id sent_at received_at",
        (1, "2024-01-01 09:00", "2024-01-01 10:00"),
        (2, "2024-01-01 11:00", "2024-01-01 10:00"),
        (3, None, "2024-01-01 10:00"),
        (1, "2024-01-01 09:00", "2024-01-02 09:30"),
    )
    assert sorted(
        collect_tuples(report(quality.feed_delay_report, order_feed=feed))
    ) == [
        (date_from_offset(0), 3, 1, 1, 0, 0, 0, 1.0),
        (date_from_offset(1), 1, 0, 0, 1, 1, 1, 24.5),
    ]


def test_drift_equals_total_variation_distance(spark):
    baseline_df, delivery_df = (
        make_fact_df(
            spark, [make_order_line(n, city=city) for n, city in enumerate(cities)]
        )
        for cities in ("AABB", "AAAC")
    )
    result_df = delivery_drift(baseline_df, delivery_df, ["city", "region"])
    assert sorted(collect_tuples(result_df)) == [
        ("city", 0.5, 1, 0.25),
        ("region", 0, 0, 0),
    ]
