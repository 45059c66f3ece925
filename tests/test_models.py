"""Test models for holdout accuracy, absence of data leakage, and recovery of injected effects."""

import random
from datetime import date
from math import exp

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_fact_df, make_source_df, make_order_line, collect_tuples
from tests.comparison import build_expected_fact_table
from tillbook.models.clusters import cluster_customers
from tillbook.models.demand import CURVE_KEY, fit_demand_curves
from tillbook.models.discounts import fit_discount_margin, recommend_discount_levels
from tillbook.models.forecast import forecast_monthly_revenue
from tillbook.models.lapse import predict_customer_lapse
from tillbook.models.margin_change import explain_margin_change
from tillbook.models.recommendations import recommend_products
from tillbook.plans import predictions
from tillbook.plans.inputs import read_clean_history
from tillbook.sources.tables import read_source

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def lines(data_dir):
    return build_expected_fact_table(data_dir)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_reported_profit_df(spark, rows):
    return make_source_df(spark, rows).withColumnRenamed("profit", "reported_profit")


def test_loss_risk_outperforms_discount_baseline(spark, data_dir):
    scored = predictions.predict_loss_lines(spark, data_dir).toPandas()
    baseline_auc = compute_roc_auc(scored.is_loss, scored.discount)
    assert compute_roc_auc(scored.is_loss, scored.loss_probability) > baseline_auc
    assert scored.loss_probability.mean() == pytest.approx(
        scored.is_loss.mean(), abs=0.03
    )


def test_late_shipment_risk_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    scored = predictions.predict_late_shipments(spark, data_dir).toPandas()
    assert compute_roc_auc(scored.is_late, scored.late_probability) >= 0.67
    assert scored.late_probability.mean() == pytest.approx(
        scored.is_late.mean(), abs=0.04
    )


def test_profit_estimates_outperform_constant_margin_baseline(spark, data_dir, lines):
    estimates = predictions.estimate_missing_profit(spark, data_dir).toPandas()
    assert (
        estimates.profit.isna().any()
        and (estimates.estimated_profit <= estimates.sales).all()
    )
    train_lines = lines[lines.order_year < 2025]
    baseline = estimates.sales * train_lines.profit.sum() / train_lines.sales.sum()
    mae = (estimates.estimated_profit - estimates.profit).abs().mean()
    assert mae <= 0.7 * (baseline - estimates.profit).abs().mean()


def test_lapse_risk_is_accurate_without_data_leakage(spark, data_dir, lines):
    scored = predictions.predict_customer_lapse(spark, data_dir).toPandas()
    assert compute_roc_auc(scored.lapsed, scored.lapse_probability) >= 0.8
    assert scored.lapse_probability.mean() == pytest.approx(
        scored.lapsed.mean(), abs=0.1
    )

    dated_lines = lines.dropna(subset=["order_date", "customer_name"])
    is_before_cutoff = dated_lines.order_date < predictions.LAST_HALF_YEAR_START
    scored = scored.set_index("customer_name")
    last_order_dates = (
        dated_lines[is_before_cutoff].groupby("customer_name").order_date.max()
    )
    assert scored.last_order_date.to_dict() == last_order_dates.to_dict()
    assert (
        scored.lapsed != scored.index.isin(dated_lines[~is_before_cutoff].customer_name)
    ).all()

    history_df = read_clean_history(spark, data_dir, "customer_name", "order_date")
    pre_cutoff_df = history_df.where("order_date < '2025-07-01'")
    rescored_df = predict_customer_lapse(
        pre_cutoff_df, predictions.LAST_HALF_YEAR_START
    )
    probabilities = dict(
        collect_tuples(rescored_df, "customer_name", "lapse_probability")
    )
    assert probabilities == pytest.approx(scored.lapse_probability.to_dict(), abs=1e-4)


def test_clusters_explain_most_of_the_variance(spark, data_dir, lines):
    clusters = (
        predictions.cluster_customers(spark, data_dir)
        .toPandas()
        .set_index("customer_name")
    )
    profiles = (
        lines.assign(discount=lines.discount.clip(0, 1))
        .groupby("customer_name")
        .agg(
            {
                "order_id": "nunique",
                "sales": "sum",
                "quantity": "mean",
                "discount": "mean",
            }
        )
    )
    np.testing.assert_allclose(
        clusters.drop(columns="cluster_id").sort_index(), profiles
    )
    features = profiles.assign(
        order_id=np.log1p(profiles.order_id), sales=np.log1p(profiles.sales)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(clusters.cluster_id).transform("mean")
    assert set(clusters.cluster_id) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.45 * (features**2).sum().sum()


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_cluster_count_is_capped_by_distinct_customer_profiles(spark, kinds):
    rows = [
        make_order_line(n, customer_name=str(n), quantity=1 + n % kinds)
        for n in range(12)
    ]
    assert (
        len(
            set(
                collect_tuples(
                    cluster_customers(make_source_df(spark, rows)), "cluster_id"
                )
            )
        )
        == kinds
    )


def test_forecast_outperforms_prior_year_monthly_mean(spark, data_root):
    large_data_dir = str(data_root / "sf0.1")
    forecast = predictions.forecast_monthly_revenue(spark, large_data_dir).toPandas()
    dated_lines = build_expected_fact_table(large_data_dir).dropna(subset="order_ym")
    prior_year = dated_lines.query("'2024-07' <= order_ym <= '2025-06'")
    baseline = prior_year.groupby(["region", "sub_category"]).sales.sum() / 12
    forecast = forecast.join(baseline, on=["region", "sub_category"]).fillna(0)
    errors = (
        forecast[["forecast_revenue", "sales"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < errors.sales


def test_forecast_extrapolates_trend_and_seasonality_without_data_leakage(spark):
    rows = [
        make_order_line(
            1,
            order_date=date(year, month, 9),
            sales=base_sales * (3 if month == 2 else 1),
        )
        for year, base_sales in ((2023, 100), (2024, 110))
        for month in range(1, 13)
    ]
    fact_df = make_source_df(
        spark,
        [
            *rows,
            make_order_line(1, order_date=CUTOFF, sales=9999),
            make_order_line(1, region=None),
        ],
    )
    forecast_df = forecast_monthly_revenue(fact_df, CUTOFF, months=2).drop(
        "region", "sub_category"
    )
    assert sorted(collect_tuples(forecast_df)) == [
        ("2025-01", 9999, pytest.approx(121)),
        ("2025-02", 0, pytest.approx(363)),
    ]


def test_recommendations_outperform_popularity_baseline(spark, data_dir, lines):
    valid_lines = lines.dropna(subset=["order_date", "customer_name", "product_name"])
    is_train = valid_lines.order_date < predictions.LAST_HALF_YEAR_START
    purchase_history = (
        valid_lines[is_train].groupby("customer_name").product_name.agg(set)
    )
    holdout_pairs = set(
        zip(valid_lines[~is_train].customer_name, valid_lines[~is_train].product_name)
    )
    buyer_counts = valid_lines[is_train].groupby("product_name").customer_name.nunique()
    ranked_products = buyer_counts.sort_values(ascending=False, kind="stable").index
    baseline_pairs = {
        (customer, product)
        for customer, purchased in purchase_history.items()
        for product in [name for name in ranked_products if name not in purchased][:10]
    }

    recommendations = (
        predictions.recommend_products(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    recommended_pairs = set(
        zip(recommendations.customer_name, recommendations.product_name)
    )
    assert len(recommended_pairs) == len(recommendations) == len(baseline_pairs)
    assert not any(
        product in purchase_history[customer] for customer, product in recommended_pairs
    )
    assert recommendations.groupby("customer_name").score.is_monotonic_decreasing.all()
    assert len(recommended_pairs & holdout_pairs) >= 1.5 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommends_only_unpurchased_products_seen_before_cutoff(spark):
    rows = [
        make_order_line(1, customer_name="All", product_name=product)
        for product in "ABC"
    ]
    rows += [make_order_line(1, customer_name="One", product_name="A", order_id=None)]
    rows += [
        make_order_line(1, customer_name="One", product_name=p, order_date=CUTOFF)
        for p in "BZ"
    ]
    result_df = recommend_products(make_source_df(spark, rows), CUTOFF).drop("score")
    assert sorted(collect_tuples(result_df)) == [("One", 1, "B"), ("One", 2, "C")]


def test_slope_is_zero_for_constant_margin_and_null_for_constant_discount(spark):
    rows = [
        make_order_line(n, sub_category="Flat", discount=n / 10, sales=30, profit=1)
        for n in range(7)
    ]
    rows += [
        make_order_line(n, sub_category="Single", discount=0.1, profit=n)
        for n in range(7)
    ]
    assert sorted(collect_tuples(fit_discount_margin(make_source_df(spark, rows)))) == [
        ("Flat", 7, pytest.approx(1 / 30), 0, None, None),
        ("Single", 7, None, None, None, None),
    ]


def test_recommended_discount_maximizes_expected_profit(spark):
    slopes = {"Eager": 2.5, "Indifferent": 0.2}
    discount_levels = (0.0, 0.1, 0.2, 0.3, 0.4)
    rng = random.Random(8)
    rows = []
    for segment, slope in slopes.items():
        for discount in rng.choices(discount_levels, k=400):
            units = round(50 * exp(slope * discount + rng.gauss(0, 0.1)))
            sales = units * round(100 * (1 - discount))
            amounts = {"quantity": units, "sales": sales, "profit": sales - 40 * units}
            rows.append(
                make_order_line(1, segment=segment, discount=discount, **amounts)
            )

    recommendations = recommend_discount_levels(
        make_reported_profit_df(spark, rows), discount_levels
    ).toPandas()
    assert len(recommendations) == len(slopes)
    for row in recommendations.itertuples():
        profits = {
            d: 50 * exp(slopes[row.segment] * d) * (60 - 100 * d)
            for d in discount_levels
        }
        assert row.recommended_discount == max(profits, key=profits.get)
        assert row.demand_slope == pytest.approx(slopes[row.segment], abs=0.1)
        assert row.expected_profit_per_line == pytest.approx(
            max(profits.values()), rel=0.03
        )


def test_injected_margin_change_drivers_are_detected_in_order(spark):
    rows = [
        make_order_line(
            1,
            order_date=day,
            region=region,
            segment=segment,
            product_name=f"P{product_id}",
        )
        for day in ("2024-01-01", CUTOFF)
        for region in ("North", "South", None)
        for segment in ("Business", "Household")
        for product_id in range(6)
    ]
    for row in rows:
        if row["order_date"] == CUTOFF and (row["region"], row["segment"]) == (
            None,
            "Business",
        ):
            row["profit"] = -10
        elif row["order_date"] == CUTOFF and row["product_name"] == "P3":
            row["profit"] = 8
    result_df = explain_margin_change(make_fact_df(spark, rows), CUTOFF, n=2)
    assert collect_tuples(result_df, "slice", "contribution_pts") == [
        ("region missing and segment = Business", pytest.approx(-30 * 6 / 36)),
        ("product_name = P3", pytest.approx(-12 * 5 / 36)),
        ("price outliers", pytest.approx(0)),
        ("remainder", pytest.approx(0)),
    ]
    assert result_df.first().overall_change_pts == pytest.approx(-240 / 36)


def test_regional_margin_shift_is_detected_despite_price_outliers(spark):
    rng, rows = random.Random(9), []
    for row_id in range(6000):
        day = rng.choice([date(2024, 1, 1), CUTOFF])
        region = rng.choice("ABCD")
        product = rng.randrange(1, 40)
        cost = round(product * rng.gauss(80, 4)) + 3 * product * (
            day == CUTOFF and region == "B"
        )
        sales = 100 * product * (10 if rng.random() < 0.005 else 1)
        dimensions = {
            "region": region,
            "city": rng.choice("xyz"),
            "product_name": str(product),
        }
        rows.append(
            make_order_line(
                row_id, order_date=day, sales=sales, profit=sales - cost, **dimensions
            )
        )
    attribution = explain_margin_change(
        make_fact_df(spark, rows), CUTOFF, n=3
    ).toPandas()
    assert attribution.slice[attribution.beyond_chance.eq(True)].tolist() == [
        "region = B"
    ]
    assert attribution.contribution_pts[0] == pytest.approx(-3 / 4, abs=0.15)
    totals = pd.DataFrame(rows).groupby("order_date")[["profit", "sales"]].sum()
    expected_change_pts = 100 * (totals.profit / totals.sales).diff().iloc[-1]
    assert attribution.contribution_pts.sum() == pytest.approx(expected_change_pts)


def test_small_noisy_segment_shrinks_toward_pooled_slope(spark):
    rng, segment_pdfs = np.random.default_rng(3), []
    # The small segment buys in lots of five, which makes the estimate of its steep slope noisy.
    segments = [("A", 1.2, 30_000, 1), ("B", 0.8, 30_000, 1), ("Small", 3.3, 100, 5)]
    for name, slope, count, lot_size in segments:
        discounts = rng.choice([0, 0.1, 0.2, 0.3], count)
        units = lot_size * rng.poisson(2 / lot_size * np.exp(slope * discounts))
        segment_pdfs.append(
            pd.DataFrame({"segment": name, "discount": discounts, "units": units})
        )
    observations = pd.concat(segment_pdfs).assign(
        sub_category="Stools", product_name="Stool A"
    )
    curves = (
        fit_demand_curves(spark.createDataFrame(observations))
        .toPandas()
        .set_index("segment")
    )
    assert curves.demand_slope[["A", "B"]].tolist() == pytest.approx(
        [1.2, 0.8], abs=0.1
    )
    assert curves.demand_slope["Small"] == pytest.approx(1, abs=0.4)
    assert curves.slope_error["Small"] > 2 * curves.slope_error["A"]


@pytest.mark.parametrize("source", ["order_lines", "discount_offers"])
def test_demand_curves_outperform_mean_baseline_on_holdout_year(
    spark, data_dir, source
):
    column_mapping = {"quantity": "units", "order_date": "offered_on"}
    df = (
        read_source(spark, data_dir, source)
        .distinct()
        .withColumnsRenamed(column_mapping)
    )
    columns = ("segment", "product_name", "discount", *column_mapping.values())
    df = df.selectExpr("'all' AS sub_category", *columns)
    df = df.dropna().where("discount >= 0 AND discount < 1 AND units >= 0")
    curves = fit_demand_curves(df.where(f"offered_on < '{CUTOFF}'")).toPandas()
    observations = df.toPandas()
    baseline = (
        observations[observations.offered_on < CUTOFF]
        .groupby(list(CURVE_KEY))
        .units.mean()
        .rename("flat")
    )
    holdout = (
        observations[observations.offered_on >= CUTOFF]
        .merge(curves)
        .join(baseline, on=list(CURVE_KEY))
    )
    predicted_units = holdout.full_price_units * np.exp(
        holdout.demand_slope * holdout.discount
    )
    assert ((holdout.units - predicted_units) ** 2).sum() < (
        (holdout.units - holdout.flat) ** 2
    ).sum()
