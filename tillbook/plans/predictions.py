"""Modeling jobs. Those with a cutoff train on data before it and predict the period after."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.functions.dates import date_literal, is_in_years
from tillbook.models import (
    clusters,
    costs,
    discounts,
    forecast,
    lapse,
    lateness,
    losses,
    margin_change,
    recommendations,
)
from tillbook.models.costs import COST_COLUMNS
from tillbook.operators.cleaning import build_fact_columns
from tillbook.plans.inputs import read_clean_history, read_raw_history, open_warehouse
from tillbook.sources.tables import read_source
from tillbook.workspace import materialize

LAST_YEAR_START = date(2025, 1, 1)
LAST_HALF_YEAR_START = date(2025, 7, 1)


def fit_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit margin against discount by sub-category, returning the slope and break-even discount."""
    fact = read_clean_history(
        spark, data_dir, "sub_category", "discount", "sales", "profit"
    )
    return discounts.fit_discount_margin(fact)


def recommend_discount_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the discount that maximizes expected profit for each product and segment."""
    fact = materialize(read_clean_history(spark, data_dir, "segment", *COST_COLUMNS))
    return discounts.recommend_discount_levels(fact)


def recommend_offer_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the discount that maximizes profit per offer for each product and segment.

    Offers come from the ongoing pricing experiment.
    """
    fact = materialize(read_clean_history(spark, data_dir, *COST_COLUMNS))
    return discounts.recommend_offers(
        fact, read_source(spark, data_dir, "discount_offers")
    )


def explain_margin_change(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Attribute the year-over-year margin change to the top five data slices and a residual."""
    fact = read_clean_history(spark, data_dir, *margin_change.FACT_COLUMNS)
    both_years = fact.filter(is_in_years("order_date", [year - 1, year]))
    return margin_change.explain_margin_change(both_years, date(year, 1, 1))


def explain_later_margins(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Explain the margin change between the last year of the history and ``later_lines``."""
    raw = read_raw_history(spark, data_dir).union(
        read_source(spark, data_dir, "later_lines")
    )
    both_years = raw.filter(is_in_years("order_date", [year - 1, year]))
    fact = build_fact_columns(both_years, *margin_change.FACT_COLUMNS)
    return margin_change.explain_margin_change(fact, date(year, 1, 1))


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Forecast six months of revenue by region and sub-category, alongside actuals."""
    fact = read_clean_history(
        spark, data_dir, *forecast.SERIES_KEY, "order_date", "sales"
    )
    return cast_decimals_to_double(forecast.forecast_monthly_revenue(fact, cutoff))


def predict_loss_lines(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_YEAR_START,
    location: str | None = None,
) -> DataFrame:
    """Train and save a model of loss-making lines, then score lines on or after ``cutoff``."""
    fact = materialize(
        read_clean_history(
            spark, data_dir, "row_id", "order_id", "is_loss", *COST_COLUMNS
        )
    )
    model = losses.LossModel.fit(fact, cutoff)
    open_warehouse(spark, location).store_folder(
        f"models/loss_before_{cutoff}", model.save
    )
    holdout = fact.filter(
        f"reported_profit IS NOT NULL AND order_date >= {date_literal(cutoff)}"
    )
    return model.score(holdout).select(
        "row_id", "order_id", "product_name", "discount", "is_loss", "loss_probability"
    )


def predict_late_shipments(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_YEAR_START,
    location: str | None = None,
) -> DataFrame:
    """Train and save a late-shipment model, then score lines on or after ``cutoff``."""
    output_columns = ("row_id", "order_id", "order_date", "ship_mode")
    fact = read_clean_history(
        spark, data_dir, *output_columns, "region", "city", "fulfillment_days"
    )
    labelled = lateness.label_lateness(fact, read_source(spark, data_dir, "ship_terms"))
    model = lateness.fit_lateness_model(labelled, cutoff)
    open_warehouse(spark, location).store_folder(
        f"models/lateness_before_{cutoff}", model.save
    )
    holdout = labelled.filter(f"order_date >= {date_literal(cutoff)}")
    return lateness.score_lateness(holdout, model).select(
        *output_columns, "is_late", "late_probability"
    )


def estimate_missing_profit(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Impute missing profit, also scoring lines on or after ``cutoff`` for validation."""
    fact = materialize(
        read_clean_history(spark, data_dir, "row_id", "order_id", *COST_COLUMNS)
    )
    lines_to_score = fact.filter(
        f"reported_profit IS NULL OR order_date >= {date_literal(cutoff)}"
    )
    estimates = costs.estimate_profit(lines_to_score, costs.CostModel.fit(fact, cutoff))
    output_columns = (
        "row_id",
        "order_id",
        "product_name",
        "sales",
        "reported_profit AS profit",
    )
    return cast_decimals_to_double(
        estimates.selectExpr(*output_columns, "estimated_profit")
    )


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict each customer's churn risk (no orders for six months), with the actual outcome."""
    fact = read_clean_history(spark, data_dir, "customer_name", "order_date")
    return lapse.predict_customer_lapse(fact, cutoff)


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by purchasing behavior."""
    fact = read_clean_history(
        spark, data_dir, "customer_name", "order_id", "quantity", "discount", "sales"
    )
    return cast_decimals_to_double(clusters.cluster_customers(fact))


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Recommend ten products per customer, excluding their previous purchases."""
    fact = read_clean_history(
        spark, data_dir, "customer_name", "order_id", "order_date", "product_name"
    )
    return recommendations.recommend_products(fact, cutoff)
