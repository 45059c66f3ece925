"""Revenue and profit trends and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.operators import orders, profitability, sketches, trends
from tillbook.plans.inputs import read_clean_history, open_warehouse


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MoM growth, YoY growth and year-to-date revenue by region and category."""
    fact = read_clean_history(
        spark, data_dir, "region", "category", "order_date", "sales"
    )
    return cast_decimals_to_double(trends.monthly_growth(fact))


def rolling_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for every sub-category and calendar day, with rolling sums and margin."""
    fact = read_clean_history(
        spark, data_dir, "sub_category", "order_date", "sales", "profit"
    )
    return cast_decimals_to_double(trends.rolling_daily_trend(fact))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue anomalies per region relative to the preceding four weeks."""
    fact = read_clean_history(spark, data_dir, "region", "order_date", "sales")
    return cast_decimals_to_double(trends.daily_revenue_anomalies(fact))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonality index for each category and calendar month."""
    fact = read_clean_history(spark, data_dir, "category", "order_date", "sales")
    return cast_decimals_to_double(trends.seasonality_index(fact))


def loss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down losses by sub-category and discount band."""
    fact = read_clean_history(
        spark, data_dir, "category", "sub_category", "discount", "profit"
    )
    return cast_decimals_to_double(profitability.loss_drivers(fact))


def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue lost to discounts and the potential savings from capping them."""
    fact = read_clean_history(
        spark, data_dir, "region", "segment", "category", "discount", "sales", "profit"
    )
    return cast_decimals_to_double(profitability.discount_leakage(fact))


def price_volume_mix(
    spark: SparkSession, data_dir: str, base_year: int = 2024, year: int = 2025
) -> DataFrame:
    """Decompose each category's revenue change between two years into price, volume and mix."""
    columns = (
        "category",
        "product_name",
        "order_date",
        "order_year",
        "quantity",
        "sales",
    )
    fact = read_clean_history(spark, data_dir, *columns)
    return cast_decimals_to_double(
        profitability.price_volume_mix(fact, base_year, year)
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of order value by year and segment."""
    fact = read_clean_history(
        spark, data_dir, "order_id", "order_year", "segment", "sales"
    )
    return orders.order_value_percentiles(fact)


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of line revenue and margin by sub-category."""
    return sketches.line_quantiles(
        read_clean_history(spark, data_dir, "sub_category", "sales", "profit")
    )


def approx_orders_and_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write daily sketches, then merge them to estimate distinct orders and customers per period."""
    fact = read_clean_history(
        spark, data_dir, "region", "order_date", "order_id", "customer_name", "sales"
    )
    table = open_warehouse(spark, location).table("daily_summaries")
    table.replace(sketches.daily_summaries(fact))
    return cast_decimals_to_double(sketches.period_estimates(table.read()))
