"""Jobs that expose the output of each load step, for tracing a line through the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.operators import cleaning
from tillbook.plans.inputs import read_clean_history, read_raw_history


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw rows."""
    raw = cleaning.conform(read_raw_history(spark, data_dir))
    return cast_decimals_to_double(cleaning.drop_exact_duplicates(raw))


def keep_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows with positive sales and a quantity of at least one."""
    return cast_decimals_to_double(
        cleaning.distinct_valid_lines(read_raw_history(spark, data_dir))
    )


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null discount and profit values with 0 on valid lines."""
    lines = cleaning.distinct_valid_lines(read_raw_history(spark, data_dir))
    return cast_decimals_to_double(cleaning.fill_missing_measures(lines))


def add_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar columns to each valid line."""
    return cleaning.add_date_parts(
        read_clean_history(spark, data_dir, "row_id", "order_date")
    )


def add_fulfillment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of days from order to shipment to each valid line."""
    lines = read_clean_history(spark, data_dir, "row_id", "order_date", "ship_date")
    return cleaning.add_fulfillment_days(lines)


def add_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the profit margin to each valid line."""
    lines = read_clean_history(spark, data_dir, "row_id", "sales", "profit")
    return cast_decimals_to_double(cleaning.add_profit_margin(lines))


def flag_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the valid lines with negative profit."""
    return cast_decimals_to_double(
        cleaning.flag_losses(read_clean_history(spark, data_dir, "row_id", "profit"))
    )


def add_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the discount band to each valid line."""
    return cleaning.add_discount_band(
        read_clean_history(spark, data_dir, "row_id", "discount")
    )
