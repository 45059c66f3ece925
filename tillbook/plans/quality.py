"""Data profiling, quality checks and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.operators import quality, sketches
from tillbook.operators.cleaning import build_fact_columns
from tillbook.operators.dimensions import CUSTOMER_KEY, PRODUCT_KEY
from tillbook.plans.inputs import (
    read_exported_records,
    read_clean_history,
    read_raw_history,
)
from tillbook.schema import LINE_COLUMNS
from tillbook.sources.csv_records import filter_well_formed
from tillbook.sources.tables import read_source


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, order count and date range of the raw history."""
    return quality.dataset_profile(read_raw_history(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, string lengths and approximate distinct counts for each raw column."""
    return sketches.column_profile(read_raw_history(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, invalid rows, and missing or suspicious values by month."""
    ship_terms = read_source(spark, data_dir, "ship_terms")
    return quality.data_quality_report(read_raw_history(spark, data_dir), ship_terms)


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines that differ only in ``row_id`` and the resulting overstated revenue."""
    return cast_decimals_to_double(
        quality.suspected_double_entries(read_raw_history(spark, data_dir))
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose unit price differs from the product's median by more than a factor of 3."""
    columns = ("row_id", "order_id", "product_name", "quantity", "discount", "sales")
    return quality.unit_price_outliers(read_clean_history(spark, data_dir, *columns))


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row IDs added, missing or changed in the CSV exports relative to the history."""
    export = filter_well_formed(read_exported_records(spark, data_dir))
    return cast_decimals_to_double(
        quality.reconcile_export(read_raw_history(spark, data_dir), export)
    )


def feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency and duplicates in the order feed, for tuning late-data thresholds."""
    return quality.feed_delay_report(read_source(spark, data_dir, "order_feed"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer, location and product distribution drift between the history and feed."""
    columns = ("ship_mode", *CUSTOMER_KEY, *PRODUCT_KEY)
    feed = read_source(spark, data_dir, "order_feed").selectExpr(*LINE_COLUMNS)
    baseline = read_clean_history(spark, data_dir, *columns)
    return quality.delivery_drift(baseline, build_fact_columns(feed, *columns), columns)
