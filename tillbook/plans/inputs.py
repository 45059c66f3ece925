"""Shared input readers and warehouse setup for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import build_fact_columns
from tillbook.schema import LINE_COLUMNS
from tillbook.sources.csv_records import parse_records
from tillbook.sources.tables import read_source
from tillbook.warehouse.layout import Warehouse
from tillbook.warehouse.loading import load_lines
from tillbook.workspace import generate_temp_path


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order history."""
    return read_source(spark, data_dir, "order_lines")


def read_clean_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and clean the order history, returning the requested fact columns."""
    return build_fact_columns(read_raw_history(spark, data_dir), *columns)


def read_exported_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all records from the archived CSV exports."""
    return parse_records(read_source(spark, data_dir, "order_csv_lines"))


def open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Open the warehouse at ``location``, or an empty temporary one if no location is given."""
    return Warehouse(spark, location or generate_temp_path(spark, "warehouse"))


def build_warehouse(raw: DataFrame, location: str | None = None) -> Warehouse:
    """Open the warehouse at ``location`` and overwrite its fact table by loading ``raw``."""
    warehouse = open_warehouse(raw.sparkSession, location)
    load_lines(warehouse, raw.selectExpr(*LINE_COLUMNS))
    return warehouse
