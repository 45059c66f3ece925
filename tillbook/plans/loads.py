"""Full-load jobs that build fact and dimension tables from CSV exports or typed order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed import ranking
from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.operators import cleaning, dimensions, orders, quality
from tillbook.plans.inputs import (
    read_exported_records,
    read_clean_history,
    build_warehouse,
    read_raw_history,
    open_warehouse,
)
from tillbook.sources.csv_records import filter_well_formed
from tillbook.sources.tables import read_source
from tillbook.warehouse import loading
from tillbook.warehouse.snapshot import snapshot_headlines


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed CSV records into typed columns using each file's header."""
    return cast_decimals_to_double(
        filter_well_formed(read_exported_records(spark, data_dir))
    )


def quarantine_dropped_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine rejected CSV records with their rejection reasons so the source can be fixed."""
    table = open_warehouse(spark, location).table("dropped_records")
    table.replace(quality.dropped_records(read_exported_records(spark, data_dir)))
    return table.read()


def load_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the CSV exports into a warehouse, publish it, and return its fact table."""
    warehouse = open_warehouse(spark, location)
    loading.load_csv(warehouse, read_source(spark, data_dir, "order_csv_lines"))
    return cast_decimals_to_double(warehouse.fact())


def full_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the CSV exports, write the snapshot, and return row counts and headline KPIs."""
    warehouse = open_warehouse(spark, location)
    snapshot_path = f"{warehouse.root}/exports/snapshot.json"
    counts = loading.refresh(
        warehouse, read_source(spark, data_dir, "order_csv_lines"), snapshot_path
    )
    headline_kpis = (
        snapshot_headlines(spark, snapshot_path).selectExpr("struct(*)").scalar()
    )
    return counts.withColumn("headlines", headline_kpis).select(
        "rows_malformed", "rows_in", "rows_out", "headlines.*"
    )


def build_fact_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Clean, enrich and write the order history, and return the 24-column fact table."""
    return cast_decimals_to_double(
        build_warehouse(read_raw_history(spark, data_dir), location).fact()
    )


def build_order_fact(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write one row per order, flagging orders whose lines have conflicting attributes."""
    columns = (
        "order_id",
        "ship_date",
        "quantity",
        "sales",
        "profit",
        *orders.ORDER_ATTRIBUTES,
    )
    table = open_warehouse(spark, location).table("history_orders")
    table.replace(orders.order_fact(read_clean_history(spark, data_dir, *columns)))
    return cast_decimals_to_double(table.read())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, retained and dropped when loading the order history."""
    return cleaning.load_audit(read_raw_history(spark, data_dir))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs from 1 to raw lines, sorted by date, order ID and source row ID."""
    raw = cleaning.conform(read_raw_history(spark, data_dir))
    lines = raw.withColumnRenamed("row_id", "source_row_id")
    leading_columns = ["order_date", "order_id", "source_row_id"]
    sort_columns = leading_columns + [
        name for name in lines.columns if name not in leading_columns
    ]
    return cast_decimals_to_double(ranking.assign_row_ids(lines, sort_columns))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with the category hierarchy of each product sold."""
    return dimensions.dim_product(
        read_clean_history(spark, data_dir, *dimensions.PRODUCT_KEY)
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per customer, segment and city."""
    return dimensions.dim_customer(
        read_clean_history(spark, data_dir, *dimensions.CUSTOMER_KEY)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with calendar columns for each date that has orders."""
    return dimensions.dim_date(
        read_clean_history(spark, data_dir, *dimensions.DATE_COLUMNS)
    )
