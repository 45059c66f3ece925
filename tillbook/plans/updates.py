"""Incremental updates to warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.functions.dates import date_literal
from tillbook.functions.expressions import named_exprs
from tillbook.operators import corrections
from tillbook.operators.cleaning import keep_valid_lines
from tillbook.operators.measures import LINE_TOTALS
from tillbook.plans.inputs import (
    read_exported_records,
    read_clean_history,
    build_warehouse,
    read_raw_history,
    open_warehouse,
)
from tillbook.schema import LINE_COLUMNS
from tillbook.sources.csv_records import filter_well_formed
from tillbook.sources.tables import read_source
from tillbook.warehouse import maintenance, marts, steps
from tillbook.workspace import materialize

# (action, source table) for each step. The feed is appended twice to simulate a redelivery.
MAINTENANCE_STEPS = (
    ("load", "order_lines"),
    ("append", "order_feed"),
    ("merge", "line_corrections"),
    ("ship", "shipment_notices"),
    ("append", "order_feed"),
)


def maintain_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the load, append, correction and shipment steps and return the warehouse load log."""
    warehouse = open_warehouse(spark, location)
    tables = {
        table: read_source(spark, data_dir, table) for _, table in MAINTENANCE_STEPS
    }
    for step, (action, table) in enumerate(MAINTENANCE_STEPS, start=1):
        columns = LINE_COLUMNS if action in steps.DELIVERY_LOADERS else ["*"]
        steps.run_step(warehouse, action, tables[table].selectExpr(*columns), step)
    return cast_decimals_to_double(
        steps.load_log(warehouse).drop("action", "finished_at")
    )


def append_new_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the history, then append the feed in monthly batches by ``received_at``."""
    warehouse = build_warehouse(read_raw_history(spark, data_dir), location)
    feed = read_source(spark, data_dir, "order_feed")
    for (month,) in sorted(
        feed.selectExpr("trunc(date(received_at), 'MM')").distinct().collect()
    ):
        start = f"CAST({date_literal(month)} AS timestamp_ntz)"
        month_filter = (
            f"received_at >= {start} AND received_at < {start} + INTERVAL 1 MONTH"
        )
        batch_df = feed.filter(month_filter).selectExpr(*LINE_COLUMNS)
        maintenance.append_new_lines(warehouse, batch_df, f"{month:%Y-%m}")
    return cast_decimals_to_double(
        warehouse.fact_table.read().selectExpr(*LINE_COLUMNS, "batch")
    )


def merge_line_corrections(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the history, then merge the change log of order line updates, inserts and deletes."""
    warehouse = build_warehouse(read_raw_history(spark, data_dir), location)
    maintenance.merge_corrections(
        warehouse, read_source(spark, data_dir, "line_corrections")
    )
    fact = warehouse.fact_table.read()
    return cast_decimals_to_double(
        fact.selectExpr(*LINE_COLUMNS, "order_ym", "is_loss", "change_id")
    )


def reload_exported_months(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the history, overwrite the months in the CSV exports and return monthly totals."""
    warehouse = build_warehouse(read_raw_history(spark, data_dir), location)
    exported = filter_well_formed(read_exported_records(spark, data_dir)).selectExpr(
        *LINE_COLUMNS
    )
    maintenance.reload_months(warehouse, exported, "export")
    return cast_decimals_to_double(
        warehouse.fact_table.read()
        .groupBy("order_ym", "region", *named_exprs(reloaded="batch = 'export'"))
        .agg(*named_exprs(**LINE_TOTALS))
    )


def apply_shipment_notices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the feed, then populate ship dates from the shipment notices."""
    warehouse = build_warehouse(read_source(spark, data_dir, "order_feed"), location)
    maintenance.apply_shipment_notices(
        warehouse, read_source(spark, data_dir, "shipment_notices")
    )
    columns = ("row_id", "order_id", "order_date", "ship_mode", "sales", "ship_date")
    fact = warehouse.fact_table.read()
    return cast_decimals_to_double(
        fact.selectExpr(*columns, "fulfillment_days", "shipped_by_notice AS updated")
    )


def restate_monthly_kpis(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish monthly KPIs by region, then report the impact of corrections on each KPI."""
    warehouse = open_warehouse(spark, location)
    fact = materialize(
        read_clean_history(
            spark, data_dir, "row_id", "order_ym", "region", "sales", "profit"
        )
    )
    marts.publish_monthly_kpis(warehouse, fact)
    change_log = read_source(spark, data_dir, "line_corrections")
    return cast_decimals_to_double(
        marts.restate_monthly_kpis(warehouse, fact, change_log)
    )


def prior_period_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accounting adjustments by correction month and order month."""
    fact = read_clean_history(spark, data_dir, "row_id", "order_ym", "sales", "profit")
    change_log = read_source(spark, data_dir, "line_corrections")
    return cast_decimals_to_double(
        corrections.prior_period_adjustments(fact, change_log)
    )


def upsert_customer_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to historical customers, then upsert the feed's customers."""
    warehouse = open_warehouse(spark, location)
    feed = read_source(spark, data_dir, "order_feed")
    marts.upsert_customer_dimension(
        warehouse, keep_valid_lines(read_raw_history(spark, data_dir)), 1
    )
    return marts.upsert_customer_dimension(warehouse, keep_valid_lines(feed), 2)
