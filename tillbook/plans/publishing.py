"""Publish data for dashboards, SQL users and BI tools."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.functions.expressions import named_exprs
from tillbook.operators import measures
from tillbook.operators.cleaning import build_fact
from tillbook.operators.dimensions import DIMENSIONS, PRODUCT_KEY
from tillbook.plans.inputs import (
    read_clean_history,
    build_warehouse,
    read_raw_history,
    open_warehouse,
)
from tillbook.sources.csv_files import export_csv, read_export
from tillbook.sources.tables import read_source
from tillbook.warehouse import catalog, exports, lookups, snapshot, star


def export_kpi_snapshot(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the dashboard's KPI snapshot as JSON and read it back as a DataFrame."""
    warehouse = build_warehouse(read_raw_history(spark, data_dir), location)
    path = f"{warehouse.root}/exports/snapshot.json"
    snapshot.write_snapshot(warehouse.fact(), path)
    return snapshot.read_snapshot(spark, path)


def export_kpi_payloads(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the JSON payload for each endpoint and return a summary of the output."""
    warehouse = build_warehouse(read_raw_history(spark, data_dir), location)
    output_dir = f"{warehouse.root}/exports/payloads"
    exports.export_payloads(warehouse.fact(), output_dir)
    return cast_decimals_to_double(exports.describe_payloads(spark, output_dir))


def export_order_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export raw order lines as CSV for BI tools and read them back."""
    output_dir = f"{open_warehouse(spark, location).root}/exports/order_lines"
    export_csv(read_raw_history(spark, data_dir), output_dir)
    return cast_decimals_to_double(read_export(spark, output_dir))


def publish_star_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the star schema, then query it for a report by quarter, region and category."""
    warehouse = build_warehouse(read_raw_history(spark, data_dir), location)
    star.store_derived_tables(warehouse, DIMENSIONS)
    star.publish(warehouse)
    return cast_decimals_to_double(
        catalog.run_sql(spark, catalog.QUARTERLY_STAR_REPORT)
    )


def run_parameterized_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = catalog.CITY_DRILL_DOWN,
    params: tuple = ("Esker's Rest", date(2024, 1, 1), date(2024, 12, 31)),
) -> DataFrame:
    """Run SQL with ``?`` placeholders on the star schema (default: a one-year city drill-down)."""
    catalog.register_views(build_fact(read_raw_history(spark, data_dir)))
    return cast_decimals_to_double(catalog.run_sql(spark, sql, params))


def store_fact_for_lookups(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[date, date] = (date(2024, 11, 25), date(2024, 12, 8)),
    region: str = "Ostvale",
    category: str = "Devices",
    location: str | None = None,
) -> DataFrame:
    """Write a clustered fact table; return totals for date, region, category and combined filters."""
    fact = build_fact(read_raw_history(spark, data_dir))
    path = f"{open_warehouse(spark, location).root}/fact_for_lookups"
    clustered = lookups.write_fact_clustered(fact, path)
    lookup_results = {
        "date": lookups.look_up(clustered, dates=dates),
        "region": lookups.look_up(clustered, region=region),
        "category": lookups.look_up(clustered, category=category),
        "combined": lookups.look_up(clustered, dates, region, category),
    }
    totals = (
        lines.agg(*named_exprs(lookup=f"'{name}'", **measures.LINE_TOTALS))
        for name, lines in lookup_results.items()
    )
    return cast_decimals_to_double(reduce(DataFrame.unionByName, totals))


def measures_by(
    spark: SparkSession,
    data_dir: str,
    dims: tuple[str, ...] = ("order_year", "segment"),
) -> DataFrame:
    """Aggregate revenue, profit and margin by ``dims`` (default: year and segment)."""
    fact = read_clean_history(spark, data_dir, *dims, "sales", "profit")
    return cast_decimals_to_double(measures.measures_by(fact, dims))


def measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and margin for each saved report filter."""
    fact = read_clean_history(
        spark, data_dir, *measures.SLICE_DIMENSIONS, "order_date", "sales", "profit"
    )
    slices = read_source(spark, data_dir, "report_slices")
    return cast_decimals_to_double(measures.measures_by_slice(fact, slices))


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of measures and order counts over year, region, segment and category."""
    fact = read_clean_history(
        spark, data_dir, *measures.CUBE_DIMENSIONS, "order_id", "sales", "profit"
    )
    return cast_decimals_to_double(measures.measures_cube(fact))


def product_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the product hierarchy, including each subtotal's share of its parent."""
    fact = read_clean_history(
        spark, data_dir, *PRODUCT_KEY, "order_id", "quantity", "sales", "profit"
    )
    return cast_decimals_to_double(measures.product_hierarchy_rollup(fact))


def sample_orders_for_bi(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sample 5% of orders, export their weighted lines as CSV and return the sampled orders."""
    output_dir = f"{open_warehouse(spark, location).root}/exports/order_sample"
    return cast_decimals_to_double(
        exports.export_order_sample(read_raw_history(spark, data_dir), output_dir)
    )
