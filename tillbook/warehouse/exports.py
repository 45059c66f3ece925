"""Exports for web and BI consumers: KPI endpoint payloads and an order sample.

Compute KPIs from a stored fact table, so they share the same input and none recomputes the load.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import named_exprs
from tillbook.operators import kpis
from tillbook.operators.cleaning import build_fact, build_fact_columns
from tillbook.operators.orders import sample_orders, filter_sampled_lines
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import export_csv
from tillbook.sources.editions import new_edition
from tillbook.workspace import materialize

ENDPOINTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": kpis.summary,
    "monthly-trend": kpis.monthly_trend,
    "by-region": kpis.by_region,
    "by-category": kpis.by_category,
    "top-customers": kpis.top_customers,
    "segment-mix": kpis.segment_mix,
    "discount-impact": lambda fact_df: kpis.discount_impact(fact_df).drop("line_items"),
}


def build_endpoint_payload(fact_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the sorted records for an endpoint."""
    if endpoint not in ENDPOINTS:
        raise ValueError(
            f"Unknown endpoint {endpoint!r}; choose from {', '.join(ENDPOINTS)}"
        )
    return ENDPOINTS[endpoint](fact_df)


def export_kpi_json(fact_df: DataFrame, endpoint: str, path: str) -> None:
    """Write an endpoint's records to ``path`` as JSON Lines, replacing any previous export."""
    _write_payload(build_endpoint_payload(fact_df, endpoint), path)


def export_payloads(
    fact_df: DataFrame, folder: str, endpoints: Sequence[str] = tuple(ENDPOINTS)
) -> None:
    """Write the endpoints concurrently, each to ``folder/<endpoint>``.

    An unknown endpoint raises ``ValueError`` before any payload is written.
    """
    payloads = {
        f"{folder}/{name}": build_endpoint_payload(fact_df, name) for name in endpoints
    }
    write_tasks = [
        partial(_write_payload, records, path) for path, records in payloads.items()
    ]
    run_concurrently(fact_df.sparkSession, write_tasks)


def _write_payload(records: DataFrame, path: str) -> None:
    with new_edition(records.sparkSession, path) as version_dir:
        records.write.json(version_dir, ignoreNullFields=False)


def describe_payloads(
    spark: SparkSession, folder: str, endpoints: Sequence[str] = tuple(ENDPOINTS)
) -> DataFrame:
    """Return the record count, field names and total revenue of each exported payload."""
    amounts_sql = (
        "from_json(value, 'revenue decimal(30,2), total_revenue decimal(30,2)')"
    )
    records_df = spark.read.text([f"{folder}/{name}" for name in endpoints]).select(
        *named_exprs(
            endpoint="split_part(_metadata.file_path, '/', -2)",
            fields="array_join(sort_array(json_object_keys(value)), ',')",
            revenue=f"coalesce({amounts_sql}.revenue, {amounts_sql}.total_revenue)",
        )
    )
    endpoints_df = spark.range(1).select(
        F.explode(F.lit(list(endpoints))).alias("endpoint")
    )
    return (
        records_df.unionByName(endpoints_df, allowMissingColumns=True)
        .groupBy("endpoint")
        .agg(
            *named_exprs(
                records="count(fields)", fields="max(fields)", revenue="sum(revenue)"
            )
        )
    )


def export_order_sample(raw: DataFrame, path: str, one_in: int = 20) -> DataFrame:
    """Sample orders, write their cleaned lines and weights as CSV, and return the sample."""
    fact_df = build_fact_columns(raw, "order_id", "order_date", "sales")
    sample_df = materialize(sample_orders(fact_df, one_in))
    export_csv(build_fact(filter_sampled_lines(raw, sample_df, one_in)), path)
    return sample_df
