"""Data marts derived from the fact table and maintained incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.distributed.ranking import add_row_numbers
from tillbook.functions.expressions import named_exprs
from tillbook.operators.cleaning import enrich
from tillbook.operators.corrections import get_latest_changes, get_upserted_lines
from tillbook.operators.dimensions import CUSTOMER_KEY
from tillbook.warehouse.layout import Warehouse
from tillbook.workspace import materialize

MONTHLY_KPI_KEY = ("order_ym", "region")

# Maps each monthly measure to the per-line expression that it sums.
_MONTHLY_MEASURES = {"lines": "1", "revenue": "sales", "profit": "profit"}


def publish_monthly_kpis(warehouse: Warehouse, fact_df: DataFrame) -> None:
    """Write the ``monthly_kpis`` baseline: line count, revenue and profit by month and region."""
    aggregations = {
        f"{name}_{suffix}": f"sum({expr})"
        for name, expr in _MONTHLY_MEASURES.items()
        for suffix in ("before", "after")
    }
    warehouse.table("monthly_kpis").replace(
        fact_df.groupBy(*MONTHLY_KPI_KEY).agg(*named_exprs(**aggregations))
    )


def restate_monthly_kpis(
    warehouse: Warehouse, fact_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Update the ``_after`` measures of ``monthly_kpis`` and return the table.

    ``fact_df`` holds the lines as originally published and ``corrections_df`` all changes since.
    Only the corrected lines are aggregated, and their deltas are added to the ``_before``
    measures. Those baseline values never change, so restating is idempotent.
    """
    table = warehouse.table("monthly_kpis")
    changes_df = materialize(get_latest_changes(corrections_df))

    def compute_deltas(lines_df: DataFrame, sign: str) -> DataFrame:
        delta_exprs = (
            f"{sign}{expr} AS {name}_change" for name, expr in _MONTHLY_MEASURES.items()
        )
        return lines_df.selectExpr(*MONTHLY_KPI_KEY, *delta_exprs)

    removed_df = compute_deltas(
        join_null_safe(fact_df, changes_df.select("row_id"), ["row_id"], "left_semi"),
        "-",
    )
    added_df = compute_deltas(enrich(get_upserted_lines(changes_df)), "+")
    aggregations = {}
    for name in _MONTHLY_MEASURES:
        baseline_sql = f"coalesce(sum({name}_before), 0)"
        aggregations[f"{name}_before"] = baseline_sql
        aggregations[f"{name}_after"] = (
            f"{baseline_sql} + coalesce(sum({name}_change), 0)"
        )
    table.replace(
        table.read()
        .unionByName(removed_df.unionByName(added_df), allowMissingColumns=True)
        .groupBy(*MONTHLY_KPI_KEY)
        .agg(*named_exprs(**aggregations))
        .filter("lines_before > 0 OR lines_after > 0")
    )
    return table.read()


def upsert_customer_dimension(
    warehouse: Warehouse, fact_df: DataFrame, load_id: int
) -> DataFrame:
    """Upsert a load's customers into ``customer_dimension`` and return the table.

    An existing natural key keeps its ``customer_key`` and has its date range extended. New ones
    get sequential surrogate keys, starting after the current maximum.
    """
    table = warehouse.keyed_table("customer_dimension", CUSTOMER_KEY)
    incoming_df = fact_df.groupBy(*CUSTOMER_KEY).agg(
        *named_exprs(
            customer_key="bigint(NULL)",
            first_load=f"int({load_id})",
            first_order_date="min(order_date)",
            last_order_date="max(order_date)",
        )
    )
    merged_df = materialize(
        table.with_current(incoming_df)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *named_exprs(
                customer_key="max(customer_key)",
                first_load="min(first_load)",
                first_order_date="min(first_order_date)",
                last_order_date="max(last_order_date)",
            )
        )
    )
    max_key = F.lit(0)
    if table.exists():
        max_key = (
            table.versions.read().selectExpr("coalesce(max(customer_key), 0)").scalar()
        )
    new_customers_df = (
        add_row_numbers(merged_df.filter("customer_key IS NULL"), CUSTOMER_KEY)
        .withColumn("customer_key", max_key + F.col("position"))
        .select(*merged_df.columns)
    )
    table.upsert(
        merged_df.filter("customer_key IS NOT NULL").unionByName(new_customers_df)
    )
    return table.read().selectExpr("customer_key", "* EXCEPT (customer_key)")
