"""Change data capture (CDC) processing for order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.dates import year_month
from tillbook.functions.expressions import named_exprs
from tillbook.functions.rules import VALID_LINE
from tillbook.operators.cleaning import conform, keep_valid_lines
from tillbook.schema import LINE_COLUMNS
from tillbook.workspace import materialize

CHANGE_ORDER = "struct(changed_at, change_id)"


def get_latest_changes(corrections: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest upsert or delete for each ``row_id`` and optional ``per`` columns.

    Uses an aggregation instead of a window so that it also works on streams, and so that lines
    with many changes are partially aggregated before the shuffle.
    """
    payload_cols = [name for name in LINE_COLUMNS if name != "row_id"]
    change_struct = (
        f"struct(change_id, changed_at, change_type, {', '.join(payload_cols)})"
    )
    return (
        conform(corrections)
        .filter("change_type IN ('upsert', 'delete') AND row_id IS NOT NULL")
        .groupBy("row_id", *per)
        .agg(*named_exprs(change=f"max_by({change_struct}, {CHANGE_ORDER})"))
        .select("row_id", *per, "change.*")
    )


def get_upserted_lines(changes: DataFrame) -> DataFrame:
    """Return the valid upserted lines with their ``change_id``."""
    upserts = changes.filter("change_type = 'upsert'")
    return keep_valid_lines(upserts).selectExpr(*LINE_COLUMNS, "change_id")


def prior_period_adjustments(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute the net effect of corrections by booking month (``booked_ym``) and order month.

    Only month-end versions of a line are compared, so its window partition has at most one row
    per month, however many changes it has. An order month's adjustments sum to its total
    restatement.
    """
    month_end_versions = materialize(
        get_latest_changes(
            corrections.select(
                "*", *named_exprs(booked_ym=year_month("date(changed_at)"))
            ),
            per=["booked_ym"],
        ).selectExpr(
            "row_id",
            "booked_ym",
            "lead(booked_ym) OVER (PARTITION BY row_id ORDER BY booked_ym) AS replaced_ym",
            f"change_type = 'upsert' AND {VALID_LINE} AS is_line",
            f"{year_month('order_date')} AS order_ym",
            "sales",
            "coalesce(profit, 0) AS profit",
        )
    )
    first_changes = month_end_versions.groupBy("row_id").agg(
        *named_exprs(replaced_ym="min(booked_ym)")
    )
    original_lines = join_null_safe(fact, materialize(first_changes), ["row_id"])
    return (
        month_end_versions.filter("is_line")
        .unionByName(original_lines, allowMissingColumns=True)
        .selectExpr("*", "stack(2, booked_ym, 1, replaced_ym, -1) AS (month, sign)")
        .filter("month IS NOT NULL")
        .groupBy(*named_exprs(booked_ym="month"), "order_ym")
        .agg(
            *named_exprs(
                lines_added="count_if(sign = 1)",
                lines_removed="count_if(sign = -1)",
                revenue_change="sum(sign * sales)",
                profit_change="sum(sign * profit)",
            )
        )
    )
