"""Running totals over deduplicated order lines from the live feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.amounts import rounded_ratio
from tillbook.functions.dates import hour_start
from tillbook.functions.expressions import fingerprint, named_exprs
from tillbook.operators.cleaning import (
    conform,
    enrich,
    fill_missing_measures,
    keep_valid_lines,
)
from tillbook.schema import LINE_COLUMNS, LINE_KEY
from tillbook.sources.stored import Batch, StoredTable
from tillbook.streaming.runner import start_stream
from tillbook.warehouse.layout import Warehouse
from tillbook.workspace import materialize

# Maps each live KPI breakdown to its grouping column.
BREAKDOWNS = {
    "month": "order_ym",
    "region": "region",
    "category": "category",
    "segment": "segment",
}

# A fixed type stops decimal precision from widening with each aggregation.
TOTAL_AMOUNT = "decimal(28,4)"


def _add_to_totals(
    table: StoredTable, df: DataFrame, keys: Sequence[str], batch: Batch
) -> None:
    """Merge new order lines into a small table of running totals."""
    partial_totals_df = df.selectExpr(
        *keys, "1L AS line_items", "sales AS revenue", "profit"
    )
    if table.exists():
        partial_totals_df = table.read().unionByName(partial_totals_df)
    agg_exprs = named_exprs(
        line_items="sum(line_items)",
        revenue=f"CAST(sum(revenue) AS {TOTAL_AMOUNT})",
        profit=f"CAST(sum(profit) AS {TOTAL_AMOUNT})",
    )
    table.replace(partial_totals_df.groupBy(*keys).agg(*agg_exprs), batch)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task; an aggregation combines
    them before the shuffle. In a stream, ``current_timestamp()`` is the checkpointed batch time and
    is stable across retries, so a row is new exactly when its first and last batch times match.
    """
    return (
        stream_df.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*stream_df.columns)
        .agg(*named_exprs(is_new="min(batch_time) = max(batch_time)"))
        .filter("is_new")
        .drop("is_new")
    )


def track_live_kpis(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_kpis``: totals overall and by month, region, category and segment.

    Lines are deduplicated in the state store, so batch cost does not grow with the feed's history.
    """
    lines_df = enrich(
        keep_valid_lines(conform(feed)).select("*", *fingerprint(LINE_COLUMNS))
    )
    new_lines_df = deduplicate_stream(
        lines_df.select(*LINE_KEY, *BREAKDOWNS.values(), "sales", "profit")
    )
    stack_args = ", ".join(f"'{name}', {column}" for name, column in BREAKDOWNS.items())
    stack_expr = f"stack({len(BREAKDOWNS) + 1}, 'total', string(NULL), {stack_args})"

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        unpivoted_df = batch_df.selectExpr(
            f"{stack_expr} AS (breakdown, label)", "sales", "profit"
        )
        _add_to_totals(
            warehouse.table("live_kpis"), unpivoted_df, ["breakdown", "label"], batch
        )

    return start_stream(
        new_lines_df, warehouse, "live_kpis", process_batch, interval, stateful=True
    )


def live_kpis(warehouse: Warehouse) -> DataFrame:
    """Return the current live KPIs and profit margins, rounded for display."""
    display_exprs = named_exprs(
        revenue="double(round(revenue, 2))",
        profit="double(round(profit, 2))",
        margin_pct=rounded_ratio("100 * profit", "revenue", 2),
    )
    return (
        warehouse.table("live_kpis")
        .read()
        .select("breakdown", "label", "line_items", *display_exprs)
    )


def track_hourly_revenue(
    feed: DataFrame,
    warehouse: Warehouse,
    max_delay_hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_revenue``, grouped by ``sent_at`` hour and region.

    Messages with no ``sent_at`` or delayed beyond ``max_delay_hours`` go to ``late_messages``.
    Duplicates share a ``sent_at``, so deduplication reads only the batch's date partitions.
    """
    is_on_time = f"timestampadd(HOUR, {max_delay_hours}, sent_at) >= received_at"
    hourly_table = warehouse.table("hourly_revenue")
    seen_keys_table = warehouse.table("hourly_revenue_lines", ["sent_on"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.table("late_messages").append(
            batch_df.filter(f"({is_on_time}) IS NOT TRUE"), batch
        )
        keyed_df = keep_valid_lines(batch_df.filter(is_on_time)).select(
            "*",
            *fingerprint(["sent_at", *LINE_COLUMNS]),
            *named_exprs(sent_on="date(sent_at)", hour_start=hour_start("sent_at")),
        )
        lines_df = fill_missing_measures(keyed_df).select(
            *LINE_KEY, "sent_on", "hour_start", "region", "sales", "profit"
        )
        new_lines_df = materialize(
            seen_keys_table.unseen(lines_df.distinct(), LINE_KEY)
        )
        _add_to_totals(hourly_table, new_lines_df, ["hour_start", "region"], batch)
        # Record the keys last so that a retried batch identifies the same lines as new.
        seen_keys_table.append(new_lines_df.select(*LINE_KEY, "sent_on"))

    return start_stream(
        conform(feed), warehouse, "hourly_revenue", process_batch, interval
    )
