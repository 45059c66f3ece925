"""Match live orders to their dispatch notices."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs
from tillbook.operators.cleaning import conform, keep_valid_lines
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.stored import Batch
from tillbook.streaming.runner import start_stream
from tillbook.warehouse.layout import Warehouse


def order_fulfillment(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each order's placement time, ship time and overdue flag."""
    return warehouse.keyed_table("order_fulfillment", ["order_id"])


def track_fulfillment(
    feed: DataFrame,
    notices: DataFrame,
    warehouse: Warehouse,
    deadline_hours: int = 336,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``order_fulfillment``; an order is overdue until a notice shows it shipped on time.

    A late line can move an order's placement time earlier and change which notice matches, and a
    stream-stream join cannot retract its output. Instead, the state store holds each order's
    placement time, and notices are stored in ``dispatches``, partitioned by week. Each batch
    recomputes the affected orders, reading only the weeks between placement and deadline.
    """
    orders_df = keep_valid_lines(conform(feed)).selectExpr(
        "order_id", "sent_at AS placed_at"
    )
    # Duplicate each notice with a null shipped_at so the aggregation emits its order's placed_at.
    exploded_notices_df = (
        notices.select("order_id", "shipped_at")
        .dropna()
        .selectExpr("order_id", "explode(array(shipped_at, NULL)) AS shipped_at")
    )
    updates_df = (
        orders_df.dropna()
        .unionByName(exploded_notices_df, allowMissingColumns=True)
        .groupBy("order_id", "shipped_at")
        .agg(*named_exprs(placed_at="min(placed_at)"))
    )
    dispatch_table = warehouse.table("dispatches", ["week"])
    deadline = f"timestampadd(HOUR, {deadline_hours}, placed_at)"
    weeks = f"sequence({_truncate_to_week('placed_at')}, {_truncate_to_week(deadline)}, INTERVAL 7 DAYS)"

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        dispatches_df = batch_df.filter("shipped_at IS NOT NULL").drop("placed_at")
        dispatch_table.append(
            dispatches_df.select(
                "*", *named_exprs(week=_truncate_to_week("shipped_at"))
            ),
            batch,
        )

        placed_df = batch_df.filter("placed_at IS NOT NULL").drop("shipped_at")
        partitions = dispatch_table.partitions_of(
            placed_df.selectExpr(f"explode({weeks}) AS week")
        )
        fulfillment_df = (
            join_null_safe(dispatch_table.read(partitions), placed_df, ["order_id"])
            .filter(f"shipped_at BETWEEN placed_at AND {deadline}")
            .unionByName(placed_df, allowMissingColumns=True)
            .groupBy("order_id", "placed_at")
            .agg(*named_exprs(shipped_at="min(shipped_at)"))
        )
        status_exprs = named_exprs(
            fulfillment_days="datediff(date(shipped_at), date(placed_at))",
            overdue="shipped_at IS NULL",
        )
        order_fulfillment(warehouse).upsert(
            fulfillment_df.select("*", *status_exprs), batch
        )

    return start_stream(
        updates_df,
        warehouse,
        "order_fulfillment",
        process_batch,
        interval,
        stateful=True,
    )


def _truncate_to_week(timestamp_expr: str) -> str:
    return f"trunc(date({timestamp_expr}), 'WEEK')"
