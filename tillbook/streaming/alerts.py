"""Alerts for products whose daily losses reach a threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import fingerprint, named_exprs
from tillbook.operators.cleaning import conform, keep_valid_lines
from tillbook.schema import LINE_COLUMNS, LINE_KEY
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.stored import Batch
from tillbook.streaming.runner import start_stream
from tillbook.warehouse.layout import Warehouse
from tillbook.workspace import materialize

ALERT_KEY = ("product_name", "alert_date")


def loss_alerts(warehouse: Warehouse) -> KeyedTable:
    """Return the alerts table, with one row per product and day whose losses reached the limit."""
    return warehouse.keyed_table("loss_alerts", ALERT_KEY)


def find_first_breaches(losses_df: DataFrame, limit: int | Decimal) -> DataFrame:
    """Find when the cumulative ``loss`` first reaches ``limit`` for each product and day.

    Locate the second of the breach first, then the timestamp within that second, so no window
    partition exceeds a million rows regardless of how many lines a product has.
    """
    partition_columns = ", ".join(ALERT_KEY)
    bucketed_df = losses_df.selectExpr(
        "*",
        "hour(sent_at) * 3600 + minute(sent_at) * 60 + second(sent_at) AS second_of_day",
    )
    agg_exprs = named_exprs(loss="sum(loss)", lines="count(*)")

    window_by_second = f"OVER (PARTITION BY {partition_columns} ORDER BY second_of_day)"
    breach_seconds_df = (
        bucketed_df.groupBy(*ALERT_KEY, "second_of_day")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"sum(loss) {window_by_second} - loss AS loss_before",
            f"sum(lines) {window_by_second} - lines AS lines_before",
        )
        .filter(f"loss_before < {limit} AND loss_before + loss >= {limit}")
        .drop("loss", "lines")
    )
    window_by_timestamp = f"OVER (PARTITION BY {partition_columns} ORDER BY sent_at)"
    return (
        join_null_safe(bucketed_df, breach_seconds_df, [*ALERT_KEY, "second_of_day"])
        .groupBy(*ALERT_KEY, "loss_before", "lines_before", "sent_at")
        .agg(*agg_exprs)
        .selectExpr(
            *ALERT_KEY,
            "sent_at AS alert_at",
            f"loss_before + sum(loss) {window_by_timestamp} AS loss_at_alert",
            f"lines_before + sum(lines) {window_by_timestamp} AS lines_at_alert",
            "loss",
        )
        .filter(f"loss_at_alert >= {limit} AND loss_at_alert - loss < {limit}")
        .drop("loss")
    )


def track_loss_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    limit: int | Decimal = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``loss_alerts``. Profits don't offset losses, and late data can revise an alert.

    Loss-making lines are partitioned by day; each batch recomputes only its products and days.
    """
    loss_table = warehouse.table("loss_lines", ["alert_date"])
    losses_df = (
        keep_valid_lines(conform(feed))
        .filter("profit < 0 AND sent_at IS NOT NULL AND product_name IS NOT NULL")
        .select(
            *fingerprint(["sent_at", *LINE_COLUMNS]),
            "product_name",
            "sent_at",
            *named_exprs(loss="-profit", alert_date="date(sent_at)"),
        )
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        loss_table.append(loss_table.unseen(batch_df.distinct(), LINE_KEY))
        keys_df = materialize(batch_df.select(*ALERT_KEY).distinct())
        affected_df = join_null_safe(
            loss_table.read(loss_table.partitions_of(keys_df)),
            keys_df,
            ALERT_KEY,
            "left_semi",
        )
        loss_alerts(warehouse).upsert(find_first_breaches(affected_df, limit), batch)

    return start_stream(losses_df, warehouse, "loss_alerts", process_batch, interval)
