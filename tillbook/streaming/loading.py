"""Streaming ingestion into the fact table.

Lines are deduplicated against the stored table, so neither lines loaded by another job nor
batches retried after a restart create duplicates. The published views are refreshed after
each batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.expressions import named_exprs
from tillbook.functions.rules import REJECTION_REASON
from tillbook.operators.cleaning import conform
from tillbook.schema import LINE_COLUMNS, LINE_SCHEMA
from tillbook.sources.stored import Batch
from tillbook.sources.text_lines import number_lines, stream_text_files
from tillbook.streaming.runner import start_stream
from tillbook.warehouse import star
from tillbook.warehouse.layout import Warehouse
from tillbook.warehouse.loading import ingest_records, load_lines
from tillbook.warehouse.maintenance import append_new_lines


def load_feed(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each live order line once; invalid messages go to ``rejected_messages``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        rejected_df = batch_df.select(
            "*", *named_exprs(reason=REJECTION_REASON)
        ).filter("reason IS NOT NULL")
        warehouse.table("rejected_messages").append(rejected_df, batch)
        append_new_lines(
            warehouse, batch_df.selectExpr(*LINE_COLUMNS), f"feed-{batch.number}"
        )
        star.publish(warehouse)

    return start_stream(conform(feed), warehouse, "load_feed", process_batch, interval)


def load_landing_files(
    folder: str,
    warehouse: Warehouse,
    files_per_batch: int = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each CSV file that lands under ``folder``; bad records go to ``malformed_records``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        raw_df = ingest_records(warehouse, number_lines(batch_df), batch)
        append_new_lines(warehouse, raw_df, f"files-{batch.number}")
        star.publish(warehouse)

    if not warehouse.fact_table.exists():
        # Create an empty table so reports can query it before the first file arrives.
        load_lines(warehouse, warehouse.spark.createDataFrame([], LINE_SCHEMA).limit(0))
    landing_df = stream_text_files(warehouse.spark, folder, files_per_batch)
    return start_stream(
        landing_df, warehouse, "load_landing_files", process_batch, interval
    )
