"""Apply numbered steps to a persistent warehouse and record each one in the load log."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tillbook.sources.stored import Batch
from tillbook.warehouse import maintenance, star
from tillbook.warehouse.layout import ChangedLines, Warehouse
from tillbook.warehouse.loading import load_lines
from tillbook.workspace import scratch_scope

logger = logging.getLogger(__name__)

# Loaders take raw order lines and a batch label; change handlers modify stored lines.
DELIVERY_LOADERS = {
    "load": load_lines,
    "append": maintenance.append_new_lines,
    "reload-months": maintenance.reload_months,
}
CHANGE_HANDLERS = {
    "merge": maintenance.merge_corrections,
    "ship": maintenance.apply_shipment_notices,
}

# The log tracks the line count of one closed period to make late-arriving changes visible.
MONITORED_DATES = (date(2024, 11, 25), date(2024, 12, 8))

_LOG_ENTRY_SQL = """
    SELECT
        int(:step) AS step,
        :action AS action,
        current_timestamp() AS finished_at,
        bigint(:rows_in) AS rows_in,
        bigint(:rows_dropped) AS rows_dropped,
        lines.*,
        (SELECT count(*) FROM dim_product) AS product_rows,
        (SELECT count(*) FROM dim_customer) AS customer_rows,
        (SELECT count(*) FROM dim_date) AS date_rows,
        (SELECT count(*) FROM fact_orders) AS order_rows
    FROM (
        SELECT
            count(*) AS line_items,
            count_if(fulfillment_days IS NULL) AS untimed_lines,
            count_if(order_date BETWEEN :first AND :last) AS lookup_lines,
            coalesce(sum(sales), 0) AS revenue,
            coalesce(sum(profit), 0) AS profit
        FROM fact_sales
    ) lines
"""


def load_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed step, with its row counts and the resulting table metrics."""
    return warehouse.table("load_log").read().orderBy("step")


def run_step(
    warehouse: Warehouse, action: str, input_df: DataFrame, step: int | None = None
) -> None:
    """Run an action from ``DELIVERY_LOADERS`` or ``CHANGE_HANDLERS``, then publish and log it.

    A step is complete once it is logged, and is skipped on reruns; until then it is safe to retry.
    ``step`` defaults to the one after the last completed step.
    """
    last_completed_step = get_last_completed_step(warehouse)
    step = last_completed_step + 1 if step is None else step
    if step <= last_completed_step:
        star.publish(warehouse)
        return
    with scratch_scope(warehouse.spark):
        rows_in, rows_dropped, changed_lines = input_df.count(), None, None
        if action in DELIVERY_LOADERS:
            batch_label = f"{action}-{step}"
            DELIVERY_LOADERS[action](warehouse, input_df, batch_label)
            rows_dropped = (
                rows_in
                - warehouse.fact_table.read().filter(f"batch = '{batch_label}'").count()
            )
        else:
            changed_lines = CHANGE_HANDLERS[action](warehouse, input_df)
        publish_and_log_step(
            warehouse, step, action, rows_in, rows_dropped, changed_lines
        )


def get_last_completed_step(warehouse: Warehouse) -> int:
    """Return the number of the last completed step, or 0 if there is none."""
    return warehouse.table("load_log").last_commit().last_batches.get("step", 0)


def publish_and_log_step(
    warehouse: Warehouse,
    step: int,
    action: str,
    rows_in: int,
    rows_dropped: int | None,
    changed_lines: ChangedLines | None = None,
) -> None:
    """Update the derived tables, publish them with the fact table, and log their metrics."""
    star.store_derived_tables(warehouse, changed=changed_lines)
    star.publish(warehouse)
    step_stats = {
        "step": step,
        "action": action,
        "rows_in": rows_in,
        "rows_dropped": rows_dropped,
    }
    log_entry_df = warehouse.spark.sql(
        _LOG_ENTRY_SQL, step_stats | dict(zip(("first", "last"), MONITORED_DATES))
    )
    warehouse.table("load_log").append(log_entry_df, Batch("step", step))
    logger.info("%s: %s", warehouse.root, step_stats)
