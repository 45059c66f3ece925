"""Track the latest state of each corrected line from out-of-order change events."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.rules import VALID_LINE
from tillbook.operators.cleaning import fill_missing_measures
from tillbook.operators.corrections import get_latest_changes
from tillbook.sources.keyed import KeyedTable
from tillbook.streaming.runner import start_stream
from tillbook.warehouse.layout import Warehouse

_STATUS = f"""
    CASE WHEN change_type = 'delete' THEN 'deleted' WHEN {VALID_LINE} THEN 'live' ELSE 'invalid' END
"""
_LIVE_VALUE_COLUMNS = (
    "order_id",
    "order_date",
    "quantity",
    "discount",
    "sales",
    "profit",
)


def corrected_lines(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the latest change, status and (if live) values for each ``row_id``."""
    return warehouse.keyed_table("corrected_lines", ["row_id"])


def track_corrections(
    corrections: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``corrected_lines`` from a stream of corrections.

    The state store holds the latest change for each line, including deletes, so a stale upsert
    can't restore a deleted line. Each batch writes only the affected lines.
    """
    latest_df = (
        fill_missing_measures(get_latest_changes(corrections))
        .selectExpr("*", f"{_STATUS} AS status")
        .selectExpr(
            "row_id",
            "change_id",
            "changed_at",
            "status",
            *(
                f"IF(status = 'live', {column}, NULL) AS {column}"
                for column in _LIVE_VALUE_COLUMNS
            ),
        )
    )
    upsert = corrected_lines(warehouse).upsert
    return start_stream(
        latest_df, warehouse, "corrected_lines", upsert, interval, stateful=True
    )
