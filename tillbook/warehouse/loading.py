"""Full loads of the fact table from raw lines or CSV files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.csv_records import parse_records, filter_well_formed
from tillbook.sources.stored import Batch
from tillbook.warehouse import star
from tillbook.warehouse.layout import Warehouse, prepare_fact_lines
from tillbook.warehouse.snapshot import write_snapshot
from tillbook.workspace import materialize

logger = logging.getLogger(__name__)


def load_lines(warehouse: Warehouse, raw: DataFrame, batch: str = "initial") -> None:
    """Overwrite the warehouse's fact table with the cleaned and enriched ``raw`` lines.

    This also clears the tombstones, so previously removed lines can be appended again.
    """
    warehouse.fact_table.replace(
        prepare_fact_lines(raw, batch, ranged=True), ranged=True
    )
    if (tombstones := warehouse.retired_lines).exists():
        tombstones.replace(tombstones.read().limit(0))


def _split_records(csv_lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines once and split them into raw order lines and malformed records."""
    malformed_text = F.expr("IF(malformed, line_text, NULL)")
    records_df = materialize(
        parse_records(csv_lines_df).withColumn("line_text", malformed_text)
    )
    raw_df = filter_well_formed(records_df).drop("file_name", "line_no")
    return raw_df, records_df.filter("malformed").select(
        "file_name", "line_no", "line_text"
    )


def ingest_records(
    warehouse: Warehouse, csv_lines_df: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Return an incremental batch's raw lines, quarantining bad rows in ``malformed_records``."""
    raw_df, malformed_df = _split_records(csv_lines_df)
    quarantine = warehouse.table("malformed_records")
    if batch is None and quarantine.exists():
        malformed_df = malformed_df.subtract(quarantine.read())
    quarantine.append(malformed_df, batch)
    return raw_df


def load_csv(
    warehouse: Warehouse, csv_lines_df: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Overwrite the fact table from CSV exports, publish it, and return the load's row counts.

    Malformed records go to the ``malformed_records`` table and the counts to ``load_report``.
    If ``run_id`` is given and that run has already completed, the load is skipped.
    """
    report = warehouse.table("load_report")
    batch = None if run_id is None else Batch("load", run_id)
    if not report.last_commit().includes(batch):
        raw_df, malformed_df = _split_records(csv_lines_df)
        quarantine = warehouse.table("malformed_records")
        quarantine.replace(malformed_df)
        load_lines(warehouse, raw_df)
        report.replace(
            _count_rows_by_stage(quarantine.read(), raw_df, warehouse.fact()), batch
        )
    star.publish(warehouse)
    counts_df = report.read()
    if logger.isEnabledFor(logging.INFO):
        logger.info("Loaded %s: %s", warehouse.root, counts_df.first().asDict())
    return counts_df


def _count_rows_by_stage(
    malformed_df: DataFrame, raw: DataFrame, fact_df: DataFrame
) -> DataFrame:
    return (
        malformed_df.selectExpr("'malformed' AS stage")
        .union(raw.selectExpr("'in'"))
        .union(fact_df.selectExpr("'out'"))
        .selectExpr(
            *(
                f"count_if(stage = '{s}') AS rows_{s}"
                for s in ("malformed", "in", "out")
            )
        )
        .selectExpr("*", "rows_in - rows_out AS rows_dropped")
    )


def refresh(
    warehouse: Warehouse,
    csv_lines_df: DataFrame,
    snapshot_path: str,
    run_id: int | None = None,
) -> DataFrame:
    """Load CSV exports, export the KPI snapshot, and return the load's row counts.

    A failed load exports nothing. A retry with the same ``run_id`` skips a completed load.
    """
    counts_df = load_csv(warehouse, csv_lines_df, run_id)
    write_snapshot(warehouse.fact(), snapshot_path)
    return counts_df
