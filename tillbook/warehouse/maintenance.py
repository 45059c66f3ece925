"""Incremental fact table updates that rewrite only the affected files or month partitions.

Each job is idempotent and updates the table in a single commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.distributed.sieve import BloomFilter
from tillbook.functions.expressions import fingerprint, named_exprs
from tillbook.operators.cleaning import (
    add_date_parts,
    add_line_key,
    conform,
    enrich,
    keep_valid_lines,
)
from tillbook.operators.corrections import (
    CHANGE_ORDER,
    get_latest_changes,
    get_upserted_lines,
)
from tillbook.operators.shipping import first_dispatches
from tillbook.schema import DERIVED_COLUMNS, LINE_COLUMNS, LINE_KEY
from tillbook.sources.stored import collect_source_files
from tillbook.warehouse.layout import (
    ChangedLines,
    Warehouse,
    prepare_fact_lines,
    add_metadata_columns,
)
from tillbook.workspace import materialize


def append_new_lines(warehouse: Warehouse, raw: DataFrame, batch: str) -> None:
    """Append the lines that have not been loaded before, tagged with ``batch``."""
    new_lines_df = _drop_seen_lines(
        warehouse, materialize(keep_valid_lines(conform(raw)))
    )
    warehouse.fact_table.append(
        prepare_fact_lines(new_lines_df, batch, ranged=True), ranged=True
    )


def _drop_seen_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Drop raw lines whose fingerprint is already stored or tombstoned in their month partition."""
    tables = [
        table
        for table in (warehouse.fact_table, warehouse.retired_lines)
        if table.exists()
    ]
    if not tables:
        return lines_df
    partitions = warehouse.fact_table.partitions_of(add_date_parts(lines_df))
    keyed_df = add_line_key(lines_df)
    incoming_filter = BloomFilter(keyed_df.select(*LINE_KEY))
    keys_df = keyed_df.selectExpr(*LINE_KEY, "false AS is_held")
    for table in tables:
        keys_df = keys_df.union(
            incoming_filter.passing(table.read(partitions)).selectExpr(
                *LINE_KEY, "true"
            )
        )
    status_exprs = named_exprs(is_held="any(is_held)", is_delivered="any(NOT is_held)")
    key_status_df = materialize(
        keys_df.groupBy(*LINE_KEY).agg(*status_exprs).filter("is_delivered")
    )
    seen_count, new_count = key_status_df.selectExpr(
        "count_if(is_held)", "count_if(NOT is_held)"
    ).first()
    if not seen_count:
        return lines_df
    # Filter on the smaller key set (seen or new) to minimize the join input.
    if seen_count < new_count:
        return (
            BloomFilter(key_status_df.filter("is_held").select(*LINE_KEY))
            .unwanted(keyed_df)
            .drop(*LINE_KEY)
        )
    return (
        BloomFilter(key_status_df.filter("NOT is_held").select(*LINE_KEY))
        .wanted(keyed_df)
        .drop(*LINE_KEY)
    )


def _write_tombstones(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Write tombstones for lines that are about to be removed from the fact table.

    A failure before the removal leaves their keys in both tables, which is safe for deduplication.
    """
    tombstones = warehouse.retired_lines
    tombstones.append(
        tombstones.unseen(lines_df.select(*LINE_KEY, "order_ym"), LINE_KEY)
    )


def reload_months(warehouse: Warehouse, raw: DataFrame, batch: str) -> None:
    """Overwrite each month partition for which ``raw`` has at least one valid line."""
    table = warehouse.fact_table
    lines_df = materialize(
        prepare_fact_lines(raw.filter("order_date IS NOT NULL"), batch)
    )
    if table.exists():
        existing_df = table.read(table.partitions_of(lines_df))
        _write_tombstones(
            warehouse,
            existing_df.join(lines_df.select(*LINE_KEY), list(LINE_KEY), "left_anti"),
        )
    table.replace_partitions(lines_df)


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> ChangedLines:
    """Merge a change log of upserts and deletes, applying the latest change per ``row_id``.

    The ``applied_changes`` table tracks the last change applied to each row, so a late-arriving
    older change can neither overwrite a newer one nor restore a deleted line.
    """
    table = warehouse.fact_table
    base_version = table.last_commit().number
    applied_table = warehouse.keyed_table("applied_changes", ["row_id"])
    changes_df = materialize(get_latest_changes(corrections))
    if applied_table.exists():
        changes_df = materialize(
            changes_df.join(applied_table.read(changes_df), "row_id", "left")
            .filter(f"({CHANGE_ORDER} < last_change) IS NOT TRUE")
            .drop("last_change")
        )

    keyed_df = get_upserted_lines(changes_df).select("*", *fingerprint(LINE_COLUMNS))
    upserts_df = add_metadata_columns(
        enrich(keyed_df), "correction", change_id="change_id"
    )
    changed_ids_df = changes_df.select("row_id")
    bloom_filter = BloomFilter(changed_ids_df)
    files = table.files_holding(bloom_filter.wanted)
    candidates_df = materialize(bloom_filter.passing(table.read_files(files)))
    _write_tombstones(
        warehouse,
        join_null_safe(candidates_df, changed_ids_df, ["row_id"], "left_semi"),
    )
    false_positives_df = join_null_safe(
        candidates_df, changed_ids_df, ["row_id"], "left_anti"
    )
    replacement_df = false_positives_df.unionByName(
        upserts_df, allowMissingColumns=True
    )
    table.replace_files(files, replacement_df, keep=bloom_filter.failing)

    # Record progress last, so a retry after a failure simply merges the same changes again.
    applied_table.upsert(
        changes_df.select("row_id", *named_exprs(last_change=CHANGE_ORDER))
    )
    return ChangedLines(
        base_version, candidates_df.unionByName(upserts_df, allowMissingColumns=True)
    )


def apply_shipment_notices(warehouse: Warehouse, notices: DataFrame) -> ChangedLines:
    """Backfill lines ingested without a ship date, using their order's earliest dispatch date."""
    table = warehouse.fact_table
    base_version = table.last_commit().number
    dispatches_df = materialize(first_dispatches(notices))
    update_condition = """
        dispatched_on IS NOT NULL
        AND (ship_date IS NULL OR (shipped_by_notice AND dispatched_on < ship_date))
    """
    candidates_df = table.read_located().filter(
        "ship_date IS NULL OR shipped_by_notice"
    )
    orders_df = candidates_df.select(
        "_file", "order_id", "ship_date", "shipped_by_notice"
    ).distinct()
    affected_df = join_null_safe(orders_df, dispatches_df, ["order_id"]).filter(
        update_condition
    )
    updates_df = materialize(affected_df.select("_file", "order_id", "dispatched_on"))

    if files := collect_source_files(updates_df):
        lines_df = table.read_located(files).drop(*DERIVED_COLUMNS)
        backfilled_df = _add_dispatch_dates(
            lines_df, updates_df, len(files)
        ).withColumns(
            {
                "ship_date": F.expr(
                    f"IF({update_condition}, dispatched_on, ship_date)"
                ),
                "shipped_by_notice": F.expr(
                    f"shipped_by_notice OR ({update_condition})"
                ),
            }
        )
        table.replace_files(
            files, enrich(backfilled_df.drop("dispatched_on")), ranged=True
        )
    return ChangedLines(base_version, updates_df.select("order_id"))


def _add_dispatch_dates(
    lines_df: DataFrame, updates_df: DataFrame, num_files: int
) -> DataFrame:
    """Add ``dispatched_on`` in a single shuffle that keeps each file's lines in one partition."""
    combined_df = lines_df.unionByName(updates_df, allowMissingColumns=True).withColumn(
        "_file", F.xxhash64("_file")
    )
    earliest_dispatch_sql = "min(dispatched_on) OVER (PARTITION BY _file, order_id)"
    # Use twice as many range partitions as files, so no two large files share a partition.
    return (
        combined_df.repartitionByRange(2 * num_files, "_file")
        .withColumn("_is_line", F.isnull("dispatched_on"))
        .withColumn("dispatched_on", F.expr(earliest_dispatch_sql))
        .filter("_is_line")
        .drop("_file", "_is_line")
    )
