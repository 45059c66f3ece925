"""Maintain the star schema around ``fact_sales`` and publish its tables as SQL views."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tillbook.distributed.joins import join_null_safe
from tillbook.distributed.ranking import aggregate_in_order
from tillbook.distributed.sieve import BloomFilter
from tillbook.functions.expressions import quoted
from tillbook.operators.dimensions import DIMENSIONS
from tillbook.operators.orders import ORDER_AGGREGATES
from tillbook.session import run_concurrently
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.stored import Batch
from tillbook.warehouse.layout import ChangedLines, Warehouse
from tillbook.warehouse.metastore import register_table_view
from tillbook.workspace import materialize, scratch_scope

_ORDER_COLUMNS = ", ".join(f"{sql} AS {name}" for name, sql in ORDER_AGGREGATES.items())

# SQL templates over the fact table, used both to materialize each table and to define its view.
DERIVED_TABLES = {
    **{
        name: f"SELECT DISTINCT {', '.join(key)} FROM {{fact}}"
        for name, key in DIMENSIONS.items()
    },
    "fact_orders": (
        f"SELECT order_id, {_ORDER_COLUMNS} FROM {{fact}} WHERE order_id IS NOT NULL GROUP BY 1"
    ),
}
DATABASE_FILE = "_DATABASE"


def store_derived_tables(
    warehouse: Warehouse,
    names: Collection[str] = DERIVED_TABLES,
    changed: ChangedLines | None = None,
) -> None:
    """Bring the stored dimensions and the order table up to date with the fact table."""
    run_concurrently(
        warehouse.spark,
        [partial(_update_derived_table, warehouse, name, changed) for name in names],
    )


def _update_derived_table(
    warehouse: Warehouse, name: str, changed: ChangedLines | None
) -> None:
    """Derive anew the keys of the changed lines; after a full load, all.

    Unless ``changed`` holds all that the table has missed, every line of a changed file counts.
    """
    fact_table = warehouse.fact_table
    fact_version = _get_fact_version(warehouse)
    key_columns = DIMENSIONS.get(name, ["order_id"])
    table = warehouse.table(name, sort_by=[] if name in DIMENSIONS else key_columns)
    last_commit = table.last_commit()
    if last_commit.includes(fact_version):
        return
    base_version = last_commit.last_batches.get(fact_version.writer, 0)
    if changed and changed.since == base_version:
        lines_df, is_append_only = changed.lines, False
    elif file_changes := fact_table.changes_since(base_version):
        removed_files, added_files = file_changes
        lines_df = fact_table.read_files(removed_files + added_files)
        is_append_only = not removed_files
    else:
        table.replace(
            _build_derived_table(name, fact_table.read()), fact_version, ranged=True
        )
        return
    if not set(key_columns) <= set(lines_df.columns):
        table.append(table.read().limit(0), fact_version)
        return

    with scratch_scope(warehouse.spark):
        bloom_filter = BloomFilter(lines_df.select(*key_columns))
        if name in DIMENSIONS and is_append_only:
            existing_df = bloom_filter.passing(table.read())
            table.append(
                join_null_safe(
                    _build_derived_table(name, lines_df),
                    existing_df,
                    key_columns,
                    "left_anti",
                ),
                fact_version,
            )
            return
        # Bloom filter false positives are harmless: those keys are recomputed to the same rows.
        recomputed_df = _build_derived_table(
            name, bloom_filter.passing(fact_table.read())
        )
        files = table.files_holding(bloom_filter.passing)
        table.replace_files(
            files, recomputed_df, fact_version, ranged=True, keep=bloom_filter.failing
        )


def _build_derived_table(name: str, lines: DataFrame) -> DataFrame:
    """Compute a derived table from ``lines``. Orders are range-partitioned by ``order_id``."""

    def run_query(fact_df: DataFrame) -> DataFrame:
        return fact_df.sparkSession.sql(DERIVED_TABLES[name], fact=fact_df)

    if name in DIMENSIONS:
        return run_query(lines)
    return aggregate_in_order(lines, ["order_id"], run_query)


def publish(warehouse: Warehouse, database: str | None = None) -> None:
    """Register the current versions of ``fact_sales`` and the derived tables as SQL views.

    Temporary views are always created. Once a ``database`` is given, it is saved for later calls
    and persistent views are created there too. A derived table is read from storage if it is up
    to date; otherwise it is defined as a view over the fact table, so no view serves stale data.
    """
    spark = warehouse.spark
    fact_df = warehouse.fact()
    fact_version = _get_fact_version(warehouse)
    database = _read_database_marker(warehouse, database)
    fact_df.createOrReplaceTempView("fact_sales")
    if database:
        register_table_view(
            warehouse.fact_table, fact_df.columns, database, "fact_sales"
        )
    for name, sql_template in DERIVED_TABLES.items():
        table = warehouse.table(name)
        is_current = table.last_commit().includes(fact_version)
        derived_df = (
            table.read()
            if is_current
            else spark.sql(sql_template.format(fact="fact_sales"))
        )
        derived_df.createOrReplaceTempView(name)
        if database and is_current:
            register_table_view(table, derived_df.columns, database, name)
        elif database:
            query = sql_template.format(fact=f"{quoted(database)}.fact_sales")
            spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{name} AS {query}")


def _get_fact_version(warehouse: Warehouse) -> Batch:
    return Batch("fact_sales", warehouse.fact_table.last_commit().number)


def _read_database_marker(warehouse: Warehouse, database: str | None) -> str | None:
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    marker_path = f"{warehouse.root}/{DATABASE_FILE}"
    if database:
        fs.replace_text(marker_path, database)
    return fs.read_text(marker_path) if fs.is_file(marker_path) else None
