"""Warehouse table locations and the physical layout of the fact table."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.ranking import aggregate_in_order
from tillbook.operators.cleaning import (
    add_line_key,
    conform,
    distinct_valid_lines,
    drop_exact_duplicates,
    enrich,
    keep_valid_lines,
)
from tillbook.schema import LINE_KEY
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.stored import StoredTable

# Per-line metadata for incremental updates: the fingerprint at ingestion, the source batch, the
# last correction applied, and whether the ship date came from a shipment notice.
METADATA_COLUMNS = (*LINE_KEY, "batch", "change_id", "shipped_by_notice")

# Files within a month are range-partitioned on these columns to enable Parquet data skipping.
FACT_SORT_COLUMNS = ("region", "category", "order_date")


class ChangedLines(NamedTuple):
    """A superset of the lines added to or removed from the fact table after commit ``since``.

    A derived table whose key is not among the columns of ``lines`` is unaffected.
    """

    since: int
    lines: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """A root directory containing tables, models and streaming checkpoints."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return a table that supports overwrites and appends."""
        return StoredTable(self.spark, f"{self.root}/{name}", partition_by, sort_by)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return KeyedTable(self.spark, f"{self.root}/{name}", keys)

    def tables(self) -> list[StoredTable]:
        """List all committed tables, each with its stored partitioning and sort order."""
        names = HadoopFileSystem(self.spark, self.root).names(self.root, "*")
        commits = {name: self.table(name).last_commit() for name in names}
        return [
            self.table(name, commit.partition_by, commit.sort_by)
            for name, commit in commits.items()
            if commit.number > 0
        ]

    @property
    def fact_table(self) -> StoredTable:
        """The fact table, including metadata columns, partitioned by order month."""
        return self.table("fact_sales", ["order_ym"], FACT_SORT_COLUMNS)

    @property
    def retired_lines(self) -> StoredTable:
        """The tombstone table: fingerprints of removed lines, kept to prevent re-ingestion."""
        return self.table("retired_lines", ["order_ym"])

    def fact(self) -> DataFrame:
        """Read the fact table for reporting, without its metadata columns."""
        return self.fact_table.read().drop(*METADATA_COLUMNS)

    def store_folder(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Write a new version of a directory (e.g. a model) and mark it as current."""
        version = uuid.uuid4().hex
        write_fn(f"{self.root}/{name}/{version}")
        HadoopFileSystem(self.spark, self.root).replace_text(
            f"{self.root}/{name}/_CURRENT", version
        )
        return f"{self.root}/{name}/{version}"

    def stored_folder(self, name: str) -> str | None:
        """Return the path of a directory's current version, or None if none is committed."""
        fs = HadoopFileSystem(self.spark, self.root)
        pointer_path = f"{self.root}/{name}/_CURRENT"
        return (
            f"{self.root}/{name}/{fs.read_text(pointer_path)}"
            if fs.is_file(pointer_path)
            else None
        )


def prepare_fact_lines(
    raw_df: DataFrame, batch: str, ranged: bool = False
) -> DataFrame:
    """Clean and enrich a batch of raw lines, and add the metadata columns.

    If ``ranged``, the deduplication shuffle also range-partitions the lines for the fact table.
    """
    lines_df = (
        _range_partition_lines(raw_df) if ranged else distinct_valid_lines(raw_df)
    )
    return add_metadata_columns(enrich(add_line_key(lines_df)), batch)


def _range_partition_lines(raw_df: DataFrame) -> DataFrame:
    month = F.trunc("order_date", "MM")
    return aggregate_in_order(
        keep_valid_lines(conform(raw_df)),
        [month, *FACT_SORT_COLUMNS, "row_id", "order_id"],
        lambda df: drop_exact_duplicates(df.withColumn("_month", month)).drop("_month"),
    )


def add_metadata_columns(
    fact_df: DataFrame, batch: str, change_id: str = "NULL"
) -> DataFrame:
    """Add the remaining metadata columns to enriched lines that already have a fingerprint."""
    return fact_df.withColumns(
        {
            "batch": F.lit(batch),
            "change_id": F.expr(f"bigint({change_id})"),
            "shipped_by_notice": F.lit(False),
        }
    )
