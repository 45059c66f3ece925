"""A stored table with one row per key, for incrementally updated state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.sources.stored import Batch, StoredTable

NUM_BUCKETS = 16


class KeyedTable:
    """A merge-on-read table: upserts append changed rows and reads return the latest row per key.

    Keys are hashed into ``NUM_BUCKETS`` partitions. An upsert compacts at most one partition, once
    it reaches ``max_writes`` writes, which also bounds the number of versions a read must merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_writes: int = 16
    ):
        self.keys = tuple(keys)
        self.max_writes = max_writes
        self.versions = StoredTable(spark, path, ["key_bucket"])

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self.versions.exists()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered to the keys in ``matching``."""
        df = self.versions.read()
        if matching is not None:
            df = join_null_safe(df, matching.select(*self.keys), self.keys, "left_semi")
        return self._newest(df).drop("_version", "key_bucket")

    def with_current(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the current rows for the same keys, for subsequent aggregation."""
        return (
            df.unionByName(self.read(df).select(*df.columns)) if self.exists() else df
        )

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        version = F.lit(self.versions.last_commit().number).cast("bigint")
        bucket = F.pmod(F.xxhash64(*self.keys), NUM_BUCKETS)
        self.versions.append(
            df.withColumns({"_version": version, "key_bucket": bucket}), batch
        )
        for partition, write_count in self.versions.writes_by_partition().most_common(
            1
        ):
            if write_count >= self.max_writes:
                self.versions.replace_partitions(
                    self._newest(self.versions.read([partition]))
                )

    def _newest(self, df: DataFrame) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
        return (
            df.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1").drop("_age")
        )
