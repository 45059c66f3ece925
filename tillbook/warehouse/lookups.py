"""A clustered copy of the fact table, optimized for selective lookups.

Partitioning by year, region and category enables partition pruning, and each file covers one
date range for Parquet data skipping. Regions and categories are hashed to a fixed number of
buckets, so unexpected or very long values do not create their own partition directories.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.stored import StoredTable

NUM_BUCKETS = 16


def _hash_bucket(value: Column) -> Column:
    return F.pmod(F.hash(value), NUM_BUCKETS)


def write_fact_clustered(fact_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the clustered table at ``path`` and return it for use with ``look_up``."""
    table = StoredTable(
        fact_df.sparkSession,
        path,
        partition_by=["order_year", "region_bucket", "category_bucket"],
        sort_by=["order_date"],
    )
    bucket_columns = {
        f"{name}_bucket": _hash_bucket(F.col(name)) for name in ("region", "category")
    }
    table.replace(fact_df.withColumns(bucket_columns))
    return table.read()


def look_up(
    clustered_df: DataFrame,
    dates: tuple[date, date] | None = None,
    region: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return the lines that match all given filters. The ``dates`` range is inclusive."""
    lines_df = clustered_df
    if dates is not None:
        start_date, end_date = dates
        lines_df = lines_df.filter(
            F.col("order_year").between(start_date.year, end_date.year)
        )
        lines_df = lines_df.filter(F.col("order_date").between(start_date, end_date))
    for name, value in (("region", region), ("category", category)):
        if value is not None:
            lines_df = lines_df.filter(
                F.col(f"{name}_bucket") == _hash_bucket(F.lit(value))
            )
            lines_df = lines_df.filter(F.col(name) == value)
    return lines_df.drop("region_bucket", "category_bucket")
