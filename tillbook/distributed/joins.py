"""Lookup joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``join_keys`` using null-safe equality.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution
    splits a skewed key across tasks, but only if the join has its own shuffle on both sides and
    nothing downstream relies on its partitioning. A null-safe join always qualifies, even
    between two aggregates on the same keys, where a plain join does not.

    The size of a materialized lookup is known up front, so a small one avoids shuffling ``df``.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = df.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def broadcast_if_small(lookup: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for low-cardinality join keys, where a shuffle would always be skewed.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup
