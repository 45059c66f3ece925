"""Row numbers, running totals and exact percentiles over groups of any size.

A window function sorts each group in one task. These helpers range-partition the rows evenly
instead, so a large group spans many tasks and the group-wide window only processes subtotals.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs, quoted
from tillbook.workspace import materialize

# Target number of rows for one task to aggregate and sort in memory.
ROWS_PER_RANGE = 400_000
# Fraction of rows sampled to estimate partition and group sizes.
SAMPLE_FRACTION = 0.001


def partition_in_order(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` into roughly equal partitions, even if the sort keys are skewed.

    Ties are broken by source partition id, which is stable across task retries.
    """
    partition_args = [num_partitions] if num_partitions else []
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )


def aggregate_in_order(
    df: DataFrame,
    order_by: Sequence[str | Column],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate`` and range-partition the result by ``order_by`` in a single shuffle.

    ``aggregate`` must group by all of ``order_by``. Hot keys that would skew a partition use
    the standard two-stage aggregation instead and are returned in separate partitions.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*order_by)
    sampled = df.sample(SAMPLE_FRACTION, seed=0).select(key_hash.alias("value"))
    estimated_sizes = sampled.rollup("value").agg(
        *named_exprs(size=f"count(*) / {SAMPLE_FRACTION}D")
    )
    hot_keys = dict(estimated_sizes.filter(f"4 * size > {ROWS_PER_RANGE}").collect())
    num_ranges = math.ceil(hot_keys.pop(None, 0) / ROWS_PER_RANGE)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Without an explicit count, Spark may coalesce the partitions down to one per core.
    partition_args = (
        [num_ranges]
        if num_ranges > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else []
    )
    is_hot_key = key_hash.isin(*hot_keys)
    partitioned = aggregate(
        df.filter(~is_hot_key).repartitionByRange(*partition_args, *order_by)
    )
    return (
        partitioned.union(aggregate(df.filter(is_hot_key))) if hot_keys else partitioned
    )


def _range_partition(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort ``df`` and add the partition id ``_range`` and a ``_serial`` consecutive within it."""
    return materialize(
        partition_in_order(df, order_by)
        .sortWithinPartitions(*order_by)
        .select(
            "*",
            *named_exprs(
                _range="spark_partition_id()", _serial="monotonically_increasing_id()"
            ),
        )
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    accumulate: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    If ``accumulate`` names a column, also add its ``running_total`` and ``group_total``.
    """
    partitioned = _range_partition(df, [*group_cols, *order_by])
    range_keys = [*group_cols, "_range"]
    group_window = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""

    subtotal_exprs = {"_rows": "count(*)", "_last_serial": "max(_serial)"}
    offset_exprs = {
        "_shift": f"sum(_rows) OVER ({group_window} ORDER BY _range) - _last_serial",
        "group_size": f"sum(_rows) OVER ({group_window})",
    }
    output_exprs = {"position": "_serial + _shift", "group_size": "group_size"}
    if accumulate:
        local_running_total = f"sum({accumulate}) OVER (PARTITION BY {', '.join(range_keys)} ORDER BY _serial)"
        subtotal_exprs["_amount"] = f"sum({accumulate})"
        offset_exprs["_before"] = (
            f"sum(_amount) OVER ({group_window} ORDER BY _range) - _amount"
        )
        offset_exprs["group_total"] = f"sum(_amount) OVER ({group_window})"
        output_exprs.update(
            running_total=f"_before + {local_running_total}", group_total="group_total"
        )

    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*named_exprs(**subtotal_exprs))
        .select(*range_keys, *named_exprs(**offset_exprs))
    )
    # Ungrouped data has one offset per shuffle partition, which is safe to broadcast. Grouped
    # offsets are materialized so that Spark can choose the join strategy from their size.
    offsets = materialize(offsets) if group_cols else F.broadcast(offsets)
    return join_null_safe(partitioned, offsets, range_keys).select(
        *map(quoted, df.columns), *named_exprs(**output_exprs)
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return ``group_size``, ``mean`` and the named percentiles of each group's non-null values.

    Fraction p maps to index p * (n - 1) of the sorted values, with linear interpolation.
    """
    values = df.select(*group_cols, value_col).filter(f"{value_col} IS NOT NULL")
    percentile_exprs = {}
    for name, fraction in fractions.items():
        distance = f"abs(position - 1 - {fraction}BD * (group_size - 1))"
        percentile_exprs[name] = (
            f"sum(IF({distance} < 1, double({value_col}) * (1 - {distance}), NULL))"
        )
    return (
        add_row_numbers(values, [value_col], group_cols)
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                group_size="count(*)",
                mean=f"double(sum({value_col})) / count(*)",
                **percentile_exprs,
            )
        )
    )


def assign_row_ids(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Prepend a consecutive, 1-based ``row_id`` in the given order."""
    return add_row_numbers(df, order_by).selectExpr(
        "position AS row_id", *map(quoted, df.columns)
    )
