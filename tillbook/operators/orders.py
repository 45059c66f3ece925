"""Reports at the order grain."""

from pyspark.sql import DataFrame

from tillbook.distributed.joins import join_null_safe
from tillbook.distributed.ranking import exact_percentiles, add_row_numbers
from tillbook.functions.dates import year_month
from tillbook.functions.expressions import named_exprs
from tillbook.workspace import materialize

# Attributes that should be identical across all lines of an order.
ORDER_ATTRIBUTES = (
    "order_date",
    "ship_mode",
    "customer_name",
    "segment",
    "region",
    "city",
)
_HAS_CONFLICT = " OR ".join(f"min({name}) <> max({name})" for name in ORDER_ATTRIBUTES)

ORDER_AGGREGATES = {
    "order_date": "min(order_date)",
    "ship_date": "max(ship_date)",
    "customer_name": "min(customer_name)",
    "line_items": "count(*)",
    "units": "sum(quantity)",
    "revenue": "sum(sales)",
    "profit": "sum(profit)",
    "is_loss": "sum(profit) < 0",
    "conflicting": f"({_HAS_CONFLICT}) IS TRUE",
}
ORDER_VALUE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def order_fact(fact: DataFrame) -> DataFrame:
    """Return one row per order, flagged ``conflicting`` if order attributes differ across lines."""
    return (
        fact.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*named_exprs(**ORDER_AGGREGATES))
    )


def order_value_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of order value by year and segment."""
    group_cols = ("order_year", "segment")
    order_values = (
        fact.filter("order_id IS NOT NULL")
        .groupBy(*group_cols, "order_id")
        .agg(*named_exprs(order_value="sum(sales)"))
    )
    return exact_percentiles(
        order_values, group_cols, "order_value", ORDER_VALUE_PERCENTILES
    ).withColumnsRenamed({"group_size": "orders", "mean": "mean_value"})


def _sampling_hash_sql(seed: int) -> str:
    """Return SQL for a signed 64-bit hash of the order ID. The lowest hashes are sampled."""
    return f"xxhash64({seed}, order_id)"


def sample_orders(fact: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` orders, stratified by month and rounded up, with sampling weights.

    Orders are selected by a hash of their ID, so the sample depends only on the data and the seed.
    """
    orders = (
        fact.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *named_exprs(
                order_ym=year_month("min(order_date)"),
                line_items="count(*)",
                revenue="sum(sales)",
            )
        )
    )
    hashed_orders = orders.selectExpr("*", f"{_sampling_hash_sql(seed)} AS ticket")
    return (
        add_row_numbers(hashed_orders, ["ticket", "order_id"], ["order_ym"])
        .selectExpr("*", f"(group_size + {one_in - 1}) div {one_in} AS drawn")
        .filter("position <= drawn")
        .selectExpr(*orders.columns, "group_size / drawn AS weight")
    )


def filter_sampled_lines(
    lines: DataFrame, sample: DataFrame, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Keep the lines of orders selected by ``sample_orders`` and add their ``weight``.

    Nearly all sampled orders fall in the lowest ``2 / one_in`` of the hash range, so only that
    fraction of lines needs a large join. The rest are joined to the few sampled orders from
    low-volume months, a table small enough to broadcast and avoid a shuffle.
    """
    has_low_hash = f"{_sampling_hash_sql(seed)} / {2**64}D + 0.5 < 2 / {one_in}"
    weights = sample.select("order_id", "weight")
    high_hash_weights = materialize(weights.filter(f"NOT {has_low_hash}"))
    return join_null_safe(
        lines.filter(has_low_hash), weights.filter(has_low_hash), ["order_id"]
    ).unionByName(
        join_null_safe(
            lines.filter(f"NOT {has_low_hash}"), high_hash_weights, ["order_id"]
        )
    )
