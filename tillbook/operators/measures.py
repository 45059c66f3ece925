"""The BI measures (total revenue, total profit and margin) under any grouping or filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.amounts import safe_divide
from tillbook.functions.expressions import named_exprs
from tillbook.operators.dimensions import PRODUCT_KEY
from tillbook.workspace import materialize

MEASURES = {
    "total_revenue": "sum(sales)",
    "total_profit": "sum(profit)",
    "profit_margin": safe_divide("sum(profit)", "sum(sales)"),
}
LINE_TOTALS = {
    "line_items": "count(*)",
    "revenue": "sum(sales)",
    "profit": "sum(profit)",
}

CUBE_DIMENSIONS = ("order_year", "region", "segment", "category")
SLICE_DIMENSIONS = ("region", "category", "segment")

# Sentinel epoch-day values outside the range of valid dates.
_BEFORE_ALL = -(2**40) - 1
_UNDATED = -(2**40)
_AFTER_ALL = 2**40


def measures_by(
    fact: DataFrame, dims: Sequence[str] = (), where: str | Column | None = None
) -> DataFrame:
    """Compute the measures grouped by ``dims``, optionally filtering lines with ``where``."""
    lines = fact if where is None else fact.filter(where)
    return lines.groupBy(*dims).agg(*named_exprs(**MEASURES))


def measures_by_slice(fact: DataFrame, slices: DataFrame) -> DataFrame:
    """Compute the measures for each saved filter, returning nulls where no lines match.

    To avoid joining lines to filters, daily running totals are computed for every combination of
    dimension values and wildcards. Each filter's result is the difference of two such totals.
    The cost scales with lines plus filters, and window partitions have at most one row per day.
    """
    key_cols = [*SLICE_DIMENSIONS, "day"]
    measure_cols = ("lines", "sales", "profit")
    sum_exprs = named_exprs(**{name: f"sum({name})" for name in measure_cols})

    daily = fact.groupBy(
        *SLICE_DIMENSIONS,
        *named_exprs(day=f"coalesce(unix_date(order_date), {_UNDATED})"),
    ).agg(*named_exprs(lines="count(*)", sales="sum(sales)", profit="sum(profit)"))
    for name in SLICE_DIMENSIONS:
        # From here on, null represents the wildcard. Missing values match only the wildcard.
        daily = daily.withColumn(
            name, F.expr(f"explode(array_distinct(array({name}, NULL)))")
        )

    lower_bound = (
        f"coalesce(unix_date(date_from) - 1L, nvl2(date_to, {_UNDATED}, {_BEFORE_ALL}))"
    )
    upper_bound = f"coalesce(unix_date(date_to), {_AFTER_ALL})"
    slice_bounds = slices.selectExpr(
        "slice_id",
        *SLICE_DIMENSIONS,
        f"stack(2, {lower_bound}, -1, {upper_bound}, 1) AS (day, sign)",
    )
    running_window = f"OVER (PARTITION BY {', '.join(SLICE_DIMENSIONS)} ORDER BY day)"
    running_totals = (
        daily.unionByName(slice_bounds.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*sum_exprs)
        .selectExpr(
            *key_cols,
            *(
                f"coalesce(sum({name}) {running_window}, 0) AS {name}"
                for name in measure_cols
            ),
        )
    )
    totals = (
        join_null_safe(slice_bounds, running_totals, key_cols)
        .groupBy("slice_id")
        .agg(
            *named_exprs(
                total_revenue="IF(sum(sign * lines) > 0, sum(sign * sales), NULL)",
                total_profit="IF(sum(sign * lines) > 0, sum(sign * profit), NULL)",
            )
        )
    )
    return totals.select(
        "*", *named_exprs(profit_margin=safe_divide("total_profit", "total_revenue"))
    )


def measures_cube(fact: DataFrame, dims: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Compute the measures and exact order counts for every subset of ``dims``.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first as the most significant
    bit. A plain cube with a distinct count would shuffle every order once per grouping set.
    Instead, orders that span the same set of cells are counted first, and only those counts are
    rolled up. A cell set has no duplicates, so it is never larger than the cube's finest grain.
    """
    cell_struct = f"struct({', '.join(dims)})"
    order_cells = materialize(
        fact.groupBy("order_id", *dims).agg(
            *named_exprs(sales="sum(sales)", profit="sum(profit)")
        )
    )
    cell_totals = (
        order_cells.groupBy(*dims)
        .agg(*named_exprs(sales="sum(sales)", profit="sum(profit)"))
        .selectExpr(f"array({cell_struct}) AS cells", "sales", "profit")
    )
    cell_set_counts = (
        order_cells.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*named_exprs(cells=f"sort_array(collect_list({cell_struct}))"))
        .groupBy("cells")
        .agg(*named_exprs(orders="count(*)"))
    )
    masked_dims = ", ".join(
        f"IF(getbit(rolled_up, {len(dims) - 1 - index}) = 0, cell.{name}, NULL) AS {name}"
        for index, name in enumerate(dims)
    )
    return (
        cell_totals.unionByName(cell_set_counts, allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(0, {2 ** len(dims) - 1})) AS rolled_up")
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({masked_dims}))))",
        )
        .groupBy("rolled_up", *dims)
        .agg(*named_exprs(**MEASURES, orders="coalesce(sum(orders), 0)"))
    )


def product_hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Roll up products (depth 3) to the grand total (depth 0), with shares of parent revenue."""
    nodes = materialize(
        fact.rollup(*PRODUCT_KEY).agg(
            *named_exprs(
                depth=f"{len(PRODUCT_KEY)} - bit_count(grouping_id())",
                revenue="sum(sales)",
                profit="sum(profit)",
                units_sold="sum(quantity)",
                orders="count(DISTINCT order_id)",
            )
        )
    )
    parents = nodes.filter("depth < 3").select(
        *named_exprs(
            depth="depth + 1",
            parent_category="category",
            parent_sub_category="sub_category",
            parent_revenue="revenue",
        )
    )
    children = nodes.selectExpr(
        "*",
        "IF(depth > 1, category, NULL) AS parent_category",
        "IF(depth > 2, sub_category, NULL) AS parent_sub_category",
    )
    joined = join_null_safe(
        children, parents, ["depth", "parent_category", "parent_sub_category"], "left"
    )
    return joined.selectExpr(
        "depth",
        *PRODUCT_KEY,
        "revenue",
        "profit",
        "units_sold",
        "orders",
        f"{safe_divide('revenue', 'parent_revenue')} AS share_of_parent",
    )
