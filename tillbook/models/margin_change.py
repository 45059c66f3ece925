"""Attribution of a margin change to the few slices of the business that drive it.

A line's contribution is its profit in excess of the baseline overall margin, divided by its period's
revenue. With baseline lines negated, contributions sum to the change. Each has two components:
``mix`` is what the line would earn at its product's typical cost, so it reflects product mix and
discounts, and ``cost`` is the residual. Scoring them separately stops noise in one masking the other.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.dates import date_literal
from tillbook.functions.expressions import named_exprs
from tillbook.functions.rules import PLAUSIBLE_DISCOUNT
from tillbook.operators.cleaning import add_discount_band
from tillbook.workspace import materialize

PRODUCT_LEVELS = ("category", "sub_category", "product_name")
DIMENSIONS = ("region", "city", "segment", *PRODUCT_LEVELS, "discount_band")
FACT_COLUMNS = (
    *DIMENSIONS[:-1],
    "order_date",
    "quantity",
    "discount",
    "sales",
    "profit",
)
EFFECTS = ("cost", "mix")
# A unit price more than this factor above or below its product's median is treated as an error.
OUTLIER_FACTOR = 3
# Lines within an order are correlated, so inflate the significance threshold by this factor.
CLUSTERING_ALLOWANCE = 1.5
# Approximate number of lines, or their slices, that a task holds at once.
LINES_PER_TASK = 50_000

# All grouping sets of the dimensions that use at most one level of the product hierarchy.
_GROUPINGS = [
    [name for name in combination if name]
    for combination in product(
        *([name, None] for name in DIMENSIONS if name not in PRODUCT_LEVELS),
        [*PRODUCT_LEVELS, None],
    )
]
_IS_GRAND_TOTAL = f"rolled_up = {2 ** len(DIMENSIONS) - 1}"
_AMOUNTS = {
    f"{period}_{amount}": f"double(sum(IF({condition}, {amount}, 0)))"
    for period, condition in (("old", "NOT is_new"), ("new", "is_new"))
    for amount in ("sales", "profit")
}
_LIST_SALES = f"(double(sales) / IF({PLAUSIBLE_DISCOUNT}, 1 - discount, 1))"
# Rounding limits the number of distinct values the median aggregate has to track.
_PRODUCT_MEDIANS = {
    "log_price": f"median(round(ln({_LIST_SALES} / quantity), 2))",
    "cost_share": f"median(round(greatest(-9, least(9, (sales - profit) / {_LIST_SALES})), 3))",
}


def explain_margin_change(fact: DataFrame, cutoff: date, n: int = 5) -> DataFrame:
    """Decompose the margin change between the lines before ``cutoff`` and those on or after it.

    The first rows are up to ``n`` slices. Each slice is scored by how many standard errors one of
    its ``EFFECTS`` lies from both zero and its proportional share of the total, so a few large lines
    cannot dominate. Selection is greedy: the top slice's effect is removed before the next search.
    ``beyond_chance`` flags whether its ``evidence`` is significant given the multiple comparisons.

    The last two rows cover price outliers and the remainder, so ``contribution_pts`` sums to
    ``overall_change_pts``. The result is empty unless both periods have non-outlier lines.
    """
    with _cached(_aggregate_by_product(_flag_period(fact, cutoff))) as period_sums:
        totals = (
            period_sums.rollup("is_outlier").agg(*named_exprs(**_AMOUNTS)).collect()
        )
        totals = {row.is_outlier: row for row in totals}
        inlier_totals = totals.get(False)
        if not (inlier_totals and inlier_totals.old_sales and inlier_totals.new_sales):
            return _build_report(fact.sparkSession, [], 0.0)

        cells = _aggregate_cells(period_sums.filter("NOT is_outlier"), inlier_totals)
        measures = [
            *_AMOUNTS,
            *(name for effect in EFFECTS for name in _effect_columns(effect)),
        ]
        coarse_slices = materialize(_build_coarse_slices(cells, measures))
        parts = []
        num_tests = len(EFFECTS) * (
            coarse_slices.count() + _build_product_slices(cells, measures).count()
        )
        critical_value = CLUSTERING_ALLOWANCE * math.sqrt(2 * math.log(num_tests))
        while len(parts) < n and (
            best := _find_top_slice(
                coarse_slices, _build_product_slices(cells, measures)
            )
        ):
            parts.append(
                {**best.asDict(), "beyond_chance": best.evidence > critical_value}
            )
            if len(parts) < n:
                coarse_slices, cells = _remove_effect(best, coarse_slices, cells)
    overall = _change(totals[None])
    explained = sum(part["contribution"] for part in parts)
    parts.append(
        {"label": "price outliers", "contribution": overall - _change(inlier_totals)}
    )
    parts.append(
        {"label": "remainder", "contribution": _change(inlier_totals) - explained}
    )
    return _build_report(fact.sparkSession, parts, overall)


def _change(totals: Row) -> float:
    return totals.new_profit / totals.new_sales - totals.old_profit / totals.old_sales


def _effect_columns(effect: str) -> tuple[str, str, str]:
    """Return the column names for an effect's sum, sum of squares and remaining revenue share."""
    return effect, f"{effect}_squares", f"{effect}_weight"


def _flag_period(fact: DataFrame, cutoff: date) -> DataFrame:
    """Drop lines with a null ``order_date`` and replace that column with an ``is_new`` flag."""
    dated_lines = add_discount_band(fact.filter("order_date IS NOT NULL"))
    period_flag = named_exprs(is_new=f"order_date >= {date_literal(cutoff)}")
    return materialize(
        dated_lines.select(
            *DIMENSIONS, *period_flag, "quantity", "discount", "sales", "profit"
        )
    )


def _aggregate_by_product(lines: DataFrame) -> DataFrame:
    """Aggregate the lines with ``_aggregate_by_period``, partitioned by product.

    A single shuffle is reused for the product medians, this aggregation and every slice search.
    Skewed products with too many lines for one task are aggregated before being repartitioned.
    """
    shuffle_partitions = int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(lines.count() / LINES_PER_TASK))
    key = F.xxhash64("product_name")
    skewed_keys = dict(
        lines.groupBy(key).count().filter(F.col("count") > LINES_PER_TASK).collect()
    )
    is_skewed = key.isin(*skewed_keys)

    partitioned_lines = lines.filter(~is_skewed).repartition(
        num_partitions, "product_name"
    )
    medians = {
        name: f"{sql} OVER (PARTITION BY product_name)"
        for name, sql in _PRODUCT_MEDIANS.items()
    }
    sums = _aggregate_by_period(partitioned_lines.select("*", *named_exprs(**medians)))
    if not skewed_keys:
        return sums
    skewed_lines = lines.filter(is_skewed)
    skewed_medians = skewed_lines.groupBy("product_name").agg(
        *named_exprs(**_PRODUCT_MEDIANS)
    )
    skewed_sums = _aggregate_by_period(
        join_null_safe(skewed_lines, F.broadcast(skewed_medians), ["product_name"])
    )
    # The union preserves partitioning when both inputs are partitioned the same way.
    return sums.union(skewed_sums.repartition(num_partitions, "product_name"))


def _aggregate_by_period(lines: DataFrame) -> DataFrame:
    """Aggregate lines that have the ``_PRODUCT_MEDIANS`` columns by cell, period and ``is_outlier``.

    The mix effect depends on the baseline margin of the non-outlier lines, which is not known yet,
    so the three terms of its square are summed separately.
    """
    outlier_condition = (
        f"abs(ln({_LIST_SALES} / quantity) - log_price) > ln({OUTLIER_FACTOR})"
    )
    enriched_lines = lines.selectExpr(
        "*",
        f"product_name IS NOT NULL AND {outlier_condition} AS is_outlier",
        f"{_LIST_SALES} * cost_share AS usual_cost",
    )
    agg_exprs = named_exprs(
        sales="sum(sales)",
        profit="sum(profit)",
        usual_cost="sum(usual_cost)",
        saving="sum(usual_cost - (sales - profit))",
        saving_squares="sum(pow(usual_cost - (sales - profit), 2))",
        sales_squares="sum(pow(sales, 2))",
        sales_by_usual="sum(sales * usual_cost)",
        usual_squares="sum(pow(usual_cost, 2))",
    )
    return enriched_lines.groupBy(*DIMENSIONS, "is_new", "is_outlier").agg(*agg_exprs)


def _aggregate_cells(period_sums: DataFrame, totals: Row) -> DataFrame:
    old_sales = totals.old_sales
    new_sales = totals.new_sales
    cost_ratio = 1 - totals.old_profit / old_sales
    excess_profit = {"cost": "saving", "mix": f"{cost_ratio}D * sales - usual_cost"}
    squares = {
        "cost": "saving_squares",
        "mix": f"{cost_ratio**2}D * sales_squares - {2 * cost_ratio}D * sales_by_usual + usual_squares",
    }
    signed_revenue = f"IF(is_new, {new_sales}D, {-old_sales}D)"
    agg_exprs = dict(_AMOUNTS)
    for effect in EFFECTS:
        total = f"sum(({excess_profit[effect]}) / {signed_revenue})"
        sum_squares = f"sum(({squares[effect]}) / pow({signed_revenue}, 2))"
        weight = f"sum(sales) / {old_sales + new_sales}D"
        agg_exprs.update(zip(_effect_columns(effect), (total, sum_squares, weight)))
    return period_sums.groupBy(*DIMENSIONS).agg(*named_exprs(**agg_exprs))


def _sum_columns(measures: Sequence[str]) -> list[Column]:
    return named_exprs(**{name: f"sum({name})" for name in measures})


def _build_coarse_slices(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate cells over the grouping sets that exclude ``product_name``."""
    without_product = cells.withColumn(
        "product_name", F.expr("IF(false, product_name, NULL)")
    )
    coarse_cells = without_product.groupBy(*DIMENSIONS).agg(*_sum_columns(measures))
    # Each cell expands to one row per grouping set, so even a small input is worth repartitioning.
    repartitioned = coarse_cells.repartition(
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    grouping_sets = [names for names in _GROUPINGS if "product_name" not in names]
    grouped = repartitioned.groupingSets(grouping_sets, *DIMENSIONS)
    return grouped.agg(*named_exprs(rolled_up="grouping_id()"), *_sum_columns(measures))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block, preserving its partitioning."""
    cached_df = rows.persist()
    try:
        # The planner only uses a cache's partitioning once the cache has been materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _build_product_slices(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate cells over the grouping sets that include ``product_name``.

    These slices outnumber the input lines, so they are neither persisted nor shuffled. Each search
    recomputes them within the existing product partitions.
    """
    bitmasks = {name: 1 << bit for bit, name in enumerate(reversed(DIMENSIONS))}
    grouping_ids = [
        sum(mask for name, mask in bitmasks.items() if name not in names)
        for names in _GROUPINGS
        if "product_name" in names
    ]
    dimension_exprs = {
        name: f"IF((rolled_up & {mask}) = 0, {name}, NULL)"
        for name, mask in bitmasks.items()
        if name != "product_name"
    }
    exploded = cells.withColumn("rolled_up", F.explode(F.lit(grouping_ids)))
    return exploded.groupBy(
        "product_name", "rolled_up", *named_exprs(**dimension_exprs)
    ).agg(*_sum_columns(measures))


def _remove_effect(
    best: Row, coarse_slices: DataFrame, cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Subtract the selected slice's effect from the coarse slices and zero it in matching cells."""
    measures = _effect_columns(best.effect)
    join_keys = ["rolled_up", *DIMENSIONS]
    explained = _build_coarse_slices(cells.filter(_slice_predicate(best)), measures)
    adjustments = explained.select(*join_keys, F.struct(*measures).alias("taken"))
    residual_cols = {
        name: F.expr(f"{name} - coalesce(taken.{name}, 0)") for name in measures
    }
    residuals = (
        join_null_safe(coarse_slices, adjustments, join_keys, "left")
        .withColumns(residual_cols)
        .drop("taken")
    )
    zeroed_cols = {
        name: F.when(_slice_predicate(best), 0.0).otherwise(F.col(name))
        for name in measures
    }
    return materialize(residuals), cells.withColumns(zeroed_cols)


def _effect_score_sql(effect: str) -> str:
    total, sum_squares, weight = _effect_columns(effect)
    share = f"({weight} / greatest(whole.{weight}, 1e-9))"
    variance = f"{sum_squares} * pow(1 - {share}, 2) + (whole.{sum_squares} - {sum_squares}) * pow({share}, 2)"
    z_vs_share = (
        f"abs({total} - {share} * whole.{total}) / sqrt(abs({variance}) + 1e-18)"
    )
    z_vs_zero = f"abs({total}) / sqrt(abs({sum_squares}) + 1e-18)"
    # Round off floating-point error so that slices with the same cells tie and the simplest ranks first.
    return f"round(least({z_vs_share}, {z_vs_zero}), 4)"


def _find_top_slice(coarse_slices: DataFrame, product_slices: DataFrame) -> Row | None:
    stack_args = ", ".join(
        f"'{effect}', {effect}, {_effect_score_sql(effect)}" for effect in EFFECTS
    )
    return (
        coarse_slices.unionByName(product_slices)
        .withColumn(
            "whole",
            coarse_slices.filter(_IS_GRAND_TOTAL).selectExpr("struct(*)").scalar(),
        )
        .selectExpr(
            "*",
            f"stack({len(EFFECTS)}, {stack_args}) AS (effect, contribution, evidence)",
        )
        .select(
            "rolled_up", *DIMENSIONS, *_AMOUNTS, "effect", "contribution", "evidence"
        )
        .filter(f"evidence > 0 AND NOT {_IS_GRAND_TOTAL}")
        .orderBy(
            F.desc("evidence"),
            F.bit_count("rolled_up").desc(),
            "rolled_up",
            *DIMENSIONS,
        )
        .first()
    )


def _grouped_dimensions(rolled_up: int) -> list[str]:
    """Decode a grouping ID into the dimensions that the slice filters on."""
    bits = f"{rolled_up:0{len(DIMENSIONS)}b}"
    return [name for name, bit in zip(DIMENSIONS, bits) if bit == "0"]


def _slice_predicate(slice_row: Row) -> Column:
    return reduce(
        and_,
        (
            F.col(name).eqNullSafe(slice_row[name])
            for name in _grouped_dimensions(slice_row.rolled_up)
        ),
    )


def _format_slice_label(part: dict) -> str:
    conditions = (
        f"{name} missing" if part[name] is None else f"{name} = {part[name]}"
        for name in _grouped_dimensions(part["rolled_up"])
    )
    return " and ".join(conditions)


def _build_report(spark: SparkSession, parts: list[dict], overall: float) -> DataFrame:
    string_cols = ["slice", "effect", *DIMENSIONS]
    numeric_cols = [*_AMOUNTS, "contribution", "evidence"]
    fields = [f"{name} string" for name in string_cols] + [
        f"{name} double" for name in numeric_cols
    ]
    rows = [
        {
            **part,
            "position": position,
            "slice": part.get("label") or _format_slice_label(part),
        }
        for position, part in enumerate(parts, start=1)
    ]
    schema = ", ".join(["position int", "beyond_chance boolean", *fields])
    return spark.createDataFrame(rows, schema).selectExpr(
        "position",
        *string_cols,
        "old_sales AS revenue_before",
        "new_sales AS revenue_after",
        "100 * try_divide(old_profit, old_sales) AS margin_pct_before",
        "100 * try_divide(new_profit, new_sales) AS margin_pct_after",
        "100 * contribution AS contribution_pts",
        f"{100 * overall}D AS overall_change_pts",
        "evidence",
        "beyond_chance",
    )
