"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import safe_divide
from tillbook.functions.dates import year_month
from tillbook.functions.expressions import named_exprs, quoted
from tillbook.operators.cleaning import conform

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _hll_sketch_sql(column: str) -> str:
    # Hash first to support all data types and to count empty strings, which the sketch would skip.
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION})"


def daily_summaries(fact: DataFrame) -> DataFrame:
    """Compute exact revenue and HLL sketches of orders and customers by region and day."""
    return (
        fact.filter("order_date IS NOT NULL")
        .groupBy("region", "order_date")
        .agg(
            *named_exprs(
                revenue="sum(sales)",
                order_sketch=_hll_sketch_sql("order_id"),
                customer_sketch=_hll_sketch_sql("customer_name"),
            )
        )
    )


def period_estimates(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into estimates for each month, each year and ``all``."""
    periods = (
        f"array({year_month('order_date')}, date_format(order_date, 'yyyy'), 'all')"
    )
    return (
        summaries.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("region", "period")
        .agg(
            *named_exprs(
                revenue="sum(revenue)",
                approx_orders="hll_sketch_estimate(hll_union_agg(order_sketch))",
                approx_customers="hll_sketch_estimate(hll_union_agg(customer_sketch))",
            )
        )
    )


def line_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of line revenue and line margin by sub-category."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)

    def build_percentile_sql(expr: str) -> str:
        return f"percentile_approx({expr}, array({fractions}), {QUANTILE_ACCURACY})"

    return (
        fact.groupBy("sub_category")
        .agg(
            *named_exprs(
                line_items="count(*)",
                sales=build_percentile_sql("double(sales)"),
                margin=build_percentile_sql(safe_divide("profit", "sales")),
            )
        )
        .unpivot(
            ["sub_category", "line_items"], ["sales", "margin"], "measure", "estimates"
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("percentile", F.lit(list(percentiles))[F.col("place")])
        .select("sub_category", "measure", "percentile", "line_items", "estimate")
    )


def frequent_products(fact: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Report every product that appears in at least ``min_share`` of a year's lines.

    Counts come from a frequent-items sketch whose error is below a quarter of ``min_share``, so
    no product with less than half of ``min_share`` is reported.
    """
    max_items_tracked = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    return (
        fact.filter("order_year IS NOT NULL AND product_name IS NOT NULL")
        .groupBy("order_year")
        .agg(
            *named_exprs(
                year_lines="count(*)",
                leaders=f"approx_top_k(product_name, {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr("*", "inline(leaders) AS (product_name, approx_lines)")
        .filter(f"approx_lines >= 0.75 * {min_share} * year_lines")
        .select("order_year", "product_name", "year_lines", "approx_lines")
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute each column's null count, max length and approximate distinct count in one pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            *named_exprs(
                total_rows="count(*)",
                null_rows=f"count(*) - count({quoted(name)})",
                max_length=(
                    f"max(length({quoted(name)}))" if dtype == "string" else "int(NULL)"
                ),
                approx_distinct=f"hll_sketch_estimate({_hll_sketch_sql(quoted(name))})",
            ),
        )
        for name, dtype in raw.dtypes
    ]
    return (
        conform(raw)
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
    )
