"""Revenue time series and trends.

Lines are aggregated by day or month before any window function runs, so window size is bounded
by the date range, regardless of how many lines a region or category has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.amounts import safe_divide
from tillbook.functions.dates import month_index, year_month
from tillbook.functions.expressions import named_exprs
from tillbook.workspace import materialize


def build_calendar(df: DataFrame, date_column: str, step: str = "1 DAY") -> Column:
    """Return a scalar subquery for the array of dates from the min to the max ``date_column``."""
    return df.selectExpr(
        f"sequence(min({date_column}), max({date_column}), INTERVAL {step})"
    ).scalar()


def fill_calendar(
    totals: DataFrame, keys: Sequence[str], date_column: str, calendar: Column
) -> DataFrame:
    """Add each group's missing calendar dates, filling their measures with 0."""
    measure_columns = [
        name for name in totals.columns if name not in (*keys, date_column)
    ]
    date_spine = (
        totals.select(*keys)
        .distinct()
        .select(*keys, F.explode(calendar).alias(date_column))
    )
    return (
        totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, date_column)
        .agg(
            *named_exprs(
                **{name: f"coalesce(sum({name}), 0)" for name in measure_columns}
            )
        )
    )


def _build_daily_series(fact: DataFrame, key: str, **agg_exprs: str) -> DataFrame:
    """Aggregate dated lines by ``key`` and day, filling gaps between the first and last order."""
    dated_lines = fact.filter("order_date IS NOT NULL")
    daily = materialize(
        dated_lines.groupBy(key, "order_date").agg(*named_exprs(**agg_exprs))
    )
    return fill_calendar(
        daily, [key], "order_date", build_calendar(daily, "order_date")
    )


def rolling_daily_trend(fact: DataFrame) -> DataFrame:
    """Compute daily revenue, rolling 7- and 28-day revenue and 28-day margin by sub-category."""

    def build_rolling_sum_sql(column: str, days: int) -> str:
        window_spec = (
            f"PARTITION BY sub_category ORDER BY order_date ROWS {days - 1} PRECEDING"
        )
        return f"sum({column}) OVER ({window_spec})"

    series = _build_daily_series(
        fact, "sub_category", revenue="sum(sales)", profit="sum(profit)"
    )
    rolling_sums = named_exprs(
        revenue_7d=build_rolling_sum_sql("revenue", 7),
        revenue_28d=build_rolling_sum_sql("revenue", 28),
        profit_28d=build_rolling_sum_sql("profit", 28),
    )
    return (
        series.select("sub_category", "order_date", "revenue", *rolling_sums)
        .select("*", *named_exprs(margin_28d=safe_divide("profit_28d", "revenue_28d")))
        .drop("profit_28d")
    )


def daily_revenue_anomalies(
    fact: DataFrame, lookback_days: int = 28, threshold: float = 3
) -> DataFrame:
    """Find days when the absolute z-score of a region's revenue exceeds ``threshold``.

    The baseline is the preceding ``lookback_days`` days.
    """
    lookback_window = (
        "OVER (PARTITION BY region ORDER BY order_date "
        f"ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    )
    baseline_stats = named_exprs(
        days_before=f"count(*) {lookback_window}",
        baseline=f"avg(double(revenue)) {lookback_window}",
        spread=f"stddev_samp(double(revenue)) {lookback_window}",
    )
    return (
        _build_daily_series(fact, "region", revenue="sum(sales)")
        .select("*", *baseline_stats)
        .select(
            "*",
            *named_exprs(z_score=safe_divide("double(revenue) - baseline", "spread")),
        )
        .filter(f"days_before = {lookback_days} AND abs(z_score) > {threshold}")
        .drop("days_before")
    )


def seasonality_index(fact: DataFrame) -> DataFrame:
    """Index each category's mean daily revenue by calendar month against its overall mean."""
    overall_rate = safe_divide(
        "sum(revenue) OVER (PARTITION BY category)",
        "sum(calendar_days) OVER (PARTITION BY category)",
    )
    index = safe_divide(safe_divide("revenue", "calendar_days"), overall_rate)
    return (
        _build_daily_series(fact, "category", revenue="sum(sales)")
        .groupBy("category", *named_exprs(order_month="month(order_date)"))
        .agg(*named_exprs(revenue="sum(revenue)", calendar_days="int(count(*))"))
        .select("*", *named_exprs(seasonal_index=index))
    )


def monthly_revenue(fact: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``revenue`` of dated lines by ``keys`` and ``month`` (the month's start date)."""
    return (
        fact.filter("order_date IS NOT NULL")
        .groupBy(*keys, *named_exprs(month="trunc(order_date, 'MM')"))
        .agg(*named_exprs(revenue="sum(sales)"))
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute MoM and YoY revenue growth and year-to-date revenue by region and category."""

    def build_growth_sql(lag_months: int) -> str:
        window_spec = (
            f"PARTITION BY region, category ORDER BY {month_index('month')} "
            f"RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING"
        )
        return f"{safe_divide('revenue', f'sum(revenue) OVER ({window_spec})')} - 1"

    ytd_window = "PARTITION BY region, category, year(month) ORDER BY month"
    return monthly_revenue(fact, "region", "category").select(
        "region",
        "category",
        *named_exprs(
            order_ym=year_month("month"),
            revenue="revenue",
            mom_growth=build_growth_sql(1),
            yoy_growth=build_growth_sql(12),
            ytd_revenue=f"sum(revenue) OVER ({ytd_window})",
        ),
    )


def top_products_by_region_month(fact: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue per region and month, with their prior-month rank.

    No single task ranks a whole month. Spark applies the top-``n`` limit per group before the
    shuffle, and the prior rank is computed by counting the products that ranked at least as high.
    """
    product_lines = fact.filter("product_name IS NOT NULL")
    monthly = materialize(monthly_revenue(product_lines, "region", "product_name"))
    rank_window = "PARTITION BY region, month ORDER BY revenue DESC, product_name"
    top_products = monthly.select(
        "*", *named_exprs(position=f"row_number() OVER ({rank_window})")
    ).filter(f"position <= {n}")
    prior_month = monthly.selectExpr(
        "region",
        "add_months(month, 1) AS month",
        "product_name",
        "revenue AS earlier_revenue",
    )
    top_products = materialize(
        join_null_safe(
            top_products, prior_month, ["region", "month", "product_name"], "left"
        )
    )
    prior_sort_keys = prior_month.selectExpr(
        "region", "month", "struct(-earlier_revenue, product_name) AS rival"
    )
    prior_ranks = (
        join_null_safe(
            prior_sort_keys,
            top_products.filter("earlier_revenue IS NOT NULL"),
            ["region", "month"],
        )
        .filter("rival <= struct(-earlier_revenue, product_name)")
        .groupBy("region", "month", "position")
        .agg(*named_exprs(previous_position="int(count(*))"))
    )
    return join_null_safe(
        top_products, prior_ranks, ["region", "month", "position"], "left"
    ).selectExpr(
        "region",
        f"{year_month('month')} AS order_ym",
        "position",
        "product_name",
        "revenue",
        "previous_position",
    )
