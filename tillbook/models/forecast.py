"""Seasonal revenue forecasts by region and sub-category.

Individual monthly series are too noisy to estimate seasonality, so the forecast is top-down: trend
and seasonality are fitted on total revenue, and each series is allocated its share of the total.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.dates import date_literal, month_index, year_month
from tillbook.functions.expressions import named_exprs
from tillbook.operators.trends import monthly_revenue
from tillbook.workspace import materialize

SERIES_KEY = ("region", "sub_category")

# Half-life, in months, of the exponential decay used to weight each series' revenue share.
SHARE_HALF_LIFE = 18


def _forecast_total_revenue(
    history: DataFrame, first_month: int, months: int
) -> DataFrame:
    """Return a single row with an array of total revenue forecasts, starting at ``step`` 0."""
    seasonal_stats = (
        history.groupBy("step", *named_exprs(season="month(month)"))
        .agg(*named_exprs(level="ln(sum(revenue))"))
        .groupBy("season")
        .agg(
            *named_exprs(
                level="avg(level)",
                step="avg(step)",
                covariation="regr_sxy(level, step)",
                variation="regr_sxx(level, step)",
            )
        )
    )
    # Growth only compares the same calendar month across years. The window sees at most 12 rows.
    growth = "coalesce(try_divide(sum(covariation) OVER (), sum(variation) OVER ()), 0)"
    coefficients = seasonal_stats.selectExpr("*", f"{growth} AS growth").agg(
        *named_exprs(
            growth="max(growth)",
            levels="map_from_entries(collect_list(struct(season, level - growth * step)))",
            mean_level="avg(level - growth * step)",
        )
    )
    forecast_exprs = (
        f"exp(coalesce(levels[{(first_month + step - 1) % 12 + 1}], mean_level) + growth * {step})"
        for step in range(months)
    )
    return coefficients.selectExpr(f"array({', '.join(forecast_exprs)})")


def forecast_monthly_revenue(
    fact: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Return forecast and actual revenue for ``months`` months, starting in the ``cutoff`` month."""
    start = date_literal(cutoff.replace(day=1))
    monthly = materialize(
        monthly_revenue(fact.dropna(subset=SERIES_KEY), *SERIES_KEY).selectExpr(
            "*", f"{month_index('month')} - {month_index(start)} AS step"
        )
    )
    history = monthly.filter("step < 0")
    weighted_revenue = f"sum(double(revenue) * pow(2, step / {SHARE_HALF_LIFE}))"
    forecasts = (
        history.groupBy(*SERIES_KEY)
        .agg(*named_exprs(weight=weighted_revenue))
        .select(
            *SERIES_KEY,
            F.try_divide("weight", history.selectExpr(weighted_revenue).scalar()).alias(
                "share"
            ),
            _forecast_total_revenue(history, cutoff.month, months)
            .scalar()
            .alias("outlook"),
        )
        .selectExpr(*SERIES_KEY, "share", "posexplode(outlook) AS (step, total)")
    )
    return join_null_safe(forecasts, monthly, [*SERIES_KEY, "step"], "left").selectExpr(
        *SERIES_KEY,
        f"{year_month(f'add_months({start}, step)')} AS order_ym",
        "coalesce(revenue, 0) AS actual_revenue",
        "coalesce(share * total, 0) AS forecast_revenue",
    )
