"""Demand curves that model units sold as a function of discount, by product and segment.

Units follow a quasi-Poisson model that is log-linear in the discount. Each product and segment has
its own intercept (a fixed effect), so only variation within it affects the slope. The slope is
fitted globally and then for successively finer groups, with each estimate shrunk towards that of
its parent group according to the strength of its evidence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs
from tillbook.functions.rules import PLAUSIBLE_DISCOUNT
from tillbook.workspace import materialize

CURVE_KEY = ("segment", "sub_category", "product_name")
# Weakly informative prior: a slope is unlikely to fall outside [-10, 10].
MAX_SLOPE_VARIANCE = 25.0


def fit_demand_curves(observations: DataFrame) -> DataFrame:
    """Fit a demand curve per ``CURVE_KEY`` from observations of ``units`` and ``discount``.

    Returns the observation count (``occasions``), mean discount (``usual_discount``),
    ``demand_slope`` and its standard error (``slope_error``), expected units without a discount
    (``full_price_units``) and maximum observed discount (``deepest_discount``). Expected units at
    discount d are ``full_price_units * exp(demand_slope * d)``.
    """
    # Bin discounts by whole percent to bound the number of points per curve.
    curve_stats = materialize(
        observations.filter(f"{PLAUSIBLE_DISCOUNT} AND units >= 0")
        .groupBy(*CURVE_KEY, *named_exprs(percent="round(discount * 100)"))
        .agg(
            *named_exprs(
                discount="avg(discount)",
                occasions="count(*)",
                units="double(sum(units))",
                scatter="coalesce(try_divide(count(*) * var_pop(units), avg(units)), 0)",
            )
        )
        .groupBy(*CURVE_KEY)
        .agg(
            *named_exprs(
                points="sort_array(collect_list(struct(discount, occasions)))",
                occasions="sum(occasions)",
                units="sum(units)",
                discounted_units="sum(units * discount)",
                scatter="sum(scatter)",
                freedom="sum(IF(units > 0, occasions - 1, 0))",
            )
        )
    )
    # Estimate overdispersion relative to Poisson, smoothed with one Poisson pseudo-observation.
    dispersion = named_exprs(dispersion="(sum(scatter) + 1) / (sum(freedom) + 1)")
    curves = join_null_safe(
        curve_stats, curve_stats.groupBy("segment").agg(*dispersion), ["segment"]
    ).selectExpr("*", "0 AS everything", "0D AS demand_slope", "0D AS slope_variance")
    for _ in range(2):
        curves = _update_slopes(curves, ["everything"], shrink=False)
    for depth in range(1, len(CURVE_KEY) + 1):
        curves = _update_slopes(curves, list(CURVE_KEY[:depth]), shrink=True)
    return curves.selectExpr(
        *CURVE_KEY,
        "occasions",
        "aggregate(points, 0D, (sum, p) -> sum + p.occasions * p.discount) / occasions"
        " AS usual_discount",
        "demand_slope",
        "sqrt(slope_variance) AS slope_error",
        f"units / {_moment_sql(0)} AS full_price_units",
        "array_max(points.discount) AS deepest_discount",
    )


def _moment_sql(power: int) -> str:
    """Return SQL for the demand-weighted sum of ``discount ** power`` over a curve's observations."""
    term = f"p.occasions * exp(demand_slope * p.discount) * pow(p.discount, {power})"
    return f"aggregate(points, 0D, (sum, p) -> sum + {term})"


def _update_slopes(curves: DataFrame, group_cols: list[str], shrink: bool) -> DataFrame:
    """Update each group's slopes with one Newton step.

    With ``shrink``, the prior variance is the estimated between-group variance, derived from the
    variation in group scores beyond sampling noise.
    """
    mean = f"{_moment_sql(1)} / {_moment_sql(0)}"
    group_stats = materialize(
        curves.groupBy(*group_cols).agg(
            *named_exprs(
                score=f"sum((discounted_units - units * {mean}) / dispersion)",
                information=f"abs(sum(units * ({_moment_sql(2)} / {_moment_sql(0)} - pow({mean}, 2))"
                " / dispersion))",
            )
        )
    )
    between_variance = (
        "try_divide(sum(pow(score, 2) - information), sum(pow(information, 2)))"
    )
    variance_df = group_stats.selectExpr(
        f"least(greatest({between_variance}, 0), {MAX_SLOPE_VARIANCE})"
    )
    prior_variance = variance_df.scalar() if shrink else F.lit(MAX_SLOPE_VARIANCE)
    shrinkage = "1 / (1 + prior * information)"
    updates = {
        "demand_slope": F.expr(f"demand_slope + score * prior * {shrinkage}"),
        "slope_variance": F.expr(
            f"prior * {shrinkage} + slope_variance * pow({shrinkage}, 2)"
        ),
    }
    refitted = join_null_safe(
        curves, group_stats.withColumn("prior", prior_variance), group_cols
    ).withColumns(updates)
    return refitted.select(*curves.columns)
