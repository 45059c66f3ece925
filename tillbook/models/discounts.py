"""Models of the effect of discounts on margin and demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.amounts import safe_divide
from tillbook.functions.expressions import named_exprs
from tillbook.functions.rules import LIST_UNIT_PRICE, PLAUSIBLE_DISCOUNT
from tillbook.models.costs import CostModel
from tillbook.models.demand import fit_demand_curves
from tillbook.workspace import materialize

DISCOUNT_LEVELS = (0.0, 0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50)


def fit_discount_margin(fact: DataFrame) -> DataFrame:
    """Regress margin on discount (OLS) per sub-category and compute the break-even discount."""
    discounts_vary = "min(discount) < max(discount)"
    margins_vary = "min(margin) < max(margin)"
    covariance = "covar_pop(margin, discount)"
    slope = f"""
        CASE
            WHEN NOT {discounts_vary} THEN NULL
            WHEN NOT {margins_vary} THEN 0
            ELSE try_divide({covariance}, var_pop(discount))
        END
    """
    r_squared = f"try_divide(pow({covariance}, 2), var_pop(discount) * var_pop(margin))"
    return (
        fact.filter(PLAUSIBLE_DISCOUNT)
        .select(
            "sub_category",
            "discount",
            *named_exprs(margin=safe_divide("profit", "sales")),
        )
        .groupBy("sub_category")
        .agg(
            *named_exprs(
                line_items="count(*)",
                intercept=f"avg(margin) - ({slope}) * avg(discount)",
                slope=slope,
                r_squared=f"IF({discounts_vary} AND {margins_vary}, {r_squared}, NULL)",
            )
        )
        .selectExpr(
            "*", "IF(slope < 0, -intercept / slope, NULL) AS break_even_discount"
        )
    )


def recommend_discount_levels(
    fact: DataFrame, levels: Sequence[float] = DISCOUNT_LEVELS
) -> DataFrame:
    """Return the discount that maximises expected profit per line for each product and segment.

    Demand is measured as quantity per line, since order lines can't show the additional orders a
    discount would attract. Use ``recommend_offers`` to account for those.
    """
    best_levels = _select_best_levels(
        fact, fact.withColumnRenamed("quantity", "units"), levels, "line"
    )
    return best_levels.withColumnRenamed("occasions", "line_items")


def recommend_offers(
    fact: DataFrame, offers: DataFrame, levels: Sequence[float] = DISCOUNT_LEVELS
) -> DataFrame:
    """Return the discount that maximises expected profit per offer for each sold product and segment.

    ``offers`` comes from a price test with randomised discounts and includes offers that did not
    convert, so it captures the full effect of a discount. Offers are deduplicated and those with
    missing outcomes are dropped. Prices and costs come from ``fact``.
    """
    distinct_offers = offers.select(
        "offer_id", "segment", "product_name", "discount", "units"
    ).distinct()
    return _select_best_levels(
        fact, distinct_offers, levels, "offer"
    ).withColumnRenamed("occasions", "offers")


def _select_best_levels(
    fact: DataFrame, observations: DataFrame, levels: Sequence[float], grain: str
) -> DataFrame:
    """Select the most profitable levels, up to each segment's maximum observed discount."""
    products = materialize(
        fact.filter(f"product_name IS NOT NULL AND {PLAUSIBLE_DISCOUNT}")
        .groupBy("product_name")
        .agg(
            *named_exprs(
                sub_category="mode(sub_category, true)",
                list_price=f"exp(avg(ln({LIST_UNIT_PRICE})))",
            )
        )
    )
    valid_df = observations.select(
        "segment", "product_name", "discount", "units"
    ).dropna()
    curves = fit_demand_curves(join_null_safe(valid_df, products, ["product_name"]))
    curves = materialize(
        join_null_safe(curves, products.drop("sub_category"), ["product_name"])
    )
    max_discounts = curves.groupBy("segment").agg(
        *named_exprs(deepest_tried="max(deepest_discount)")
    )

    trial_args = ", ".join(f"{float(level)}D, true" for level in levels)
    stack_expr = f"stack({len(levels) + 1}, usual_discount, false, {trial_args}) AS (discount, is_trial)"
    units = "full_price_units * exp(demand_slope * discount)"
    single_unit_cols = named_exprs(
        quantity="1", sales="list_price * (1 - discount)", order_date="date(NULL)"
    )
    candidates = (
        join_null_safe(curves, max_discounts, ["segment"])
        .selectExpr("*", stack_expr)
        .filter("NOT is_trial OR discount <= round(deepest_tried, 9)")
        .select("*", *single_unit_cols, *named_exprs(units=units))
    )
    profit = "units * (sales - expected_cost)"
    outcome = f"struct({profit} AS profit, -discount AS saving, discount, units)"
    output_cols = ["product_name", "segment", "occasions", "usual_discount"]
    output_cols += ["demand_slope", "slope_error"]
    return (
        CostModel.fit(fact)
        .add_expected_cost(candidates)
        .groupBy(*output_cols)
        .agg(
            *named_exprs(
                best=f"max({outcome}) FILTER (WHERE is_trial)",
                usual_profit=f"max({profit}) FILTER (WHERE NOT is_trial)",
            )
        )
        .selectExpr(
            *output_cols,
            "best.discount AS recommended_discount",
            "best.units AS expected_units",
            f"best.profit AS expected_profit_per_{grain}",
            f"best.profit - usual_profit AS expected_gain_per_{grain}",
        )
    )
