"""Profitability analysis: loss drivers, discount leakage and price-volume-mix."""

from pyspark.sql import DataFrame

from tillbook.functions.amounts import safe_divide
from tillbook.functions.dates import is_in_years
from tillbook.functions.expressions import named_exprs
from tillbook.functions.rules import PLAUSIBLE_DISCOUNT
from tillbook.operators.cleaning import add_discount_band
from tillbook.workspace import materialize


def loss_drivers(fact: DataFrame) -> DataFrame:
    """Compute the rate, amount and share of losses by sub-category and discount band."""
    losses = materialize(
        add_discount_band(fact)
        .groupBy("category", "sub_category", "discount_band")
        .agg(
            *named_exprs(
                line_items="count(*)",
                loss_lines="count_if(profit < 0)",
                loss_rate=safe_divide("count_if(profit < 0)", "count(*)"),
                loss_amount="sum(greatest(-profit, 0))",
            )
        )
    )
    return losses.withColumn(
        "all_losses", losses.selectExpr("sum(loss_amount)").scalar()
    ).select(
        *losses.columns,
        *named_exprs(share_of_losses=safe_divide("loss_amount", "all_losses")),
    )


def discount_leakage(fact: DataFrame) -> DataFrame:
    """Compute revenue lost to discounts and how much 15% and 30% caps would have retained."""
    return (
        fact.filter(PLAUSIBLE_DISCOUNT)
        .select("*", *named_exprs(list_amount=safe_divide("sales", "1 - discount")))
        .groupBy("region", "segment", "category")
        .agg(
            *named_exprs(
                revenue="sum(sales)",
                profit="sum(profit)",
                list_revenue="sum(list_amount)",
                given_away="sum(list_amount * discount)",
                kept_at_15="sum(list_amount * greatest(discount - 0.15D, 0))",
                kept_at_30="sum(list_amount * greatest(discount - 0.30D, 0))",
            )
        )
    )


def price_volume_mix(fact: DataFrame, base_year: int, year: int) -> DataFrame:
    """Decompose category revenue change into price, volume, mix, new- and lost-product effects."""
    products = (
        fact.filter(is_in_years("order_date", [base_year, year]))
        .groupBy("category", "product_name")
        .agg(
            *named_exprs(
                old_units=f"sum(IF(order_year = {base_year}, quantity, 0))",
                new_units=f"sum(IF(order_year = {year}, quantity, 0))",
                old_sales=f"sum(IF(order_year = {base_year}, sales, 0))",
                new_sales=f"sum(IF(order_year = {year}, sales, 0))",
            )
        )
        .select("*", *named_exprs(old_price=safe_divide("old_sales", "old_units")))
    )

    def sum_like_for_like(expr: str) -> str:
        return f"sum(IF(old_units > 0 AND new_units > 0, {expr}, 0))"

    unit_change = "(new_units - old_units)"
    mean_old_price = safe_divide(
        sum_like_for_like("old_sales"), sum_like_for_like("old_units")
    )
    volume_effect = f"coalesce({sum_like_for_like(unit_change)} * {mean_old_price}, 0)"
    return products.groupBy("category").agg(
        *named_exprs(
            revenue_change="sum(new_sales - old_sales)",
            price_effect=sum_like_for_like("new_sales - old_price * new_units"),
            volume_effect=volume_effect,
            mix_effect=f"{sum_like_for_like(f'old_price * {unit_change}')} - {volume_effect}",
            new_revenue="sum(IF(old_units = 0, new_sales, 0))",
            lost_revenue="sum(IF(new_units = 0, old_sales, 0))",
        )
    )
