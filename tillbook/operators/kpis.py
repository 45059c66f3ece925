"""Dashboard KPIs. Amounts are rounded to cents, and every sort order is deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import cast_decimals_to_double, sum_money, rounded_ratio
from tillbook.functions.expressions import named_exprs
from tillbook.operators.cleaning import add_discount_band

ROUNDED_TOTALS = {"revenue": sum_money("sales"), "profit": sum_money("profit")}
MARGIN_PCT = rounded_ratio("100 * sum(profit)", "sum(sales)", 2)
ORDER_COUNT = "count(DISTINCT order_id)"
PCT_OF_REVENUE = rounded_ratio("100 * sales", "all_sales", 1)
# Line margins have four decimal places, so summing them in basis points is exact.
MEAN_LINE_MARGIN_PCT = rounded_ratio(
    "sum(CAST(rint(profit_margin * 10000) AS decimal(24,0)))",
    "100 * count(profit_margin)",
    2,
)

LOSS_LINE_COLUMNS = (
    "order_id",
    "order_date",
    "customer_name",
    "category",
    "sub_category",
    "sales",
    "discount",
    "profit",
)


def _aggregate_by(fact: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Aggregate by ``keys`` and sort by revenue in descending order."""
    return (
        fact.groupBy(*keys)
        .agg(*named_exprs(**measures))
        .orderBy(F.desc("revenue"), *keys)
    )


def summary(fact: DataFrame) -> DataFrame:
    """Return the headline KPIs as a single row."""
    return fact.agg(
        *named_exprs(
            total_revenue=sum_money("sales"),
            total_profit=sum_money("profit"),
            profit_margin_pct=MARGIN_PCT,
            total_orders=ORDER_COUNT,
            avg_order_value=rounded_ratio("sum(sales)", ORDER_COUNT, 2),
            unique_customers="count(DISTINCT customer_name)",
        )
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Return revenue and profit for each month that has order lines."""
    return (
        fact.groupBy("order_ym").agg(*named_exprs(**ROUNDED_TOTALS)).orderBy("order_ym")
    )


def by_region(fact: DataFrame) -> DataFrame:
    """Return revenue, profit and margin by region. The margin is a ratio of sums."""
    return _aggregate_by(fact, "region", **ROUNDED_TOTALS, margin_pct=MARGIN_PCT)


def by_category(fact: DataFrame) -> DataFrame:
    """Return revenue, profit and units sold by category and sub-category."""
    return _aggregate_by(
        fact, "category", "sub_category", **ROUNDED_TOTALS, units_sold="sum(quantity)"
    )


def top_subcategories(fact: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` sub-categories by revenue across all categories."""
    return by_category(fact).limit(n)


def top_customers(fact: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customer-segment pairs by revenue. A name can appear more than once."""
    totals = _aggregate_by(
        fact, "customer_name", "segment", **ROUNDED_TOTALS, orders=ORDER_COUNT
    )
    return totals.limit(n)


def segment_mix(fact: DataFrame) -> DataFrame:
    """Return each segment's revenue and its percentage of total revenue."""
    segments = fact.groupBy("segment").agg(*named_exprs(sales="sum(sales)"))
    share_cols = named_exprs(
        revenue="double(round(sales, 2))", pct_of_revenue=PCT_OF_REVENUE
    )
    return (
        segments.withColumn("all_sales", segments.selectExpr("sum(sales)").scalar())
        .select("segment", *share_cols)
        .orderBy(F.desc("revenue"), "segment")
    )


def discount_impact(fact: DataFrame) -> DataFrame:
    """Return the unweighted mean line margin, revenue and line count by discount band."""
    return _aggregate_by(
        add_discount_band(fact),
        "discount_band",
        avg_margin_pct=MEAN_LINE_MARGIN_PCT,
        revenue=sum_money("sales"),
        line_items="count(*)",
    )


def fulfillment_by_ship_mode(fact: DataFrame) -> DataFrame:
    """Return mean days to shipment by ship mode, fastest first. ``orders`` counts lines."""
    mean_days = rounded_ratio("sum(fulfillment_days)", "count(fulfillment_days)", 2)
    return (
        fact.groupBy("ship_mode")
        .agg(*named_exprs(avg_fulfillment_days=mean_days, orders="count(*)"))
        .orderBy("avg_fulfillment_days", "ship_mode")
    )


def loss_lines(fact: DataFrame, n: int = 25) -> DataFrame:
    """Return the ``n`` order lines with the largest losses."""
    losses = fact.filter("profit < 0").select(*LOSS_LINE_COLUMNS)
    return cast_decimals_to_double(
        losses.orderBy("profit", *LOSS_LINE_COLUMNS).limit(n)
    )


def reporting_period(fact: DataFrame) -> DataFrame:
    """Return the report header: first and last month, and distinct month and order counts."""
    return fact.agg(
        *named_exprs(
            first_month="min(order_ym)",
            last_month="max(order_ym)",
            months="count(DISTINCT order_ym)",
            total_orders=ORDER_COUNT,
        )
    )


def region_revenue_index(fact: DataFrame) -> DataFrame:
    """Return each region's revenue as an integer percentage of the highest regional revenue."""
    regions = fact.groupBy("region").agg(*named_exprs(sales="round(sum(sales), 2)"))
    index_cols = named_exprs(
        revenue="double(sales)",
        pct_of_max=f"int({rounded_ratio('100 * sales', 'best', 0)})",
    )
    return (
        regions.withColumn("best", regions.selectExpr("max(sales)").scalar())
        .select("region", *index_cols)
        .orderBy(F.desc("revenue"), "region")
    )
