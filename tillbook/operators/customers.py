"""Customer analytics: segmentation, retention, activity and location history.

Lines are aggregated by customer and day or month before any window runs. This bounds each
customer's rows by the number of periods, even for a skewed key such as a walk-in account with a
third of all lines.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ranking import add_row_numbers
from tillbook.functions.amounts import safe_divide
from tillbook.functions.dates import date_literal, year_month
from tillbook.functions.expressions import named_exprs
from tillbook.operators.trends import build_calendar, fill_calendar, monthly_revenue
from tillbook.workspace import materialize

_HAS_CUSTOMER_NAME = "customer_name IS NOT NULL"


def customer_pareto(fact: DataFrame) -> DataFrame:
    """Rank customers by revenue and assign ABC classes.

    A customer is class A if higher-ranked customers account for less than 80% of revenue, B if
    less than 95%, and C otherwise.
    """
    customers = (
        fact.filter(_HAS_CUSTOMER_NAME)
        .groupBy("customer_name")
        .agg(*named_exprs(revenue="sum(sales)"))
    )
    abc_class = """
        CASE
            WHEN (running_total - revenue) * 100 < group_total * 80 THEN 'A'
            WHEN (running_total - revenue) * 100 < group_total * 95 THEN 'B'
            ELSE 'C'
        END
    """
    ranked = add_row_numbers(
        customers, [F.desc("revenue"), "customer_name"], accumulate="revenue"
    )
    return ranked.select(
        "customer_name",
        "revenue",
        "position",
        *named_exprs(
            cumulative_share=safe_divide("running_total", "group_total"),
            abc_class=abc_class,
        ),
    )


def customer_rfm(fact: DataFrame, as_of: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value before ``as_of``.

    A score is ``1 + floor(5 * p)``, where ``p`` is the share of customers with a strictly worse
    value. The floor equals the number of quintile boundaries the customer exceeds, so scoring
    needs only twelve boundary values.
    """
    as_of_sql = date_literal(as_of)
    customers = materialize(
        fact.filter(f"{_HAS_CUSTOMER_NAME} AND order_date < {as_of_sql}")
        .groupBy("customer_name")
        .agg(
            *named_exprs(
                recency_days=f"datediff({as_of_sql}, max(order_date))",
                orders="count(DISTINCT order_id)",
                revenue="sum(sales)",
            )
        )
    )
    metrics = {"r_score": "-recency_days", "f_score": "orders", "m_score": "revenue"}
    stack_args = ", ".join(
        f"'{name}', CAST({sql} AS decimal(38,4))" for name, sql in metrics.items()
    )
    ranked = add_row_numbers(
        customers.selectExpr(f"stack(3, {stack_args}) AS (score, merit)"),
        ["merit"],
        ["score"],
    )

    def build_bounds_sql(score: str) -> str:
        quintile_bounds = (
            f"max(IF(score = '{score}' AND position = ({k} * group_size + 4) div 5, merit, NULL))"
            for k in range(1, 5)
        )
        return f"array({', '.join(quintile_bounds)}) AS {score}"

    bounds = ranked.selectExpr(
        f"struct({', '.join(map(build_bounds_sql, metrics))})"
    ).scalar()
    scores = {
        name: f"1 + size(filter(bounds.{name}, bound -> bound < {sql}))"
        for name, sql in metrics.items()
    }
    return customers.withColumn("bounds", bounds).select(
        *customers.columns, *named_exprs(**scores)
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention, revenue and lifetime value by first-purchase month cohort."""
    cohort_window = "OVER (PARTITION BY cohort_ym ORDER BY months_since)"
    return (
        monthly_revenue(fact.filter(_HAS_CUSTOMER_NAME), "customer_name")
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_name) AS first_month")
        .groupBy(
            *named_exprs(
                cohort_ym=year_month("first_month"),
                months_since="int(months_between(month, first_month))",
            )
        )
        .agg(*named_exprs(customers="count(*)", revenue="sum(revenue)"))
        .selectExpr("*", f"first(customers) {cohort_window} AS cohort_size")
        .select(
            "*",
            *named_exprs(
                retention=safe_divide("customers", "cohort_size"),
                lifetime_value=safe_divide(
                    f"sum(revenue) {cohort_window}", "cohort_size"
                ),
            ),
        )
    )


def monthly_customer_flows(fact: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month, including empty months."""
    previous_month = "lag(month) OVER (PARTITION BY customer_name ORDER BY month)"
    activity = materialize(
        monthly_revenue(fact.filter(_HAS_CUSTOMER_NAME), "customer_name")
        .selectExpr("*", f"months_between(month, {previous_month}) AS gap")
        .groupBy("month")
        .agg(
            *named_exprs(
                new_customers="count_if(gap IS NULL)",
                retained="count_if(gap = 1)",
                returned="count_if(gap > 1)",
                new_revenue="sum(IF(gap IS NULL, revenue, 0))",
                repeat_revenue="sum(IF(gap IS NULL, 0, revenue))",
            )
        )
    )
    previous_active_count = (
        "lag(new_customers + retained + returned, 1, 0) OVER (ORDER BY month)"
    )
    return fill_calendar(
        activity, [], "month", build_calendar(activity, "month", "1 MONTH")
    ).selectExpr(
        f"{year_month('month')} AS order_ym",
        "new_customers",
        "retained",
        "returned",
        f"{previous_active_count} - retained AS lapsed",
        "new_revenue",
        "repeat_revenue",
    )


def rolling_active_customers(fact: DataFrame) -> DataFrame:
    """Compute exact trailing 30- and 90-day distinct customer counts by region and day.

    Each visit opens an interval that ends when it leaves the window or the customer visits again.
    A customer's intervals never overlap, so a running sum of starts (+1) and ends (-1) equals the
    distinct count.
    """
    next_visit = (
        "lead(order_date) OVER (PARTITION BY region, customer_name ORDER BY order_date)"
    )
    interval_events = """
        stack(
            3,
            order_date, 1, 1,
            least(date_add(order_date, 30), next_visit), -1, 0,
            least(date_add(order_date, 90), next_visit), 0, -1
        ) AS (as_of_date, change_30d, change_90d)
    """
    deltas = materialize(
        fact.filter(f"{_HAS_CUSTOMER_NAME} AND order_date IS NOT NULL")
        .select("region", "customer_name", "order_date")
        .distinct()
        .selectExpr("*", f"{next_visit} AS next_visit")
        .selectExpr("region", interval_events)
        .groupBy("region", "as_of_date")
        .agg(
            *named_exprs(
                visits="count_if(change_30d = 1)",
                change_30d="sum(change_30d)",
                change_90d="sum(change_90d)",
            )
        )
    )
    visit_days = deltas.filter("visits > 0")
    running_window = "OVER (PARTITION BY region ORDER BY as_of_date)"
    return (
        fill_calendar(
            deltas, ["region"], "as_of_date", build_calendar(visit_days, "as_of_date")
        )
        .filter(
            F.col("as_of_date") <= visit_days.selectExpr("max(as_of_date)").scalar()
        )
        .selectExpr(
            "region",
            "as_of_date",
            f"sum(change_30d) {running_window} AS customers_30d",
            f"sum(change_90d) {running_window} AS customers_90d",
        )
    )


def customer_location_history(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location history from each customer's top city by sales per order day."""
    customer_window = "OVER (PARTITION BY customer_name ORDER BY order_date)"
    return (
        fact.dropna(subset=["customer_name", "order_date", "region", "city"])
        .groupBy("customer_name", "order_date", "region", "city")
        .agg(*named_exprs(sales="sum(sales)"))
        .groupBy("customer_name", "order_date")
        .agg(
            *named_exprs(
                place="min_by(struct(region, city), struct(-sales, region, city))"
            )
        )
        .selectExpr("*", f"lag(place) {customer_window} AS previous_place")
        .filter("place IS DISTINCT FROM previous_place")
        .selectExpr(
            "customer_name",
            f"row_number() {customer_window} AS version",
            "place.*",
            "order_date AS valid_from",
            f"lead(order_date) {customer_window} AS valid_to",
        )
    )
