"""Star schema views and queries for SQL users and BI tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.dimensions import dim_customer, dim_date, dim_product

# Fact rows are aggregated to a dimension's grain before the join. Only the date dimension,
# which has at most one row per day, gets a broadcast hint.
QUARTERLY_STAR_REPORT = """
    WITH dated AS (
        SELECT /*+ BROADCAST(d) */
            d.order_year, d.order_quarter, f.category, f.sub_category, f.product_name,
            f.customer_name, f.segment, f.region, f.city, f.sales, f.profit
        FROM fact_sales f
        JOIN dim_date d ON f.order_date <=> d.order_date
    ),
    by_product AS (
        SELECT
            order_year, order_quarter, region, category, sub_category, product_name,
            count(*) AS line_items, sum(sales) AS revenue, sum(profit) AS profit
        FROM dated
        GROUP BY ALL
    ),
    by_customer AS (
        SELECT DISTINCT order_year, order_quarter, category, customer_name, segment, region, city
        FROM dated
    ),
    matches AS (
        SELECT
            order_year, order_quarter, region, p.category, line_items, revenue, profit,
            'product' AS dimension
        FROM by_product f
        JOIN dim_product p
            ON f.category <=> p.category
            AND f.sub_category <=> p.sub_category
            AND f.product_name <=> p.product_name
        UNION ALL
        SELECT order_year, order_quarter, c.region, category, 0, 0, 0, 'customer'
        FROM by_customer f
        JOIN dim_customer c
            ON f.customer_name <=> c.customer_name
            AND f.segment <=> c.segment
            AND f.region <=> c.region
            AND f.city <=> c.city
    )
    SELECT
        order_year, order_quarter, region, category,
        sum(line_items) AS line_items,
        sum(revenue) AS revenue,
        sum(profit) AS profit,
        count_if(dimension = 'product') AS product_rows,
        count_if(dimension = 'customer') AS customer_rows
    FROM matches
    GROUP BY ALL
"""

# Parameters: city, start order date and end order date (inclusive).
CITY_DRILL_DOWN = """
    SELECT
        sub_category, ship_mode,
        count(DISTINCT order_id) AS orders,
        round(sum(sales), 2) AS revenue,
        round(sum(profit), 2) AS profit
    FROM fact_sales
    WHERE city = ? AND order_date BETWEEN ? AND ?
    GROUP BY sub_category, ship_mode
"""


def register_views(fact_df: DataFrame) -> None:
    """Create or replace temporary views for ``fact_sales`` and its three dimensions."""
    fact_df.createOrReplaceTempView("fact_sales")
    dim_product(fact_df).createOrReplaceTempView("dim_product")
    dim_customer(fact_df).createOrReplaceTempView("dim_customer")
    dim_date(fact_df).createOrReplaceTempView("dim_date")


def run_sql(spark: SparkSession, sql: str, params: Sequence = ()) -> DataFrame:
    """Run parameterized SQL on the registered views, binding ``params`` to ``?`` placeholders."""
    return spark.sql(sql, args=list(params))
