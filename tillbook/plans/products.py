"""Product ranking and market basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.operators import baskets, sketches, trends
from tillbook.plans.inputs import read_clean_history


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per region and month, with their prior-month rank."""
    fact = read_clean_history(
        spark, data_dir, "region", "order_date", "product_name", "sales"
    )
    return cast_decimals_to_double(trends.top_products_by_region_month(fact))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.2% of a year's lines, using a fixed-size sketch."""
    return sketches.frequent_products(
        read_clean_history(spark, data_dir, "order_year", "product_name")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs for cross-selling, with confidence and lift."""
    return baskets.products_bought_together(
        read_clean_history(spark, data_dir, "order_id", "product_name")
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families based on co-occurrence in orders."""
    return baskets.product_families(
        read_clean_history(spark, data_dir, "order_id", "product_name")
    )


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five products ordered together."""
    return baskets.frequent_product_bundles(
        read_clean_history(spark, data_dir, "order_id", "product_name")
    )
