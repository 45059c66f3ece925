"""Customer analytics and identity resolution jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.operators import customers, identity
from tillbook.plans.inputs import read_clean_history
from tillbook.sources.tables import read_source


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with cumulative shares and ABC classes."""
    return cast_decimals_to_double(
        customers.customer_pareto(
            read_clean_history(spark, data_dir, "customer_name", "sales")
        )
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    fact = read_clean_history(
        spark, data_dir, "customer_name", "order_id", "order_date", "sales"
    )
    return cast_decimals_to_double(customers.customer_rfm(fact, as_of))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and lifetime value by monthly acquisition cohort."""
    fact = read_clean_history(spark, data_dir, "customer_name", "order_date", "sales")
    return cast_decimals_to_double(customers.cohort_retention(fact))


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers by month."""
    fact = read_clean_history(spark, data_dir, "customer_name", "order_date", "sales")
    return cast_decimals_to_double(customers.monthly_customer_flows(fact))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers over rolling 30- and 90-day windows by region and day."""
    fact = read_clean_history(spark, data_dir, "region", "customer_name", "order_date")
    return customers.rolling_active_customers(fact)


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's history of purchase cities, with effective date ranges."""
    fact = read_clean_history(
        spark, data_dir, "customer_name", "order_date", "region", "city", "sales"
    )
    return customers.customer_location_history(fact)


def resolve_customer_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer name to its current account, with that account's revenue."""
    fact = read_clean_history(spark, data_dir, "customer_name", "sales")
    merges = read_source(spark, data_dir, "customer_merges")
    return cast_decimals_to_double(identity.resolve_customer_merges(fact, merges))


def group_customer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each name to its canonical spelling, ignoring case, spacing, Unicode form and typos."""
    fact = read_clean_history(spark, data_dir, "customer_name", "city", "sales")
    return cast_decimals_to_double(identity.group_customer_spellings(fact))
