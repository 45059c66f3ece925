"""Late shipment and order backlog reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.amounts import cast_decimals_to_double
from tillbook.operators import shipping
from tillbook.plans.inputs import read_clean_history
from tillbook.sources.tables import read_source


def late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping SLA breaches by month, region and ship mode."""
    fact = read_clean_history(
        spark, data_dir, "order_ym", "region", "ship_mode", "fulfillment_days"
    )
    return shipping.late_shipments(fact, read_source(spark, data_dir, "ship_terms"))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog of unshipped orders for each city."""
    fact = read_clean_history(
        spark, data_dir, "region", "city", "order_date", "ship_date", "sales"
    )
    return cast_decimals_to_double(shipping.open_order_backlog(fact))
