"""Dashboard KPI jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import kpis
from tillbook.plans.inputs import read_clean_history

_CATEGORY_COLUMNS = ("category", "sub_category", "sales", "profit", "quantity")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall revenue, profit, margin, orders, average order value and customers."""
    return kpis.summary(
        read_clean_history(
            spark, data_dir, "order_id", "customer_name", "sales", "profit"
        )
    )


def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and profit by month."""
    return kpis.monthly_trend(
        read_clean_history(spark, data_dir, "order_ym", "sales", "profit")
    )


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and margin by region."""
    return kpis.by_region(
        read_clean_history(spark, data_dir, "region", "sales", "profit")
    )


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and units by sub-category."""
    return kpis.by_category(read_clean_history(spark, data_dir, *_CATEGORY_COLUMNS))


def kpi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (customer, segment) pairs."""
    fact = read_clean_history(
        spark, data_dir, "customer_name", "segment", "order_id", "sales", "profit"
    )
    return kpis.top_customers(fact)


def kpi_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue breakdown by segment."""
    return kpis.segment_mix(read_clean_history(spark, data_dir, "segment", "sales"))


def kpi_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line-level profit margin by discount band."""
    return kpis.discount_impact(
        read_clean_history(spark, data_dir, "discount", "profit_margin", "sales")
    )


def kpi_fulfillment_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average fulfillment days by ship mode."""
    return kpis.fulfillment_by_ship_mode(
        read_clean_history(spark, data_dir, "ship_mode", "fulfillment_days")
    )


def kpi_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 lines with the largest losses."""
    return kpis.loss_lines(read_clean_history(spark, data_dir, *kpis.LOSS_LINE_COLUMNS))


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month range and order count covered by the report."""
    return kpis.reporting_period(
        read_clean_history(spark, data_dir, "order_ym", "order_id")
    )


def region_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's revenue relative to the top region, for a bar chart."""
    return kpis.region_revenue_index(
        read_clean_history(spark, data_dir, "region", "sales")
    )


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight best-selling sub-categories."""
    return kpis.top_subcategories(
        read_clean_history(spark, data_dir, *_CATEGORY_COLUMNS)
    )
