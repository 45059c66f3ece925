"""The three dimensions of the star schema. Every fact row matches exactly one row in each."""

from pyspark.sql import DataFrame

from tillbook.schema import DATE_PARTS

PRODUCT_KEY = ("category", "sub_category", "product_name")
CUSTOMER_KEY = ("customer_name", "segment", "region", "city")
DATE_COLUMNS = ("order_date", *DATE_PARTS)

DIMENSIONS = {
    "dim_product": PRODUCT_KEY,
    "dim_customer": CUSTOMER_KEY,
    "dim_date": DATE_COLUMNS,
}


def dim_product(fact: DataFrame) -> DataFrame:
    """Return the distinct category, sub-category and product combinations."""
    return fact.select(*PRODUCT_KEY).distinct()


def dim_customer(fact: DataFrame) -> DataFrame:
    """Return the distinct customer name, segment, region and city combinations.

    Use all four columns as the join key. Names are not unique, so joining on the name alone
    inflates totals.
    """
    return fact.select(*CUSTOMER_KEY).distinct()


def dim_date(fact: DataFrame) -> DataFrame:
    """Return the distinct order dates with their calendar columns."""
    return fact.select(*DATE_COLUMNS).distinct()
