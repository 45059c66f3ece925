"""Build the fact table from raw order lines: deduplicate, validate, fill nulls and enrich."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import year_month
from tillbook.functions.expressions import fingerprint, named_exprs
from tillbook.functions.rules import DISCOUNT_BAND, VALID_LINE
from tillbook.schema import LINE_KEY, LINE_TYPES


def _with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def conform(raw: DataFrame) -> DataFrame:
    """Cast the order-line columns to their schema types and convert NaN to null.

    Spark treats NaN as a value greater than any other, so it would pass every check below.
    """
    casts = {}
    for name, dtype in raw.dtypes:
        if name in LINE_TYPES and dtype in ("double", "float"):
            casts[name] = f"CAST(nanvl({name}, NULL) AS {LINE_TYPES[name]})"
        elif LINE_TYPES.get(name, dtype) != dtype:
            casts[name] = f"CAST({name} AS {LINE_TYPES[name]})"
    return _with_expressions(raw, **casts)


def add_line_key(rows: DataFrame) -> DataFrame:
    """Add a fingerprint of all columns. Call before filling nulls: null and 0 must differ."""
    return rows.select("*", *fingerprint(rows.columns))


def drop_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, including ``row_id``."""
    return rows.distinct()


def keep_valid_lines(rows: DataFrame) -> DataFrame:
    """Keep lines with positive sales and at least one unit; a null in either drops the line."""
    return rows.filter(VALID_LINE)


def fill_missing_measures(rows: DataFrame) -> DataFrame:
    """Fill null discount and profit values with 0."""
    return _with_expressions(
        rows, discount="coalesce(discount, 0)", profit="coalesce(profit, 0)"
    )


def add_date_parts(rows: DataFrame) -> DataFrame:
    """Add the year, month, month name, year-month and quarter of the order date."""
    return _with_expressions(
        rows,
        order_year="year(order_date)",
        order_month="month(order_date)",
        order_month_name="date_format(order_date, 'MMM')",
        order_ym=year_month("order_date"),
        order_quarter="'Q' || quarter(order_date)",
    )


def add_fulfillment_days(rows: DataFrame) -> DataFrame:
    """Add the days from order to shipment, which may be negative or null."""
    return _with_expressions(rows, fulfillment_days="datediff(ship_date, order_date)")


def add_profit_margin(rows: DataFrame) -> DataFrame:
    """Add the profit margin (profit / sales), rounded half-even to four decimal places."""
    # Adding zero normalizes the -0.0 that results from rounding a tiny loss.
    margin_sql = "rint(try_divide(double(profit), double(sales)) * 10000) / 10000 + 0D"
    return _with_expressions(rows, profit_margin=margin_sql)


def flag_losses(rows: DataFrame) -> DataFrame:
    """Add ``is_loss``, true where profit is below zero."""
    return _with_expressions(rows, is_loss="profit < 0")


def add_discount_band(rows: DataFrame) -> DataFrame:
    """Add the discount band label, which is not stored in the fact table."""
    return _with_expressions(rows, discount_band=DISCOUNT_BAND)


def enrich(lines: DataFrame) -> DataFrame:
    """Fill the missing measures of valid lines and add the eight derived columns."""
    return (
        lines.transform(fill_missing_measures)
        .transform(add_date_parts)
        .transform(add_fulfillment_days)
        .transform(add_profit_margin)
        .transform(flag_losses)
    )


def distinct_valid_lines(raw: DataFrame) -> DataFrame:
    """Return the conformed, deduplicated valid lines without filling nulls."""
    return (
        raw.transform(conform)
        .transform(drop_exact_duplicates)
        .transform(keep_valid_lines)
    )


def build_fact(raw: DataFrame) -> DataFrame:
    """Clean and enrich the 16-column raw lines into the 24-column fact table.

    Extra columns pass through and are included in deduplication.
    """
    return enrich(distinct_valid_lines(raw))


def build_fact_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows as ``build_fact(raw).select(*columns)`` with a much smaller shuffle.

    Rows are deduplicated by fingerprint, so unused columns are pruned before the shuffle.
    Callers can also select ``reported_profit``, the profit before nulls are filled.
    """
    lines = add_line_key(keep_valid_lines(conform(raw)))
    fact = enrich(_with_expressions(lines, reported_profit="profit"))
    return fact.selectExpr(*LINE_KEY, *columns).distinct().drop(*LINE_KEY)


def load_audit(raw: DataFrame) -> DataFrame:
    """Count a load's input, output and dropped rows in one pass."""
    counts_by_key = (
        add_line_key(conform(raw))
        .groupBy(*LINE_KEY, *named_exprs(valid=VALID_LINE))
        .agg(*named_exprs(copies="count(*)"))
    )
    totals = counts_by_key.agg(
        *named_exprs(rows_in="coalesce(sum(copies), 0)", rows_out="count_if(valid)")
    )
    return totals.selectExpr("*", "rows_in - rows_out AS rows_dropped")
