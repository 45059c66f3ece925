"""Data quality checks for raw batches and cleaned order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe, broadcast_if_small
from tillbook.distributed.ranking import exact_percentiles
from tillbook.functions.amounts import safe_divide
from tillbook.functions.dates import hours_between, is_in_months, year_month
from tillbook.functions.expressions import fingerprint, named_exprs
from tillbook.functions.rules import (
    BAD_QUANTITY,
    BAD_SALES,
    LIST_UNIT_PRICE,
    PLAUSIBLE_DISCOUNT,
    REJECTION_REASON,
)
from tillbook.operators.cleaning import (
    add_line_key,
    conform,
    fill_missing_measures,
    keep_valid_lines,
)
from tillbook.schema import LINE_COLUMNS, LINE_KEY
from tillbook.sources.csv_records import RECORD_COLUMNS
from tillbook.workspace import materialize

QUALITY_CHECKS = {
    "bad_sales": BAD_SALES,
    "bad_quantity": BAD_QUANTITY,
    "missing_discount": "discount IS NULL",
    "missing_profit": "profit IS NULL",
    "missing_ship_date": "ship_date IS NULL",
    "odd_discount": f"NOT {PLAUSIBLE_DISCOUNT}",
    "shipped_early": "ship_date < order_date",
    "missing_customer": "coalesce(trim(customer_name), '') = ''",
    "unknown_ship_mode": "promised_days IS NULL",
}


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Return the size and date range of a raw batch, including duplicate and invalid rows."""
    return raw.agg(
        *named_exprs(
            line_items="count(*)",
            orders="count(DISTINCT order_id)",
            first_order_date="min(order_date)",
            last_order_date="max(order_date)",
        )
    )


def data_quality_report(raw: DataFrame, ship_terms: DataFrame) -> DataFrame:
    """Count raw rows, duplicates and failures of each quality check by month."""
    flagged = (
        add_line_key(conform(raw))
        .join(broadcast_if_small(ship_terms), "ship_mode", "left")
        .groupBy(
            *LINE_KEY, *named_exprs(order_ym=year_month("order_date"), **QUALITY_CHECKS)
        )
        .agg(*named_exprs(copies="count(*)"))
    )
    failure_counts = {name: f"sum(IF({name}, copies, 0))" for name in QUALITY_CHECKS}
    return flagged.groupBy("order_ym").agg(
        *named_exprs(
            rows_in="sum(copies)", repeated="sum(copies - 1)", **failure_counts
        )
    )


def dropped_records(records: DataFrame) -> DataFrame:
    """Return the parsed CSV records that a load rejects, with the first matching reason.

    The reasons are ``malformed``, ``duplicate`` (of a record in an earlier file or line),
    ``bad_sales`` and ``bad_quantity``.
    """
    keyed = materialize(
        records.select(
            "file_name",
            "line_no",
            "line_text",
            "malformed",
            *named_exprs(rejection=REJECTION_REASON),
            *fingerprint(RECORD_COLUMNS),
        )
    )
    first_occurrences = (
        keyed.filter("NOT malformed")
        .groupBy(*LINE_KEY)
        .agg(*named_exprs(earliest="min(struct(file_name, line_no))"))
        .selectExpr("earliest.*", "true AS is_original")
    )
    reason = "IF(malformed, 'malformed', IF(is_original, rejection, 'duplicate'))"
    # Join on file and line number rather than content so that duplicates do not cause skew.
    return (
        keyed.join(first_occurrences, ["file_name", "line_no"], "left")
        .select("file_name", "line_no", "line_text", *named_exprs(reason=reason))
        .filter("reason IS NOT NULL")
    )


def suspected_double_entries(raw: DataFrame) -> DataFrame:
    """Find lines duplicated under a different ``row_id`` and compute their excess revenue."""
    output_columns = (
        "order_id",
        "order_date",
        "customer_name",
        "product_name",
        "sales",
    )
    content_hash = fingerprint(name for name in LINE_COLUMNS if name != "row_id")
    # Exact duplicates share a row_id, so the distinct count avoids a separate deduplication pass.
    return (
        fill_missing_measures(keep_valid_lines(conform(raw)))
        .filter("row_id IS NOT NULL AND order_id IS NOT NULL")
        .groupBy(*content_hash, *output_columns)
        .agg(*named_exprs(first_row_id="min(row_id)", entries="count(DISTINCT row_id)"))
        .filter("entries > 1")
        .selectExpr(
            *output_columns,
            "first_row_id",
            "entries",
            "sales * (entries - 1) AS excess_revenue",
        )
    )


def unit_price_outliers(
    fact: DataFrame, factor: float = 3, min_lines: int = 5
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's median.

    Prices are per unit and before discount. Products with fewer than ``min_lines`` lines have
    no reliable median and are skipped.
    """
    prices = materialize(
        fact.filter(f"product_name IS NOT NULL AND {PLAUSIBLE_DISCOUNT}").selectExpr(
            "row_id", "order_id", "product_name", f"{LIST_UNIT_PRICE} AS unit_price"
        )
    )
    medians = materialize(
        exact_percentiles(prices, ["product_name"], "unit_price", {"median_price": 0.5})
        .filter(f"group_size >= {min_lines}")
        .select("product_name", "median_price")
    )
    return join_null_safe(prices, medians, ["product_name"]).filter(
        f"unit_price > {factor} * median_price OR unit_price < median_price / {factor}"
    )


def reconcile_export(history: DataFrame, export: DataFrame) -> DataFrame:
    """List each ``row_id`` whose lines differ between the history and a new export.

    Both inputs are raw lines, and only the months that the export covers are compared.
    """

    def normalize_lines(raw: DataFrame, is_export: bool) -> DataFrame:
        lines = keep_valid_lines(conform(raw.selectExpr(*LINE_COLUMNS)))
        return (
            add_line_key(lines.filter("row_id IS NOT NULL AND order_date IS NOT NULL"))
            .selectExpr(
                *LINE_KEY, "row_id", "sales", "trunc(order_date, 'MM') AS month"
            )
            .withColumn("exported", F.lit(is_export))
        )

    export_lines = materialize(normalize_lines(export, True))
    months = [month for (month,) in export_lines.select("month").distinct().collect()]
    history_lines = normalize_lines(
        history.filter(is_in_months("order_date", months)), False
    )
    status = """
        CASE
            WHEN warehouse_rows = 0 THEN 'only_export'
            WHEN export_rows = 0 THEN 'only_warehouse'
            ELSE 'changed'
        END
    """
    return (
        history_lines.unionByName(export_lines)
        .groupBy(*LINE_KEY, "row_id", "sales")
        .agg(
            *named_exprs(
                in_warehouse="max(int(NOT exported))", in_export="max(int(exported))"
            )
        )
        .groupBy("row_id")
        .agg(
            *named_exprs(
                differs="bool_or(in_warehouse <> in_export)",
                warehouse_rows="sum(in_warehouse)",
                export_rows="sum(in_export)",
                sales_difference="sum(sales * (in_export - in_warehouse))",
            )
        )
        .filter("differs")
        .selectExpr(
            "row_id",
            f"{status} AS status",
            "warehouse_rows",
            "export_rows",
            "sales_difference",
        )
    )


def feed_delay_report(feed: DataFrame) -> DataFrame:
    """Report message counts, delays and duplicates by arrival date."""
    delay = hours_between("sent_at", "received_at")
    count_exprs = {
        "messages": "count(*)",
        "undated": "count_if(sent_at IS NULL)",
        "clock_ahead": "count_if(delay_hours < 0)",
        "over_an_hour": "count_if(delay_hours > 1)",
        "over_a_day": "count_if(delay_hours > 24)",
    }
    first_arrival = f"min(received_on) OVER (PARTITION BY {', '.join(LINE_KEY)})"
    return (
        conform(feed)
        .select("*", *named_exprs(received_on="date(received_at)", delay_hours=delay))
        .groupBy("received_on", *fingerprint(LINE_COLUMNS))
        .agg(*named_exprs(**count_exprs, longest="max(delay_hours)"))
        .selectExpr("*", f"received_on = {first_arrival} AS is_new")
        .groupBy("received_on")
        .agg(
            *named_exprs(**{name: f"sum({name})" for name in count_exprs}),
            *named_exprs(
                repeats="sum(messages) - count_if(is_new)",
                longest_delay_hours="max(longest)",
            ),
        )
    )


def delivery_drift(
    baseline: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure distribution drift in string columns between a baseline and a new batch.

    ``moved_share`` is the total variation distance: the fraction of the batch's lines that would
    have to change value for the distributions to match. ``unseen_share`` is the fraction whose
    value is absent from the baseline.
    """

    def unpivot_values(lines: DataFrame, is_new: bool) -> DataFrame:
        unpivoted = lines.unpivot([], list(columns), "column_name", "value")
        return unpivoted.withColumn("is_new", F.lit(is_new))

    counts = materialize(
        unpivot_values(baseline, False)
        .unionByName(unpivot_values(batch, True))
        .groupBy("column_name", "value")
        .agg(*named_exprs(old="count_if(NOT is_new)", new="count_if(is_new)"))
    )
    totals = counts.groupBy("column_name").agg(
        *named_exprs(all_old="sum(old)", all_new="sum(new)")
    )
    old_share = safe_divide("old", "all_old")
    new_share = safe_divide("new", "all_new")
    # The totals have only one row per compared column, so they are safe to broadcast.
    return (
        counts.join(F.broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            *named_exprs(
                moved_share=f"sum(abs({new_share} - {old_share})) / 2",
                unseen_values="count_if(old = 0)",
                unseen_share=safe_divide("sum(IF(old = 0, new, 0))", "sum(new)"),
            )
        )
    )
