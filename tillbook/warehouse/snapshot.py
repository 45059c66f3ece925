"""Export the dashboard KPIs as a single JSON document of any size.

Spark writes each section's records as sorted JSON text, and the part files are then concatenated
into the document, so no section is ever held in memory.
"""

import json
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import named_exprs
from tillbook.operators import kpis
from tillbook.operators.cleaning import add_discount_band
from tillbook.session import run_concurrently
from tillbook.sources.files import FileHead, HadoopFileSystem
from tillbook.workspace import materialize, generate_temp_path, scratch_scope

SECTIONS = (
    "summary",
    "monthly_trend",
    "by_region",
    "by_category",
    "top_customers",
    "segment_mix",
    "discount_impact",
)
# Sections built from additive aggregates, computed in one pass: (grouping columns, metrics).
BREAKDOWNS = {
    "monthly_trend": (["order_ym"], ["revenue", "profit"]),
    "by_region": (["region"], ["revenue", "profit", "margin_pct"]),
    "by_category": (["category", "sub_category"], ["revenue", "profit", "units_sold"]),
    "segment_mix": (["segment"], ["revenue", "pct_of_revenue"]),
    "discount_impact": (["discount_band"], ["avg_margin_pct", "revenue"]),
}
SEPARATOR = ",\n    "


def write_snapshot(fact_df: DataFrame, path: str) -> None:
    """Overwrite the snapshot, with ``summary`` as an object and the other sections as arrays."""
    spark = fact_df.sparkSession
    with scratch_scope(spark):
        staging_dir = generate_temp_path(spark, "sections")

        def write_records(name: str, records_df: DataFrame) -> None:
            writer = records_df.select("section", "record").write.partitionBy("section")
            writer.text(f"{staging_dir}/{name}", compression="none", lineSep=SEPARATOR)

        def write_section(name: str, kpi_df: DataFrame) -> None:
            write_records(
                name,
                kpi_df.withColumns(
                    {"section": F.lit(name), "record": _to_json(kpi_df.columns)}
                ),
            )

        def write_breakdowns() -> None:
            with scratch_scope(spark):
                write_records("breakdowns", _build_breakdown_records(fact_df))

        write_summary = partial(write_section, "summary", kpis.summary(fact_df))
        write_top_customers = partial(
            write_section, "top_customers", kpis.top_customers(fact_df)
        )
        run_concurrently(spark, [write_breakdowns, write_summary, write_top_customers])
        HadoopFileSystem(spark, path).replace_text(
            path,
            *_iter_document_chunks(HadoopFileSystem(spark, staging_dir), staging_dir),
        )


def _to_json(columns: list[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _build_breakdown_records(fact_df: DataFrame) -> DataFrame:
    """Build the JSON records for each section in ``BREAKDOWNS``, in that KPI's sort order."""
    grouping_sets = [keys for keys, _ in BREAKDOWNS.values()]
    group_columns = [key for keys in grouping_sets for key in keys]
    when_clauses = (
        f"WHEN grouping({keys[0]}) = 0 THEN '{name}'"
        for name, keys in zip(BREAKDOWNS, grouping_sets)
    )
    aggregations = named_exprs(
        section=f"CASE {' '.join(when_clauses)} END",
        sales="sum(sales)",
        **kpis.ROUNDED_TOTALS,
        margin_pct=kpis.MARGIN_PCT,
        units_sold="sum(quantity)",
        avg_margin_pct=kpis.MEAN_LINE_MARGIN_PCT,
    )
    totals_df = materialize(
        add_discount_band(fact_df)
        .groupingSets(grouping_sets, *group_columns)
        .agg(*aggregations)
    )
    total_sales = (
        totals_df.filter("section = 'segment_mix'").selectExpr("sum(sales)").scalar()
    )
    record_exprs = (
        F.when(F.col("section") == name, _to_json(keys + metrics))
        for name, (keys, metrics) in BREAKDOWNS.items()
    )
    return (
        totals_df.withColumn("all_sales", total_sales)
        .withColumn("pct_of_revenue", F.expr(kpis.PCT_OF_REVENUE))
        .orderBy(
            "section",
            F.expr("IF(section = 'monthly_trend', 0, revenue)").desc(),
            *group_columns,
        )
        .withColumn("record", F.coalesce(*record_exprs))
    )


def _iter_document_chunks(
    fs: HadoopFileSystem, folder: str
) -> Iterator[str | FileHead]:
    for prefix, name in zip("{" + "," * len(SECTIONS), SECTIONS):
        parts = [
            part
            for part in fs.excerpts(folder, f"*/section={name}/part-*")
            if part.length
        ]
        if parts:
            parts[-1] = FileHead(parts[-1].path, parts[-1].length - len(SEPARATOR))
        yield f"{prefix}\n  {json.dumps(name)}: "
        yield from parts if name == "summary" else ["[\n    ", *parts, "\n  ]"]
    yield "\n}\n"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a snapshot file to one row for each field of each record."""
    records_sql = "coalesce(try_cast(content AS array<variant>), array(content))"
    is_string_sql = "schema_of_variant(cell) = 'STRING'"
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(
            "explode(parse_json(value)::map<string, variant>) AS (section, content)"
        )
        .selectExpr("section", f"posexplode({records_sql}) AS (place, record)")
        .selectExpr(
            "section", "place", "explode(record::map<string, variant>) AS (field, cell)"
        )
        .selectExpr(
            "section",
            "place + 1 AS position",
            "field",
            f"IF({is_string_sql}, cell::string, NULL) AS text_value",
            f"IF({is_string_sql}, NULL, cell::double) AS number_value",
        )
    )


def snapshot_headlines(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot's summary KPIs and the number of months in its monthly trend."""
    schema = """
        summary struct<
            total_revenue: double, total_profit: double, profit_margin_pct: double,
            total_orders: bigint, avg_order_value: double, unique_customers: bigint
        >,
        monthly_trend array<struct<order_ym: string>>
    """
    return spark.read.json(path, schema, multiLine=True).selectExpr(
        "summary.*", "bigint(size(array_compact(monthly_trend.order_ym))) AS months"
    )
