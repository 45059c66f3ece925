"""Builders for small test inputs. All names and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import build_fact
from tillbook.schema import MONEY, SOURCE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 4),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}

_DEFAULT_ORDER_LINE = {
    "order_id": "ORD-1",
    "order_date": "2024-03-05",
    "ship_date": "2024-03-08",
    "ship_mode": "Ground",
    "customer_name": "Ana Ström",
    "segment": "Household",
    "region": "North",
    "city": "Aldermouth",
    "category": "Workshop",
    "sub_category": "Stools",
    "product_name": "Stool A",
    "quantity": 1,
    "discount": 0.0,
    "sales": 100,
    "profit": 20,
}


def make_order_line(row_id: int | None, **overrides) -> dict:
    """Build an order line from valid defaults, overriding or adding the given fields."""
    return {"row_id": row_id, **_DEFAULT_ORDER_LINE, **overrides}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a source schema. Dates, timestamps and amounts may be strings."""
    rows = list(rows)
    columns = {}
    for name, dtype in (
        column.split() for column in SOURCE_SCHEMAS[table_name].split(", ")
    ):
        values = [row.get(name) for row in rows]
        if dtype in _STRING_PARSERS:
            values = [
                None if value is None else _STRING_PARSERS[dtype](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_source_df(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "order_lines"
) -> DataFrame:
    """Build a DataFrame with the schema of the given source table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def make_fact_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build the fact table from the given order lines."""
    return build_fact(make_source_df(spark, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SOURCE_SCHEMAS:
        arrow_table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
