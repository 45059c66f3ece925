"""Read and write CSV files with identical headers using Spark's built-in CSV data source.

Quoted fields may contain line breaks. For directories with mixed headers or malformed records,
see ``csv_records``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.expressions import quoted
from tillbook.schema import LINE_COLUMNS, LINE_TYPES
from tillbook.sources.editions import FILE_PREFIX, new_edition

# Null representations commonly used by spreadsheets, databases and numeric libraries.
COMMON_NULL_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Limit file size because multiline CSV files aren't splittable.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _cast_column(name: str, date_format: str) -> Column:
    dtype = LINE_TYPES[name]
    if dtype == "date":
        return F.to_date(name, date_format)
    if dtype == "bigint":
        return F.expr(rf"bigint(regexp_replace({name}, r'\.0*$', ''))")
    return F.expr(f"CAST({name} AS {dtype})")


def ingest_csv(
    spark: SparkSession,
    path: str,
    date_format: str = "yyyy-MM-dd",
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read raw order lines, resolving the 16 columns by name and appending extras as strings.

    A malformed record or value fails the job. Set ``multi_line`` if fields contain line
    breaks; each file is then read by a single task.
    """
    return _read_csv(spark, path, date_format, null_tokens, multiLine=multi_line)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by ``export_csv``. Only empty fields are treated as null."""
    options = {"multiLine": True, "lineSep": "\n", "pathGlobFilter": f"{FILE_PREFIX}*"}
    return _read_csv(spark, path, "yyyy-MM-dd", [""], **options)


def _read_csv(
    spark: SparkSession,
    path: str,
    date_format: str,
    null_tokens: Sequence[str],
    **options,
) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS, **options, mode="FAILFAST", enforceSchema=False
    )
    raw_df = reader.csv(path)
    missing_columns = [name for name in LINE_COLUMNS if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    extra_columns = [quoted(name) for name in raw_df.columns if name not in LINE_TYPES]
    columns = {name: F.col(quoted(name)) for name in raw_df.columns}
    normalized = (
        F.when(~col.isin(*null_tokens), col).alias(name)
        for name, col in columns.items()
    )
    return raw_df.select(*normalized).select(
        *(_cast_column(name, date_format).alias(name) for name in LINE_COLUMNS),
        *extra_columns,
    )


def export_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with headers and ISO dates to ``path``, replacing any previous export.

    Nulls, NaN and empty strings become empty fields; all other values round-trip unchanged.
    """
    without_nan = rows.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype == "double"
                else quoted(name)
            )
            for name, dtype in rows.dtypes
        )
    )
    writer = without_nan.write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    with new_edition(rows.sparkSession, path) as staging_dir:
        writer.csv(staging_dir)
