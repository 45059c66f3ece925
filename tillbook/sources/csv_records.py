"""Parse typed order records from CSV exports whose headers vary between files.

Spark's CSV reader assumes one column order for a whole directory and doesn't report line numbers
for malformed records. Exports are therefore read as numbered text lines, then split and cast
with built-in expressions according to each file's header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import join_null_safe, broadcast_if_small
from tillbook.functions.expressions import named_exprs
from tillbook.schema import LINE_TYPES, MONEY
from tillbook.workspace import materialize

# Field values treated as null in every column.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")

RECORD_TYPES = {**LINE_TYPES, "memo": "string"}
RECORD_COLUMNS = tuple(RECORD_TYPES)

# Possessive quantifiers prevent backtracking, so matching is linear in the field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_NUMBER_PATTERN = r"^-?\d+(\.\d+)?\z"

# Data type -> (validation regex, cast template). A failed cast returns null.
_CONVERSIONS = {
    "bigint": (r"^-?\d+(\.0+)?\z", "try_cast(substring_index({0}, '.', 1) AS bigint)"),
    "date": (r"^(?!0000)\d{4}-\d\d-\d\d\z", "try_cast({0} AS date)"),
    "double": (_NUMBER_PATTERN, "try_cast({0} AS double)"),
    MONEY: (_NUMBER_PATTERN, f"try_cast({{0}} AS {MONEY})"),
}


def _split_fields(line: str) -> str:
    """Build SQL that splits a line into fields, keeping quotes. Invalid quoting yields null."""
    return rf"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
            WHEN {line} || ',' RLIKE r'^(?:(?:{_FIELD_PATTERN}),)*+\z'
                THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)
        END
    """


def _unquote_field(field: str) -> str:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _cast_field(field: str, dtype: str) -> str:
    if dtype not in _CONVERSIONS:
        return field
    pattern, cast_template = _CONVERSIONS[dtype]
    return f"IF({field} RLIKE r'{pattern}', {cast_template.format(field)}, NULL)"


def _pushdown_barrier_sql(**expressions: str) -> str:
    """Build SQL that evaluates columns in a single-row generator to block predicate pushdown.

    With a plain projection, the optimizer would inline the expressions into every downstream
    filter on them, making the generated code too large for the JVM to compile.
    """
    return f"stack(1, {', '.join(expressions.values())}) AS ({', '.join(expressions)})"


def _parse_headers(text_lines: DataFrame) -> DataFrame:
    """Return each file's field count and the index of each known column (-1 if missing)."""
    indices = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in RECORD_COLUMNS
    )
    return materialize(
        text_lines.filter("line_no = 1")
        .selectExpr(
            "file_name", r"regexp_replace(line_text, r'^\x{FEFF}', '') AS header"
        )
        .filter("header <> ''")
        .selectExpr(
            "file_name",
            f"transform({_split_fields('header')}, f -> {_unquote_field('f')}) AS names",
        )
        .selectExpr(
            "file_name", "array_size(names) AS width", f"array({indices}) AS places"
        )
    )


def parse_records(
    text_lines: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse every non-empty line after the header.

    The result has ``file_name, line_no, line_text``, the typed ``RECORD_COLUMNS`` and
    ``malformed``. A record is malformed if its file has no header, its quoting is invalid, its
    field count differs from the header's or a value can't be cast to its column's type. Columns
    missing from the header are null, unknown columns are ignored, and whitespace is preserved.
    """
    source_columns = ("file_name", "line_no", "line_text")
    records = text_lines.filter("line_no > 1 AND line_text <> ''").selectExpr(
        *source_columns, f"{_split_fields('line_text')} AS fields"
    )
    text_exprs = {
        f"{name}_text": _unquote_field(f"get(fields, get(places, {index}))")
        for index, name in enumerate(RECORD_COLUMNS)
    }
    tokens = F.lit(",".join(null_tokens))
    normalized = {
        name: F.when(F.find_in_set(name, tokens) == 0, F.col(name))
        for name in text_exprs
    }
    cast_exprs = {
        name: _cast_field(f"{name}_text", dtype) for name, dtype in RECORD_TYPES.items()
    }
    cast_failed = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)"
        for name, dtype in RECORD_TYPES.items()
        if dtype in _CONVERSIONS
    )
    return (
        join_null_safe(
            records,
            broadcast_if_small(_parse_headers(text_lines)),
            ["file_name"],
            "left",
        )
        .select(
            *source_columns,
            *named_exprs(fits_header="array_size(fields) = width", **text_exprs),
        )
        .withColumns(normalized)
        .selectExpr("*", _pushdown_barrier_sql(complete="fits_header", **cast_exprs))
        .selectExpr(
            *source_columns,
            *RECORD_COLUMNS,
            f"complete IS NOT TRUE OR {cast_failed} AS malformed",
        )
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the well-formed records with their file name and line number."""
    return records.filter("NOT malformed").selectExpr(
        "file_name", "line_no", *RECORD_COLUMNS
    )
