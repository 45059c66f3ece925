"""Numeric conventions: sum as decimals, round half away from zero and return doubles."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from tillbook.functions.expressions import quoted


def sum_money(column: str) -> str:
    """Return SQL for the column's sum, rounded to cents."""
    return f"double(round(sum({column}), 2))"


def rounded_ratio(numerator: str, denominator: str, decimal_places: int) -> str:
    """Return SQL for an exactly rounded ratio of decimals or integers; null on division by zero.

    Integer division keeps one extra digit, which determines the rounding. This avoids double
    rounding, which would round up values just below the midpoint.
    """
    scale = 10 ** (decimal_places + 1)
    return (
        f"round(({numerator}) * {scale}BD div nullif({denominator}, 0), -1) / {scale}"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for unrounded double-precision division; null on division by zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the last step before returning a result."""
    return df.selectExpr(
        *(
            (
                f"double({quoted(field.name)}) AS {quoted(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
