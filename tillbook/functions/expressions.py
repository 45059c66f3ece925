"""Helpers for writing projections and aggregates as SQL expressions."""

import zlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import LINE_KEY


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def fingerprint(columns: Iterable[str]) -> list[Column]:
    """Hash a row's values to the two 64-bit ``LINE_KEY`` columns.

    The probability of any collision on both hashes among a trillion distinct rows is about 1e-15.
    ``xxhash64`` skips nulls, so each value is prefixed with a tag identifying its column. As a
    result, column order doesn't matter, and a missing column hashes the same as a null one.
    """
    tagged_values = [
        f"IF({quoted(name)} IS NULL, NULL, {zlib.crc32(name.encode())}L), {quoted(name)}"
        for name in sorted(columns)
    ]
    hash_exprs = (
        f"xxhash64(1, {', '.join(tagged_values)})",
        f"xxhash64(2, {', '.join(reversed(tagged_values))})",
    )
    return named_exprs(**dict(zip(LINE_KEY, hash_exprs)))
