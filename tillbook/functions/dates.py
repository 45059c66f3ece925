"""Date and time SQL expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date
from itertools import groupby


def year_month(date_expr: str) -> str:
    """Return SQL that formats a date as ``yyyy-MM``."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def month_index(date_expr: str) -> str:
    """Return SQL for a month index in which consecutive calendar months differ by one."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def hour_start(timestamp_expr: str) -> str:
    """Return SQL that truncates a ``TIMESTAMP_NTZ`` to the hour."""
    parts = ", ".join(
        f"{part}({timestamp_expr})" for part in ("year", "month", "day", "hour")
    )
    return f"make_timestamp_ntz({parts}, 0, 0)"


def hours_between(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two ``TIMESTAMP_NTZ`` values."""
    return f"CAST({end} - {start} AS decimal(20,6)) / 3600D"


def date_literal(value: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{value.isoformat()}'"


def is_before(date_expr: str, cutoff: date | None) -> str:
    """Return a predicate that the date is non-null and earlier than ``cutoff``, if given."""
    return (
        f"{date_expr} IS NOT NULL"
        if cutoff is None
        else f"{date_expr} < {date_literal(cutoff)}"
    )


def is_in_years(date_expr: str, years: Iterable[int]) -> str:
    """Return a predicate matching ``years``, using date ranges for Parquet predicate pushdown."""
    ranges = (
        f"{date_expr} BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
        for year in years
    )
    return f"({' OR '.join(ranges)})"


def is_in_months(date_expr: str, months: Iterable[date]) -> str:
    """Return a predicate matching ``months``, each given as its first day.

    Consecutive months are merged into a single date range.
    """
    indexed_months = enumerate(sorted(set(months)))
    ranges = []
    for _, group in groupby(
        indexed_months, key=lambda item: item[1].year * 12 + item[1].month - item[0]
    ):
        month_starts = [date_literal(month) for _, month in group]
        ranges.append(
            f"{date_expr} BETWEEN {month_starts[0]} AND last_day({month_starts[-1]})"
        )
    return f"({' OR '.join(ranges) or 'false'})"
