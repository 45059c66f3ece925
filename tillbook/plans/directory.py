"""Registry of built-in jobs and the reference SQL queries used to validate them."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import (
    customers,
    dashboard,
    live,
    load_steps,
    loads,
    predictions,
    products,
    publishing,
    quality,
    revenue,
    shipping,
    updates,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    loads,
    load_steps,
    dashboard,
    publishing,
    updates,
    quality,
    revenue,
    shipping,
    customers,
    products,
    live,
    predictions,
)

_SQL_DIR = files(__package__) / "sql"


def get_all_jobs() -> dict[str, Job]:
    """Return every public function defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def list_jobs_with_sql() -> list[str]:
    """List the names of jobs that have a reference SQL query."""
    return [name for name in get_all_jobs() if (_SQL_DIR / f"{name}.sql").is_file()]


def list_jobs_with_partial_sql() -> list[str]:
    """List the jobs whose non-estimated columns have a ``rows_of_<job>`` reference query."""
    return [
        name for name in get_all_jobs() if (_SQL_DIR / f"_rows_of_{name}.sql").is_file()
    ]


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query that computes a job's expected result from the source tables.

    A ``$other`` placeholder expands to another job's query or to the fragment ``_other.sql``.
    """
    sql_file = _SQL_DIR / f"{name}.sql"
    template = Template(
        (sql_file if sql_file.is_file() else _SQL_DIR / f"_{name}.sql").read_text(
            "utf-8"
        )
    )
    return template.substitute(
        {key: load_expected_sql(key) for key in template.get_identifiers()}
    )
