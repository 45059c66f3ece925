"""Test built-in jobs on sample, edge-case and empty tables, against reference SQL if available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import assert_tables_equal, query
from tillbook.plans.directory import (
    get_all_jobs,
    load_expected_sql,
    list_jobs_with_partial_sql,
    list_jobs_with_sql,
)

JOBS = get_all_jobs()
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in list_jobs_with_sql()]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since jobs on small tables spend most of their time waiting."""

    def run_job(name, dataset):
        return JOBS[name](spark.newSession(), folders[dataset]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", list_jobs_with_partial_sql())
def test_estimates_cover_exactly_the_expected_rows(results, folders, name, tables):
    expected = query(folders[tables], load_expected_sql(f"rows_of_{name}"))
    assert_tables_equal(
        results[name, tables].result().select(expected.column_names), expected
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimates_are_finite(results, name, tables):
    result = results[name, tables].result()
    assert result.num_rows > 0 or tables == "empty"
    values = [value for column in result.to_pydict().values() for value in column]
    assert all(
        abs(value) < float("inf") for value in values if isinstance(value, float)
    )
