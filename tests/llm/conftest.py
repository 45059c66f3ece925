"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture
def odd_docs(uncoalesced) -> DataFrame:
    """Return edge-case documents with extra columns that collide with internal column names."""
    return documents(uncoalesced, make_edge_case_rows(), clashing=True)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    """Return an empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")
