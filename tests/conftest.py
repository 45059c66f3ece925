"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillbook.session import build_session
from tillbook.sources.files import HadoopFileSystem
from tillbook.warehouse.layout import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a daylight saving time zone. Results must not depend on the zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def uncoalesced(spark) -> SparkSession:
    """Return a session without AQE coalescing, to mimic a cluster's multi-partition shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable:
    """Return a context manager that fails a job between writing a table's files and committing."""
    original_create_text = HadoopFileSystem.create_text

    @contextmanager
    def inject_commit_failure(table: str) -> Iterator[None]:
        def create_text_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
            if f"/{table}/_commits/" in path:
                raise InterruptedError("stopped on purpose")
            original_create_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(HadoopFileSystem, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure
