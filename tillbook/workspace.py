"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import is_local_mode
from tillbook.sources.files import HadoopFileSystem

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def _get_base_dir(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return base_dir.rstrip("/")
    base_dir = spark.conf.get("spark.sql.warehouse.dir")
    if base_dir.startswith("file:") and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return base_dir.rstrip("/")


def get_application_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, or else under the catalog's.

    It can expire once the application has ended.
    """
    return f"{_get_base_dir(spark)}/tillbook-{spark.conf.get('spark.app.id')}"


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique temporary path in the application's scratch directory."""
    path = f"{get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary paths that this thread generated within the block."""
    paths = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            HadoopFileSystem(spark, path).remove(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to a temporary Parquet table, and read it back.

    Unlike a cache, the table survives executor loss and freezes nondeterministic values such as
    generated IDs. Later reads benefit from column pruning, and joins are planned from its actual
    size. It is read with ``spark`` if given, otherwise with the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = generate_temp_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
