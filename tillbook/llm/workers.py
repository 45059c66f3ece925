"""Python worker setup and utilities for size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillbook.llm.shared_files import create_file, qualified
from tillbook.workspace import get_application_dir

LIBRARY_ARCHIVE = "tillbook-for-workers.zip"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors once per application and limit the Arrow batch size.

    Spark's default batch size suits short rows, but the operators need about 30 times a batch's
    text size in working memory. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if any(name.endswith(LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # Imported from an archive that ``--py-files`` has already shipped to the executors.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = qualified(spark, f"{get_application_dir(spark)}/{LIBRARY_ARCHIVE}")
    with create_file(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of about ``target_bytes``, based on mean row size."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * target_bytes // max(1, batch.nbytes))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
