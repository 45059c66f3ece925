"""Replay an archived feed as a stream to backfill the tables maintained by streaming jobs."""

import time
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ranking import partition_in_order
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.text_lines import restore_csv_files
from tillbook.warehouse.layout import Warehouse

REPLAY_BATCHES = 3

# Cap the batch size so larger archives produce more micro-batches rather than larger ones.
MAX_FILES_PER_BATCH = 2000


def files_per_batch(file_count: int, batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size that splits ``file_count`` files into about ``batches`` batches."""
    return min(max(1, ceil(file_count / batches)), MAX_FILES_PER_BATCH)


def replay(
    archive: DataFrame,
    order: str,
    warehouse: Warehouse,
    name: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream every row of ``archive`` unchanged, in batches ordered by the ``order`` column.

    The replay files are written once, under ``name`` in the warehouse, so a restarted backfill
    finds the same files that its checkpoint references.
    """
    spark = archive.sparkSession
    name = f"replays/{name}"
    write_files = partial(_write_replay_files, archive, order, batches)
    folder = warehouse.stored_folder(name) or warehouse.store_folder(name, write_files)
    file_count = len(HadoopFileSystem(spark, folder).names(folder, "part-*"))
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch(file_count, batches)
    )
    return reader.schema(archive.schema).parquet(folder)


def replay_csv_files(text_lines: DataFrame, warehouse: Warehouse) -> tuple[str, int]:
    """Restore archived CSV lines to files once; return the folder and the files per batch."""
    name = "replays/csv_files"
    write_files = partial(restore_csv_files, text_lines)
    folder = warehouse.stored_folder(name) or warehouse.store_folder(name, write_files)
    return folder, files_per_batch(
        len(HadoopFileSystem(warehouse.spark, folder).names(folder, "*/*/part-*"))
    )


def _write_replay_files(
    archive: DataFrame, order: str, batches: int, folder: str
) -> None:
    file_count = batches * max(1, archive.rdd.getNumPartitions())
    # Break ties with a row hash to avoid skew when many messages share a timestamp.
    row_hash = F.xxhash64(*archive.columns)
    partition_in_order(archive, [order, row_hash], file_count).write.parquet(folder)

    # The file source orders by modification time, so set it explicitly after the parallel write.
    fs = HadoopFileSystem(archive.sparkSession, folder)
    file_names = fs.names(folder, "part-*")
    for mtime, file_name in enumerate(
        file_names, start=int(time.time()) - len(file_names)
    ):
        fs.set_modified(f"{folder}/{file_name}", mtime)
