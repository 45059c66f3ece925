"""Start streaming queries that write micro-batches to stored tables."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.session import is_local_mode
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.stored import Batch
from tillbook.warehouse.layout import Warehouse
from tillbook.workspace import materialize, scratch_scope

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query copies the config at startup."""
    defaults = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, checkpointing under ``name`` in the warehouse.

    On restart, Spark retries the unfinished batch with the same rows and batch ID, so each write
    in ``process_batch`` must either be idempotent or pass the ``Batch`` to its table. A
    ``stateful`` stream uses update output mode. Scratch tables are dropped after each batch.

    Raise ``RuntimeError`` before writing anything if the checkpoint was lost or replaced.
    """
    checkpoint = f"{warehouse.root}/_checkpoints/{name}"

    def read_stream_id() -> str | None:
        fs = HadoopFileSystem(warehouse.spark, checkpoint)
        metadata_path = f"{checkpoint}/metadata"
        return (
            json.loads(fs.read_text(metadata_path))["id"]
            if fs.is_file(metadata_path)
            else None
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            if stateful:
                # Force evaluation so state is updated even if a table then skips the batch.
                # Reading it back in the warehouse's session also restores adaptive execution.
                batch_df = materialize(batch_df, warehouse.spark)
            process_batch(batch_df, Batch(name, batch_id, read_stream_id()))

    for table in warehouse.tables():
        table.last_commit().check_stream(name, read_stream_id())
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _stream_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update" if stateful else "append")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(on_batch)
            .start()
        )
