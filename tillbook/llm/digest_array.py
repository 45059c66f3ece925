"""A string-to-string lookup table backed by hash-sorted, memory-mapped files.

Spark builds the files. Tasks on the same machine share the mapped pages and load only those that
a search accesses, so a table of hundreds of millions of keys requires neither a broadcast nor a
shuffle of the rows being looked up.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.shared_files import create_file, map_file
from tillbook.llm.workers import prepare_workers
from tillbook.workspace import materialize

ENTRIES_PER_FILE = 1_000_000
# The seed used by Spark's ``xxhash64``.
SEED = 42


@dataclass(frozen=True)
class DigestTableMetadata:
    """Location and shard layout of a lookup table.

    A key belongs to shard ``digest mod count``. Only the shards listed in ``written`` exist.
    """

    folder: str
    count: int
    digest_bits: int
    written: Sequence[int] = ()

    def path(self, shard_id: int) -> str:
        """Return the path of a shard, an Arrow file with columns ``digest, key, value``."""
        return f"{self.folder}/digests-{shard_id:05d}.arrow"


def write_digest_files(
    entries: DataFrame,
    folder: str,
    entries_per_file: int = ENTRIES_PER_FILE,
    digest_bits: int = 64,
) -> DigestTableMetadata:
    """Write ``entries(key, value)`` as sorted shards. Keys must be unique and non-null.

    Lowering ``digest_bits`` causes more collisions, which slow lookups but never change results.
    """
    prepare_workers(entries.sparkSession)
    digest = F.shiftright(F.xxhash64("key"), 64 - digest_bits).alias("digest")
    hashed = materialize(entries.select(digest, "key", "value"))
    files = DigestTableMetadata(
        folder, max(1, math.ceil(hashed.count() / entries_per_file)), digest_bits
    )

    def write_shard(group: pa.Table) -> pa.Table:
        table = group.drop_columns("number").sort_by("digest").combine_chunks()
        with create_file(files.path(group["number"][0].as_py())) as sink:
            with pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table)
        return group.select(["number"]).slice(0, 1)

    sharded = hashed.withColumn("number", F.pmod("digest", F.lit(files.count)))
    written_shards = (
        sharded.groupBy("number").applyInArrow(write_shard, "number long").collect()
    )
    return replace(files, written=sorted(row.number for row in written_shards))


class DigestArray:
    """Looks up keys within a task, memory-mapping each shard on first access."""

    def __init__(self, files: DigestTableMetadata):
        self._files = files
        self._mapped: dict[int, pa.RecordBatch] = {}

    def get(self, keys: list[str]) -> list[str | None]:
        """Return each key's value, or None. Full keys are compared to resolve hash collisions."""
        hashes = np.fromiter(
            (xxh64_intdigest(key.encode(), SEED) for key in keys), np.uint64
        )
        digests = hashes.view(np.int64) >> (64 - self._files.digest_bits)
        shard_ids = digests % self._files.count
        query_keys = pa.array(keys, pa.string())
        values = np.full(len(keys), None)
        for shard_id in (
            np.intersect1d(shard_ids, self._files.written).astype(int).tolist()
        ):
            table = self._table(shard_id)
            stored_digests = table["digest"].to_numpy()
            query_idx = np.flatnonzero(shard_ids == shard_id)
            starts = stored_digests.searchsorted(digests[query_idx], "left")
            counts = stored_digests.searchsorted(digests[query_idx], "right") - starts
            query_idx = np.repeat(query_idx, counts)
            row_idx = np.arange(len(query_idx)) + np.repeat(
                starts + counts - counts.cumsum(), counts
            )
            is_match = np.asarray(
                pc.equal(table["key"].take(row_idx), query_keys.take(query_idx)), bool
            )
            values[query_idx[is_match]] = (
                table["value"].take(row_idx[is_match]).to_pylist()
            )
        return values.tolist()

    def _table(self, shard_id: int) -> pa.RecordBatch:
        if shard_id not in self._mapped:
            self._mapped[shard_id] = pa.ipc.open_file(
                map_file(self._files.path(shard_id))
            ).get_batch(0)
        return self._mapped[shard_id]
