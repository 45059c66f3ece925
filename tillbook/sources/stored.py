"""Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed job leaves a partial table.
Here each write goes to a new folder, and a small commit file then lists the folders that make
up the table. A failed job leaves the previous commit intact, and a table can be overwritten
by a query that reads from it. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.distributed.ranking import partition_in_order
from tillbook.functions.expressions import quoted
from tillbook.session import clone_session
from tillbook.sources.files import HadoopFileSystem
from tillbook.workspace import materialize

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """A writer name and batch number, used to make table writes idempotent.

    Streams also supply their checkpoint ID, since a new checkpoint restarts batch numbers at 0.
    """

    writer: str
    number: int
    stream_id: str | None = None


@dataclass(frozen=True)
class Commit:
    """A snapshot of the table metadata at version ``number``.

    ``folders`` lists the data paths. A partially replaced folder is listed as its remaining files.
    """

    number: int = 0
    columns: list[dict] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    stream_ids: dict[str, str | None] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        if batch is None:
            return False
        self.check_stream(batch.writer, batch.stream_id)
        return self.last_batches.get(batch.writer, -1) >= batch.number

    def check_stream(self, writer: str, stream_id: str | None) -> None:
        """Refuse a writer that comes with another checkpoint than before."""
        if self.stream_ids.get(writer, stream_id) != stream_id:
            raise RuntimeError(
                f"The stream {writer} wrote to this warehouse from another checkpoint. "
                "Restore that checkpoint, or start the stream in a new warehouse."
            )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.split("/")[1].partition("=")[2])


def _partition_names(values: Iterable) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in values}


def collect_source_files(df: DataFrame) -> list[str]:
    """Return the distinct source files of rows read with ``StoredTable.read_located``."""
    return [unquote(name) for (name,) in df.select("_file").distinct().collect()]


class StoredTable:
    """A Parquet table at ``path``. Partitions are tracked by the first ``partition_by`` column.

    With ``sort_by``, each write is range-partitioned and sorted by those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._files = HadoopFileSystem(spark, path)

    def last_commit(self) -> Commit:
        """Return the latest commit; its number is 0 if the table was never written."""
        name = self._files.last_name(f"{self.path}/_commits", "*.json")
        return self._read_commit(int(name.removesuffix(".json"))) if name else Commit()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_commit().number > 0

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits are not visible."""
        commit = self.last_commit()
        folders = commit.folders
        if partitions is not None:
            selected = _partition_names(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected
            ]
        return self._scan(commit, folders)

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given files, as returned by ``files_holding`` or ``changes_since``."""
        return self._scan(self.last_commit(), files)

    def read_located(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table or the given files, adding each row's source file as ``_file``."""
        commit = self.last_commit()
        entries = commit.folders if files is None else files
        if not entries:
            return self._scan(commit, entries).withColumn("_file", F.lit(""))
        file_expr = (
            "'write=' || substring_index(_metadata.file_path, '/write=', -1) AS _file"
        )
        return self._scan(commit, entries, file_expr)

    def read_apart(self, files: Sequence[str]) -> DataFrame:
        """Like ``read_files``, but with at most one file per task to keep range partitioning."""
        split_size = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        session = clone_session(
            self.spark, {"spark.sql.files.openCostInBytes": split_size}
        )
        return StoredTable(session, self.path).read_files(files)

    def stream(self) -> DataFrame:
        """Stream an unpartitioned table that is written only once."""
        [folder] = self.last_commit().folders
        return self.spark.readStream.schema(self.read().schema).parquet(
            f"{self.path}/{folder}"
        )

    def files_holding(self, row_filter: Callable[[DataFrame], DataFrame]) -> list[str]:
        """List the files with rows matching ``row_filter``, which must preserve ``_file``."""
        return (
            collect_source_files(row_filter(self.read_located()))
            if self.last_commit().folders
            else []
        )

    def changes_since(self, version: int) -> tuple[list[str], list[str]] | None:
        """Return the files removed and the files added since commit ``version``.

        Return None if all of that commit's files were replaced, or if it or its files have expired.
        """
        if not self._files.is_file(self._commit_path(version)):
            return None
        old = set(self._read_commit(version).folders)
        new = set(self.last_commit().folders)
        listings = [self._files_of(entry) for entry in old - new]
        old_files = {file for listing in listings for file in listing}
        new_files = {file for entry in new - old for file in self._files_of(entry)}
        if not all(listings) or not (old & new or old_files & new_files):
            return None
        return sorted(old_files - new_files), sorted(new_files - old_files)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.selectExpr(f"string({self.partition_by[0]})").distinct()
        return [value for (value,) in partitions_df.collect()]

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table. The key must determine the partition.

        Only the key columns of the matching partitions are read. The semi join comes first so
        that, when ``df`` is small enough to broadcast, the stored side is never shuffled.
        """
        if not self.last_commit().folders:
            return df
        df = materialize(df)
        stored_keys_df = self.read(self.partitions_of(df)).select(*keys)
        matched_keys_df = stored_keys_df.join(df.select(*keys), list(keys), "left_semi")
        return df.join(matched_keys_df, list(keys), "left_anti")

    def replace(
        self, df: DataFrame, batch: Batch | None = None, ranged: bool = False
    ) -> None:
        """Overwrite the table with ``df``. Set ``ranged`` if it is already range-partitioned."""
        base = self.last_commit()
        if not base.includes(batch):
            self._commit(
                base, df.schema.jsonValue()["fields"], self._write(df, ranged), batch
            )

    def append(
        self, df: DataFrame, batch: Batch | None = None, ranged: bool = False
    ) -> None:
        """Append ``df`` without rewriting any files. New columns are null in existing rows."""
        base = self.last_commit()
        if not base.includes(batch):
            written = self._write(df, ranged)
            self._commit(base, _merge_schema(base, df), base.folders + written, batch)

    def replace_partitions(self, df: DataFrame, partitions: Iterable = ()) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``."""
        base = self.last_commit()
        written = self._write(df)
        replaced = _partition_names(partitions) | set(
            map(_parse_partition_value, written)
        )
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in replaced
        ]
        self._commit(base, _merge_schema(base, df), retained + written, None)

    def replace_files(
        self,
        files: Sequence[str],
        df: DataFrame,
        batch: Batch | None = None,
        ranged: bool = False,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace ``files`` with ``df``. The table must have at most one partition column.

        Rows in those files that pass the ``keep`` filter are retained and copied without a shuffle.
        """
        base, replaced = self.last_commit(), set(files)
        parents = {file.rpartition("/")[0] for file in files}
        listings = (
            self._files_of(entry) if entry in parents else [entry]
            for entry in base.folders
        )
        retained = [
            entry for listing in listings for entry in listing if entry not in replaced
        ]
        if not base.includes(batch):
            if keep and files:
                retained += self._write(keep(self.read_apart(files)), ranged=True)
            self._commit(
                base, _merge_schema(base, df), retained + self._write(df, ranged), batch
            )

    def writes_by_partition(self) -> Counter[str]:
        """Count the writes that make up each partition."""
        writes = {tuple(folder.split("/")[:2]) for folder in self.last_commit().folders}
        return Counter(
            _parse_partition_value("/".join(write)) for write in sorted(writes)
        )

    def compact(self) -> None:
        """Compact data spread across multiple writes into fewer files."""
        if self.partition_by:
            if fragmented := [
                name for name, n in self.writes_by_partition().items() if n > 1
            ]:
                self.replace_partitions(self.read(fragmented))
        elif len(self.last_commit().folders) > 1:
            self.replace(self.read())

    def superseded_paths(self) -> list[str]:
        """List unreferenced data paths and old commit files for a retention job.

        Only call this while no job is writing to the table: uncommitted writes are listed too.
        """
        referenced = set(self.last_commit().folders)
        parents = {
            "/".join(entry.split("/")[:depth])
            for entry in referenced
            for depth in (1, 2)
        }

        def find_unreferenced(prefix: str) -> Iterator[str]:
            for name in self._files.names(f"{self.path}/{prefix}", "{*=*,part-*}"):
                if (entry := prefix + name) not in referenced:
                    yield from (
                        find_unreferenced(f"{entry}/") if entry in parents else [entry]
                    )

        old_commits = self._files.names(f"{self.path}/_commits", "*.json")[:-1]
        names = [*find_unreferenced(""), *(f"_commits/{name}" for name in old_commits)]
        return [f"{self.path}/{name}" for name in names]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _read_commit(self, version: int) -> Commit:
        return Commit(**json.loads(self._files.read_text(self._commit_path(version))))

    def _files_of(self, entry: str) -> list[str]:
        folder, _, name = entry.rpartition("/")
        folder, pattern = (
            (folder, name) if name.startswith("part-") else (entry, "part-*")
        )
        return [
            f"{folder}/{file}"
            for file in self._files.names(f"{self.path}/{folder}", pattern)
        ]

    def _scan(
        self, commit: Commit, entries: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        if commit.number == 0:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = StructType.fromJson({"fields": commit.columns})
        if not entries:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{entry}" for entry in entries))
        return df.selectExpr(*map(quoted, schema.names), *extra_exprs)

    def _write(self, df: DataFrame, ranged: bool = False) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        output_path = f"{self.path}/{write_dir}"
        if self.sort_by:
            sort_columns = [*self.partition_by, *self.sort_by]
            df = df if ranged else partition_in_order(df, sort_columns)
            df = df.sortWithinPartitions(*sort_columns)
        elif self.partition_by:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            df = df.hint("rebalance", *map(F.col, self.partition_by))
        # Sorted tables are large and long-lived, which justifies stronger compression.
        codec = "zstd" if self.sort_by else None
        df.write.partitionBy(*self.partition_by).parquet(output_path, compression=codec)
        if not self.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{subdir}" for subdir in self._files.names(output_path, "*=*")
        ]

    def _commit(
        self, base: Commit, columns: list[dict], folders: list[str], batch: Batch | None
    ) -> None:
        if (
            base.number
            and not batch
            and (columns, folders) == (base.columns, base.folders)
        ):
            return
        commit = Commit(
            base.number + 1,
            columns,
            list(self.partition_by),
            list(self.sort_by),
            folders,
            base.last_batches | ({batch.writer: batch.number} if batch else {}),
            base.stream_ids | ({batch.writer: batch.stream_id} if batch else {}),
        )
        self._files.create_text(
            self._commit_path(commit.number), json.dumps(asdict(commit))
        )


def _merge_schema(base: Commit, df: DataFrame) -> list[dict]:
    stored_types = {column["name"]: column["type"] for column in base.columns}
    input_fields = df.schema.jsonValue()["fields"]
    for column in input_fields:
        if stored_types.get(column["name"], column["type"]) != column["type"]:
            raise TypeError(
                f"{column['name']} is stored as {stored_types[column['name']]}"
            )
    return base.columns + [
        column for column in input_fields if column["name"] not in stored_types
    ]
