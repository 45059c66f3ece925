"""A Spark data source for WARC files that pushes down header filters to avoid reading payloads."""

import io
import operator
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.shared_files import list_files, open_file, qualified
from tillbook.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    parse_http_response,
    scan_records,
)
from tillbook.llm.workers import BATCH_BYTES, prepare_workers

PARTITION_BYTES = 32 << 20
READ_BUFFER_BYTES = 1 << 18
ROWS_PER_BATCH = 4096

HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
HEADER_SCHEMA = (
    "file string, offset long, content_length long, "
    + "".join(f"{name} string, " for name in HEADER_COLUMNS)
    + "headers map<string, string>"
)
FULL_SCHEMA = f"{HEADER_SCHEMA}, http_status int, payload binary"
PUSHDOWN_COLUMNS = {"file", "offset", "content_length", *HEADER_COLUMNS}

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, options: value in options
    or (None if None in options else False),
}
_NULL_TESTS = {source.IsNull: True, source.IsNotNull: False}


def read_warc(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read a ``.warc`` or ``.warc.gz`` file, or all such files under a folder, one row per record.

    Filters on ``PUSHDOWN_COLUMNS`` are pushed down to the scan. Blocks are decoded only for
    matching records, and only if ``payloads`` is true. ``headers`` holds all WARC headers keyed by
    lowercase name. ``payload`` is the HTTP body, or the whole block for non-HTTP records.

    Missing headers are null, a folder with no archives returns no rows, and a corrupt file fails
    the job with its path in the error. Spark keeps one set of pushed filters per DataFrame of a
    Python data source, so call this separately for each side of a join or union if filters differ.
    """
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format(WarcDataSource.name()).option(
        "partitionBytes", partition_bytes
    )
    records = reader.schema(FULL_SCHEMA if payloads else HEADER_SCHEMA).load(
        qualified(spark, path)
    )
    # Always add a filter so that each query replaces the filters pushed down by the previous one.
    return records.where("file IS NOT NULL")


class WarcDataSource(source.DataSource):
    """The ``warc`` data source. A user-specified schema may be any subset of the full schema."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], schema, partition_bytes)


class WarcReader(source.DataSourceReader):
    """Plans and reads input partitions without splitting files."""

    def __init__(
        self, path: str, schema: StructType, partition_bytes: int = PARTITION_BYTES
    ):
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        """Push down supported header filters and return the rest for Spark to evaluate."""
        self._conditions = [
            condition for condition in filters if _is_supported_filter(condition)
        ]
        return [
            condition for condition in filters if not _is_supported_filter(condition)
        ]

    def partitions(self) -> list[source.InputPartition]:
        """Assign each large file its own partition and pack small files together."""
        file_groups, group_bytes = [[]], 0
        for path, size in list_files(self._path):
            if path.endswith((".warc", ".warc.gz")):
                if group_bytes and group_bytes + size > self._partition_bytes:
                    file_groups.append([])
                    group_bytes = 0
                file_groups[-1].append(path)
                group_bytes += size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield matching records from a partition's files in batches of bounded size."""
        rows, payload_bytes = [], 0
        for path in partition.value:
            for row in self._read_file(path):
                rows.append(row)
                payload_bytes += len(row.get("payload", b""))
                if len(rows) >= ROWS_PER_BATCH or payload_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _read_file(self, path: str) -> Iterator[dict[str, Any]]:
        needs_payload = not {"payload", "http_status"}.isdisjoint(self._schema.names)
        with io.BufferedReader(open_file(path), READ_BUFFER_BYTES) as stream:
            try:
                for record in scan_records(stream):
                    row = _header_row(path, record)
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self._conditions
                    ):
                        yield (
                            {**row, **_payload_columns(record)}
                            if needs_payload
                            else row
                        )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


def _header_row(path: str, record: WarcRecord) -> dict[str, Any]:
    headers = record.headers
    row = {column: headers.get(name) for column, name in HEADER_COLUMNS.items()}
    length = int(headers["content-length"])
    return dict(
        row, file=path, offset=record.offset, content_length=length, headers=headers
    )


def _payload_columns(record: WarcRecord) -> dict[str, Any]:
    block = record.read_block()
    is_http = record.headers.get("content-type", "").startswith("application/http")
    status, payload = parse_http_response(block) if is_http else (None, block)
    return {"http_status": status, "payload": payload}


def _is_supported_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_supported_filter(condition.child)
    is_known_type = type(condition) in _COMPARISONS or type(condition) in _NULL_TESTS
    return (
        is_known_type
        and len(condition.attribute) == 1
        and condition.attribute[0] in PUSHDOWN_COLUMNS
    )


def _evaluate_filter(condition: source.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: a comparison with null returns ``None``."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if type(condition) in _NULL_TESTS:
        return (value is None) == _NULL_TESTS[type(condition)]
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
