"""Register stored tables in the metastore so they are available across sessions."""

import zlib

from tillbook.functions.expressions import quoted
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.stored import NULL_PARTITION, StoredTable


def register_table_view(
    table: StoredTable, columns: list[str], database: str, name: str
) -> None:
    """Create or replace the view ``database.name`` over ``columns`` of the table's latest commit.

    No data is copied. An external table tracks the partition directories, and the view filters it
    to the directories and files of the latest commit, so readers always see a consistent snapshot.
    """
    spark = table.spark
    view_name = f"{quoted(database)}.{name}"
    location = HadoopFileSystem(spark, table.path).qualified(table.path)
    column_types = {
        quoted(column): dtype
        for column, dtype in table.read().dtypes
        if column in columns
    }
    schema_ddl = ", ".join(
        f"{column} {dtype}" for column, dtype in column_types.items()
    )
    partition_columns = ["write", *table.partition_by]
    # Sessions cache table definitions, so a changed schema or location needs a new table name.
    external_table = (
        f"{view_name}_files_{zlib.crc32(f'{location} {schema_ddl}'.encode()):08x}"
    )

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}, write string) "
        f"USING parquet PARTITIONED BY ({', '.join(partition_columns)}) LOCATION :path",
        args={"path": location},
    )
    spark.catalog.recoverPartitions(external_table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(column_types)} FROM {external_table} "
        f"WHERE {_file_predicate_sql(table.last_commit().folders, partition_columns)}"
    )


def _file_predicate_sql(paths: list[str], partition_columns: list[str]) -> str:
    """Build a SQL predicate matching rows from a commit's directories or individual files."""
    segment_exprs = (
        f"'{column}=' || coalesce({column}, '{NULL_PARTITION}')"
        for column in partition_columns
    )
    dir_sql = f"concat_ws('/', {', '.join(segment_exprs)})"
    partition_dirs = sorted(
        {"/".join(path.split("/")[: len(partition_columns)]) for path in paths}
    )
    if set(paths) == set(partition_dirs):
        return _in_list_sql(dir_sql, partition_dirs)
    file_sql = f"{dir_sql} || '/' || _metadata.file_name"
    return f"{_in_list_sql(dir_sql, partition_dirs)} AND ({_in_list_sql(dir_sql, paths)} OR {_in_list_sql(file_sql, paths)})"


def _in_list_sql(expr: str, values: list[str]) -> str:
    return f"{expr} IN ({', '.join(map(repr, values))})" if values else "false"
