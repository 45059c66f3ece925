"""Readers for the source tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import SOURCE_SCHEMAS
from tillbook.sources.files import HadoopFileSystem


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of the source table ``name``.

    Raise ``ValueError`` on missing columns, which Spark would otherwise read as nulls.
    """
    df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
    actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    if missing := [column for column in df.columns if column not in actual_columns]:
        raise ValueError(f"{path} is no {name} table: it lacks {', '.join(missing)}")
    return df


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from a single file or a folder."""
    return read_with_schema(spark, f"{data_dir}/{name}.parquet", name)


def stream_source(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a source table from a single file, or from existing and new files in its folder."""
    path = f"{data_dir}/{name}.parquet"
    fs = HadoopFileSystem(spark, path)
    if fs.is_file(path) or fs.last_name(path, "[^._]*"):
        read_with_schema(spark, path, name)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # Spark can only stream a single file if its path is a glob pattern.
    pattern = f"{data_dir}/{{{name}}}.parquet" if fs.is_file(path) else path
    return reader.schema(SOURCE_SCHEMAS[name]).parquet(pattern)
