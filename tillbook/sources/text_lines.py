"""Convert between text files and DataFrames of ``file_name, line_no, line_text``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.distributed.joins import join_null_safe
from tillbook.functions.expressions import named_exprs
from tillbook.sources.files import HadoopFileSystem
from tillbook.workspace import materialize

LINES_PER_CHUNK = 500_000

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        *named_exprs(
            file_name="_metadata.file_path",
            split_start="_metadata.file_block_start",
            line_text=r"IF(endswith(value, '\r'), substr(value, 1, length(value) - 1), value)",
        )
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or every file under a folder, with lines numbered from 1 in each file."""
    text_df = spark.read.options(**_READ_OPTIONS).text(path)
    return number_lines(_add_file_metadata(text_df))


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _add_file_metadata(reader.text(folder))


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers without shuffling a whole file to one task.

    The input must still be in scan order. Large files are read in splits, each in file order,
    so a line's number is its position in its split plus the line counts of preceding splits.
    """
    lines_df = materialize(
        text_df.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    split_key = ["file_name", "split_start"]
    offsets_df = materialize(
        lines_df.groupBy(*split_key)
        .agg(*named_exprs(lines="count(*)", last_serial="max(serial)"))
        .selectExpr(
            *split_key,
            "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_serial AS shift",
        )
    )
    return lines_df.join(offsets_df, split_key).selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def restore_csv_files(
    text_lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> int:
    """Write archived CSV lines to files in a new folder and return the file count.

    Large files are split into chunks, each with the file's header, so they can be written in
    parallel. A file with no header gets an empty first line.
    """
    records_df = text_lines.filter("line_no > 1").selectExpr(
        "*", f"line_no div {lines_per_piece} AS piece"
    )
    headers_df = join_null_safe(
        records_df.select("file_name", "piece").distinct(),
        text_lines.filter("line_no = 1"),
        ["file_name"],
        "left",
    ).selectExpr(
        "file_name", "1L AS line_no", "coalesce(line_text, '') AS line_text", "piece"
    )
    (
        records_df.unionByName(headers_df)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "piece")
        .text(folder)
    )
    return len(
        HadoopFileSystem(text_lines.sparkSession, folder).names(folder, "*/*/part-*")
    )
