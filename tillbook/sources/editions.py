"""Staged overwrites of export directories, compatible with any reader.

Spark's overwrite mode would delete everything in the target directory and lose the previous export
if the write fails. Instead, files are staged and moved into place once the write has completed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillbook.sources.files import HadoopFileSystem

# Only files with this prefix belong to an export. Other files in the directory are untouched.
FILE_PREFIX = "tillbook-part-"
SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED = "_superseded"


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory path and publish its part files to ``path`` on success.

    ``_SUCCESS`` is absent while files are being swapped. Previous versions are archived in
    ``_superseded`` for a retention job, and renamed so that readers don't treat them as data.
    """
    fs = HadoopFileSystem(spark, path)
    version_id = uuid.uuid4().hex
    staging_dir = f"{path}/_staged-{version_id}"
    archive_dir = f"{path}/{SUPERSEDED}/{version_id}"
    try:
        yield staging_dir
        for name in fs.names(path, SUCCESS_MARKER) + fs.names(path, f"{FILE_PREFIX}*"):
            fs.move(f"{path}/{name}", f"{archive_dir}/{name}.old")
        for name in fs.names(staging_dir, "part-*"):
            fs.move(
                f"{staging_dir}/{name}",
                f"{path}/{FILE_PREFIX}{name.removeprefix('part-')}",
            )
        fs.create_text(f"{path}/{SUCCESS_MARKER}", "")
    finally:
        fs.remove(staging_dir)
