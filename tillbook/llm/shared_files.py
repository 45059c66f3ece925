"""Direct file I/O from Python tasks on storage shared by all executors.

Uses Arrow filesystems to access mounted directories, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillbook.sources.files import HadoopFileSystem


def qualified(spark: SparkSession, path: str) -> str:
    """Qualify the path with the scheme Spark would use, so it resolves the same on every node."""
    return HadoopFileSystem(spark, path).qualified(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites the same path."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    filesystem.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def map_file(path: str) -> pa.Buffer:
    """Memory-map a locally mounted file, or read a remote file into memory."""
    filesystem, fs_path = _resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as source:
        return source.read_buffer()


def list_files(path: str) -> list[tuple[str, int]]:
    """Return sorted (path, size) pairs for a file or all non-hidden files in a directory tree."""
    filesystem, root = _resolve_filesystem(path.rstrip("/"))
    info = filesystem.get_file_info(root)
    if info.is_file:
        return [(path, info.size)]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    files = sorted(
        (entry.path[len(root) :], entry.size) for entry in entries if entry.is_file
    )
    return [
        (path.rstrip("/") + name, size)
        for name, size in files
        if not re.search("/[._]", name)
    ]


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its qualified path. Raise if it has visible files."""
    path = qualified(spark, path)
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path)
    if list_files(path):
        raise FileExistsError(f"{path} already holds files")
    return path
