"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileHead(NamedTuple):
    """A reference to the first ``length`` bytes of a file."""

    path: str
    length: int


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether a file exists. Its parent may be missing or be a file itself."""
        target = self._path(path)
        return self._fs.isDirectory(target.getParent()) and self._fs.isFile(target)

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the names in ``folder`` that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._glob(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``folder`` matching a glob pattern, or None."""
        statuses = self._glob(folder, pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def excerpts(self, folder: str, pattern: str) -> list[FileHead]:
        """Return a full-length ``FileHead`` per file matching a glob pattern, sorted by path."""
        statuses = self._glob(folder, pattern)
        return [
            FileHead(status.getPath().toString(), status.getLen())
            for status in statuses
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._draft(path, text)
        target = self._path(path)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(path)

    def replace_text(self, path: str, *chunks: str | FileHead) -> None:
        """Overwrite a file atomically so that readers never see a partial write."""
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._draft(path, *chunks), self._path(path), options)

    def move(self, path: str, new_path: str) -> None:
        """Move a file to a path that doesn't exist yet, creating parent directories as needed."""
        target = self._path(new_path)
        if not (
            self._fs.mkdirs(target.getParent())
            and self._fs.rename(self._path(path), target)
        ):
            raise OSError(f"{path} could not be moved to {new_path}")

    def remove(self, path: str) -> None:
        """Recursively delete a uniquely named temporary directory created by this run."""
        self._fs.delete(self._path(path), True)

    def set_modified(self, path: str, epoch_seconds: int) -> None:
        """Set a file's modification time, where the file system supports it."""
        self._fs.setTimes(self._path(path), epoch_seconds * 1000, -1)

    def _glob(self, folder: str, pattern: str):
        return self._fs.globStatus(self._path(folder, pattern)) or []

    def _draft(self, path: str, *chunks: str | FileHead):
        temp_path = self._path(
            self._path(path).getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            for chunk in chunks:
                if isinstance(chunk, FileHead):
                    self._copy(chunk, stream)
                else:
                    stream.write(chunk.encode())
        return temp_path

    def _copy(self, file_head: FileHead, stream) -> None:
        path = self._path(file_head.path)
        copy_bytes = getattr(self._jvm, "org.apache.commons.io.IOUtils").copyLarge
        with closing(path.getFileSystem(self._fs.getConf()).open(path)) as source:
            copy_bytes(source, stream, 0, file_head.length)
