"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FolderSize(NamedTuple):
    """A folder's file count and total size in bytes."""

    files: int
    bytes: int


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the absolute, normalised form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` if ``path`` is not a file."""
        if path.startswith("file:/") and not path.startswith("file://"):
            # Stat local paths directly to avoid several JVM calls per file.
            local_path = path.removeprefix("file:")
            return os.path.getsize(local_path) if os.path.isfile(local_path) else None
        hadoop_path = self._path(path)
        if self._system.isFile(hadoop_path):
            return self._system.getFileStatus(hadoop_path).getLen()
        return None

    def folder_size(self, folder: str) -> FolderSize:
        """Return the count and total size of all files under ``folder``."""
        summary = self._system.getContentSummary(self._path(folder))
        return FolderSize(summary.getFileCount(), summary.getLength())

    def files_below(self, folder: str) -> Iterator[tuple[str, int]]:
        """Recursively yield the full path and size of every file, including hidden files."""
        for entry in self._system.listStatus(self._path(folder)):
            path = entry.getPath().toString()
            if entry.isDirectory():
                yield from self.files_below(path)
            else:
                yield path, entry.getLen()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        entries = self._system.globStatus(self._path(pattern))
        return [entry.getPath().toString() for entry in entries or ()]

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def link_or_copy(self, source: str, target: str) -> None:
        """Create ``target`` as a symlink to ``source`` if both are local, or as a copy otherwise.

        ``target`` is a fully qualified path and may be on another file system.
        """
        hadoop_conf = self._system.getConf()
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(hadoop_conf)
        target_fs.mkdirs(target_path.getParent())
        is_local_source = source.startswith("file:")
        if is_local_source and target.startswith("file:"):
            os.symlink(source.removeprefix("file:"), target.removeprefix("file:"))
        else:
            source_fs = (
                self._system.getRawFileSystem() if is_local_source else self._system
            )
            file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
            file_util.copy(
                source_fs,
                self._path(source),
                target_fs,
                target_path,
                False,
                False,
                hadoop_conf,
            )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if not self.exists(target) and self._system.rename(
            self._path(source), self._path(target)
        ):
            return
        if self.exists(target):
            raise FileExistsError(target)
        raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a folder recursively."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark an existing folder for deletion when the application exits."""
        self._system.deleteOnExit(self._path(path))
