"""Basic file operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. The path must not already exist."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        if not self._system.exists(parent := target_path.getParent()):
            self._system.mkdirs(parent)
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def new_folder(
        self, path: str, keep: bool = True
    ) -> Iterator[Callable[[], object]]:
        """Guard writes to a directory that does not exist yet, deleting it on error or, if ``keep`` is false, on exit.

        Yields a callback that deletes the directory later. This is the only delete operation exposed,
        so the process can only remove what it created.
        """
        if self.exists(path):
            raise FileExistsError(path)
        cleanup = partial(self._system.delete, self._path(path), True)
        try:
            yield cleanup
        except Exception:
            cleanup()
            raise
        if not keep:
            cleanup()
