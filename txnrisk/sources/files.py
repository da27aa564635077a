"""Utilities for marker files, listings and renames on any file system Spark writes to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location`` (HDFS, object store or local disk)."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, formatted as in Spark's ``_metadata`` column."""
        qualified_path = self._system.makeQualified(self._path(path))
        return self._path(qualified_path.toString()).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of the entries in a directory."""
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create or replace a small file, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        # Fall back to FileContext where a plain rename cannot overwrite a file, as on HDFS.
        if not self._system.rename(temp_path, self._path(path)):
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            fs = self._system
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, self._path(path), rename_options)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file, overwriting the target if it exists."""
        fs, delete_source = self._system, False
        self._hadoop.FileUtil.copy(
            fs, self._path(source), fs, self._path(target), delete_source, fs.getConf()
        )

    @contextmanager
    def own_folder(self, beside: str) -> Iterator[str]:
        """Yield a unique temp directory path next to ``beside``; delete only that path on exit."""
        temp_dir = self._path(
            self._path(beside).getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)
