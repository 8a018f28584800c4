"""Directory and small metadata file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Compression codec for Parquet data that grows with the load history.
CODEC = "zstd"

_SKIPPED_BY_SPARK = re.compile(r"/(\.[^/]*|_(?!metadata|common_metadata)[^/=]*)$")
_UNFINISHED = re.compile(r"/(_temporary|_spark_metadata|\.spark-staging[^/]*)(/|$)")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._entry())

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        self._system.delete(self._entry(), True)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self._system.exists(self._entry()):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified(self) -> str:
        """Return the fully qualified path, which other applications can resolve."""
        return self._system.makeQualified(self._entry()).toString()

    def file_sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file under the folder that matches a glob pattern."""
        return [status.getLen() for status in self._matches(pattern)]

    def with_hidden_folders(self) -> str:
        """Build a glob pattern matching the folder and the hidden subfolders that Spark would otherwise skip.

        Spark and Hadoop staging folders, which hold uncommitted files, remain excluded.
        """
        root, depth_glob, subpaths = self.qualified(), "", [""]
        while self._matches(f"{depth_glob}*"):
            hidden = (
                status.getPath().toString()
                for status in self._matches(f"{depth_glob}[_.]*")
                if status.isDirectory()
            )
            subpaths += filter(
                _SKIPPED_BY_SPARK.search, (path.removeprefix(root) for path in hidden)
            )
            depth_glob += "*/"
        parent, _, name = root.rpartition("/")
        # Escape twice because Hadoop strips one level of escaping during brace expansion.
        patterns = [
            escape_glob(escape_glob(name + path))
            for path in subpaths
            if not _UNFINISHED.search(path)
        ]
        return (
            f"{escape_glob(parent)}/{{{','.join(patterns)}}}"
            if patterns[1:]
            else escape_glob(self.path)
        )

    def _matches(self, pattern: str):
        return (
            self._system.globStatus(
                self._to_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, name: str, text: str) -> None:
        """Write a small file atomically by renaming a hidden temporary file. Never overwrites an existing file."""
        temp_path = self._entry(f"_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._entry(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def new_scratch_folder(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder. Only that subfolder is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        self._system.deleteOnExit(self._entry(name))
        return Folder(self.spark, f"{self.path}/{name}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Folder]:
        """Yield a new, uniquely named subfolder. Only that subfolder is deleted when the context exits."""
        temp_folder = self.new_scratch_folder(prefix)
        try:
            yield temp_folder
        finally:
            temp_folder.remove()
