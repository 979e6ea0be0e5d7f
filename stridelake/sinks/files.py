"""Helpers for listing and moving files on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class FileStore:
    """File operations on paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop_fs.Path
        self._to_paths = hadoop_fs.FileUtil.stat2Paths
        self._in_braces = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(self._path(root)).toString()

    def mounted_at(self) -> str | None:
        """Return the root as a local path, or None if it is on remote storage such as HDFS or S3."""
        return (
            self._root.removeprefix("file:") if self._root.startswith("file:") else None
        )

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._at(path))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, fetched from the JVM as a single string."""
        escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._root)
        paths = self._in_braces(
            self._to_paths(
                self._system.globStatus(self._path(f"{escaped_root}/{pattern}"))
            )
        )
        return sorted(f",{paths[1:-1]}".split(f",{self._root}/")[1:])

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._at(path)).getLen()

    def mark(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._system.createNewFile(self._at(path))

    def move(self, path: str, new_path: str) -> None:
        destination = self._at(new_path)
        if path.rpartition("/")[0] != new_path.rpartition("/")[0]:
            self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._at(path), destination):
            raise OSError(f"Could not move {path} to {new_path} in {self._root}.")

    def _at(self, path: str):
        return self._path(f"{self._root}/{path}")
