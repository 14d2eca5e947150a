"""Thin helpers over the Hadoop FileSystem of the session (works for HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


_CLASSES: dict[int, tuple] = {}  # JVM class handles per gateway: resolving them is a round trip per name part


def _classes(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    key = id(jvm)
    if key not in _CLASSES:
        _CLASSES[key] = (jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration())
    return _CLASSES[key]


class FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        self._path_cls, self._conf = _classes(spark)
        self.root = root.rstrip("/")
        self._fs = self.path(self.root).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return self._fs.exists(self.path(p))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def list_names(self, p: str) -> list[str]:
        """Entry names of a folder (empty when it does not exist)."""
        if not self.exists(p):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(self.path(p)))

    def rename(self, src: str, dst: str, make_parent: bool = True) -> None:
        if make_parent:
            self.mkdirs(dst.rsplit("/", 1)[0])
        if not self._fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete_own(self, p: str) -> None:
        """Delete a path this process created during the current run (staging only)."""
        self._fs.delete(self.path(p), True)
