"""Hadoop FileSystem helpers that work on any storage Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _open(spark, f"{escaped_folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _open(spark, source)
    _, target_path = _open(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def create(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. Fails if the file already exists."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_path(spark, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _open(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """Escape a partition value the way Spark does in directory names."""
    return getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    ).escapePathName(value)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with the scheme and authority of its file system."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class ScratchDirectories:
    """Allocates unique scratch directory paths and cleans up only the ones it allocated."""

    def __init__(self) -> None:
        self._made: list[str] = []

    def make(self, prefix: str) -> str:
        """Return a unique path that starts with `prefix`."""
        self._made.append(f"{prefix}-{uuid.uuid4().hex}")
        return self._made[-1]

    def keep_newest(self, spark: SparkSession, count: int) -> None:
        while len(self._made) > count:
            fs, hadoop_path = _open(spark, self._made.pop(0))
            fs.delete(hadoop_path, True)


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
