"""Helpers for folders and small control files on any file system the session can access.

PySpark has no file system API, so this module wraps Hadoop's. No other module calls it directly.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from loanbook.errors import ConcurrentWriteError, UnexpectedFilesError

# Matches Spark writer output: data files, partition folders, saved models and hidden markers.
SPARK_OUTPUT_GLOB = "{part-*,*=*,metadata,stages,_*,.*}"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, as Spark's readers and writers resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether the glob pattern matches any path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under `path`, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> str:
    """Return `folder` if it is missing or contains only output from a previous run.

    Otherwise raise `UnexpectedFilesError`, so a mistyped output path cannot destroy input data.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        _, pattern = _resolve_hadoop_path(spark, f"{folder}/{SPARK_OUTPUT_GLOB}")
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(pattern)):
            raise UnexpectedFilesError(
                f"{folder} holds files that are no earlier output; choose another"
            )
    return folder


def create_unique_folder(
    spark: SparkSession, parent: str, label: str, *, temporary: bool = False
) -> str:
    """Create a uniquely named folder. If `temporary`, it is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a new temporary folder and delete it when the context exits."""
    path = create_unique_folder(spark, parent, label)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


class Journal:
    """A commit log of numbered JSON records, where the latest holds a job's current state.

    Records are committed by atomic rename. Each takes the version after the last one this
    instance has seen, so when two jobs write concurrently only the first succeeds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        names = list_names(spark, folder)
        self._last = int(names[-1].removesuffix(".json")) if names else 0

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if there is none."""
        if not self._last:
            return {}
        fs, hadoop_path = self._record(self._last)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        fs, final_path = self._record(self._last + 1)
        _, temp_path = _resolve_hadoop_path(
            self.spark, f"{self.folder}/_{uuid.uuid4().hex}"
        )
        write_bytes(self.spark, temp_path.toString(), json.dumps(record).encode())
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise ConcurrentWriteError(f"another job is writing to {self.folder}")
        self._last += 1

    def _record(self, version: int) -> tuple[JavaObject, JavaObject]:
        return _resolve_hadoop_path(self.spark, f"{self.folder}/{version:010d}.json")
