"""Materialize intermediate results in shared storage and distribute this library to workers."""

import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from loanbook.session import settings
from loanbook.sources.files import create_unique_folder, passing_folder
from loanbook.sources.scratch import get_shared_folder

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are never read again once a result is materialized, so delete them immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_library_recipients: WeakSet = WeakSet()


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet and read them back.

    If no `folder` is given, the files are retained until the application ends.
    """
    spark = rows.sparkSession
    folder = folder or create_unique_folder(
        spark, get_shared_folder(spark), "corpus", temporary=True
    )
    path = f"{folder}/{uuid.uuid4().hex}"
    with settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workbench(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `store` function whose tables are deleted when the context exits."""
    with passing_folder(spark, get_shared_folder(spark), "workbench") as folder:
        yield partial(store, folder=folder)


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers that do not have it installed.

    Spark distributes the archive to every executor, including those added later.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _library_recipients or not package_dir.is_dir():
        return
    path = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    sc.addPyFile(str(path))
    _library_recipients.add(sc)
