"""Scratch storage in the cluster's shared checkpoint folder."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanbook.errors import MissingSharedStorageError
from loanbook.sources.files import create_unique_folder, passing_folder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

CODEC = "zstd"

_scope: ContextVar[str | None] = ContextVar("stash_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise MissingSharedStorageError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        create_unique_folder(spark, tempfile.gettempdir(), "loanbook", temporary=True)
    )
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a default output folder for a job whose caller did not specify one."""
    folder = create_unique_folder(spark, get_shared_folder(spark), label)
    log.info("no output folder was named; writing to %s", folder)
    return folder


def stash(
    df: DataFrame, spark: SparkSession | None = None, *, scoped: bool = True
) -> DataFrame:
    """Materialize `df` to shared storage and read it back, using `spark` if given.

    This truncates the lineage and survives executor loss, while downstream reads still get column
    pruning and accurate size statistics. The files are deleted when the application exits or, if
    `scoped`, when the enclosing `stash_scope` exits.
    """
    spark = spark or df.sparkSession
    scope_folder = _scope.get() if scoped else None
    folder = scope_folder or create_unique_folder(
        spark, get_shared_folder(spark), "stash", temporary=True
    )
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stash_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's `stash` files on exit so long-running jobs do not accumulate them."""
    with passing_folder(spark, get_shared_folder(spark), "stash") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
