"""SparkSession configuration and helpers for running independent actions concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these affect results, so the library also works with an externally created session.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions and use a shuffled hash join when one side fits.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most queries share their cleaning stages; these settings let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 64 << 20
MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, using `DEFAULTS` for anything not set by `overrides` or the cluster."""
    conf = SparkConf().setAppName("loanbook").set("spark.ui.enabled", "false")
    conf.setAll(list((overrides or {}).items()))
    context_conf = SparkContext.getOrCreate(
        conf.setMaster(master) if master else conf
    ).getConf()
    missing_defaults = {
        name: value
        for name, value in DEFAULTS.items()
        if not context_conf.contains(name)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def partitions_for(input_bytes: int, cores: int) -> int:
    """Return a shuffle partition count that uses every core and fits each partition in memory."""
    return max(
        cores, min(math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION), MAX_PARTITIONS)
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set shuffle partitions from the input size, if unset. Spark's default of 200 rarely fits."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(SHUFFLE_PARTITIONS, partitions_for(input_bytes, cores))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that large jobs do not block small ones."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
