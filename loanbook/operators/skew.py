"""Size estimation and hot-key detection, used by other operators to choose an execution strategy.

Both affect only how work is distributed. An inaccurate estimate costs time but never changes results.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_BYTES_PER_PARTITION = 16 << 10
MIN_PARTITIONS = 100

LARGE_BYTES = 8 << 20
ROWS_PER_TASK = 1 << 19

BYTES_PER_UNIT = {unit: 1024**power for power, unit in enumerate(["", *"kmgtp"])}


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate (total file size for a scan) without running a job.

    Spark estimates a join as the product of its input sizes. Our joins are many-to-one, so the
    estimate is capped at their sum.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    nodes = [plan, *map(leaves.apply, range(leaves.size()))]
    plan_size, *leaf_sizes = (int(str(node.stats().sizeInBytes())) for node in nodes)
    return min(plan_size, sum(leaf_sizes)) if len(leaf_sizes) > 1 else plan_size


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * BYTES_PER_UNIT[unit]


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows` is within the broadcast threshold and so fits in a single task."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def is_large(rows: DataFrame) -> bool:
    """Return whether `rows` is large enough to justify extra jobs that reduce shuffling or sorting."""
    return estimate_size_bytes(rows) > LARGE_BYTES


def estimate_task_count(*sources: DataFrame) -> int:
    """Estimate the tasks needed to sort `sources` in memory. Each source should be a plain scan.

    Spark itself sizes tasks by compressed bytes and never exceeds the configured partition count.
    """
    row_count = sum(source.count() for source in sources)
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        get_shuffle_partitions(sources[0].sparkSession),
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Key values that account for more than one task's share of a table's rows.

    Keys are identified by a 64-bit hash, so nulls, long strings and composite keys are handled uniformly.
    """

    columns: Sequence[str]
    shares: dict[int, float]

    def __bool__(self) -> bool:
        return bool(self.shares)

    def fingerprint(self) -> Column:
        """Return the hash of a row's key, as used in `shares`."""
        return F.xxhash64(*self.columns)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        return self.fingerprint().isin(list(self.shares))


def find_hot_keys(source: DataFrame, *columns: str) -> HotKeys:
    """Estimate the hot keys from a sample of `source`, which should be a plain scan.

    A key is hot if it has at least one shuffle partition's share of the rows or 1%, whichever is
    lower, so there are at most max(partitions, 100) hot keys. Small tables are not scanned and
    report no hot keys.
    """
    if is_small(source):
        return HotKeys(columns, {})
    max_keys = max(get_shuffle_partitions(source.sparkSession), MIN_PARTITIONS)
    fraction = min(
        1.0, max_keys * SAMPLE_BYTES_PER_PARTITION / max(estimate_size_bytes(source), 1)
    )
    sample = source.select(F.xxhash64(*columns).alias("key")).sample(fraction, seed=0)
    top_counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(max_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    shares = {
        key: count / sample_size
        for key, count in top_counts.items()
        if count * max_keys >= sample_size
    }
    return HotKeys(columns, shares)
