"""Per-group operations that avoid shuffling a large group to a single task."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_large,
    estimate_task_count,
)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group with their `position`. Null is a valid group key.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so each input task emits at most `limit` rows for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`. Unlike `dropDuplicates`, this always keeps the first row by `order`."""
    return top_n_per_group(rows, keys, order, 1).drop("position")


def with_group_aggregates(
    rows: DataFrame,
    hot_keys: HotKeys,
    aggregates: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, grouping by `hot_keys.columns`.

    Regular keys use a window. The few hot keys use a two-phase aggregation whose results, one row
    per key, are broadcast-joined back, so their input rows are never shuffled.
    `num_partitions` sets the window's parallelism; by default Spark chooses it.
    """
    window = Window.partitionBy(*hot_keys.columns)
    window_columns = {name: expr.over(window) for name, expr in aggregates.items()}
    regular_df = rows.filter(~hot_keys.matches()) if hot_keys else rows
    if num_partitions:
        regular_df = regular_df.repartition(num_partitions, *hot_keys.columns)
    regular_df = regular_df.withColumns(window_columns)
    if not hot_keys:
        return regular_df
    hot_df = rows.filter(hot_keys.matches()).withColumn(
        "_group", F.struct(*hot_keys.columns)
    )
    hot_aggregates = hot_df.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return regular_df.unionByName(
        hot_df.join(F.broadcast(hot_aggregates), "_group").drop("_group")
    )


def reduce_per_key(
    rows: DataFrame,
    source: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `reduce_fn`, which must operate per `key` and be safe to reapply to its own output.

    By default Spark runs a partial reduction over each file split, regardless of its row count.
    To bound task size, rows from a large `source` are repartitioned by `key` first. Only hot keys
    are reduced before that shuffle.
    """
    if not is_large(source):
        return reduce_fn(rows)
    if hot_keys := find_hot_keys(source, key):
        rows = union_by_name(
            [
                rows.filter(~hot_keys.matches()),
                reduce_fn(rows.filter(hot_keys.matches())),
            ]
        )
    return reduce_fn(rows.repartition(estimate_task_count(source), key))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping first-seen column order and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
