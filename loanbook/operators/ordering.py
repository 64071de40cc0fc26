"""Running totals, previous values and ranks over groups of any size.

A window sorts each group in a single task. These operators can split a group into *blocks* of
consecutive rows. Each block is processed independently, and a one-row summary propagates its total
and last value to later blocks. Sort orders are lists of ascending expressions, nulls first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numbers import null_to_zero
from loanbook.operators.skew import HotKeys
from loanbook.sources.scratch import stash

BLOCK_COLUMN = "_block"
"""Block ID, non-decreasing in sort order. Null or absent for groups that are not split."""

BLOCKS_PER_LOG_UNIT = 1024


def magnitude_block(value: Column) -> Column:
    """Return an order-preserving, log-scale block ID. Each block spans about 0.1% of `value`."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BLOCKS_PER_LOG_UNIT)


def assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` into blocks of roughly equal size, regardless of its distribution.

    Range boundaries are sampled, so the result is materialized to ensure that all downstream
    reads and task retries see the same blocks.
    """
    return stash(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def split_hot_groups(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[Column | str]
) -> DataFrame:
    """Split hot-key groups into range blocks, leaving other groups unsplit."""
    if not hot_keys:
        return df
    df = stash(df)
    hot_df = assign_range_blocks(
        df.filter(hot_keys.matches()), [*hot_keys.columns, *order]
    )
    return hot_df.unionByName(df.filter(~hot_keys.matches()), allowMissingColumns=True)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. Keys must not be null.

    `sums` defines running totals that exclude the current row and start at 0. `lasts` defines
    columns holding the last non-null preceding value; wrap an expression in a struct to get the
    previous row's value even when it is null.
    """
    sums, lasts = sums or {}, lasts or {}
    if BLOCK_COLUMN not in df.columns:
        return df.withColumns(_preceding_window_columns(keys, order, sums, lasts))

    block_summaries = (
        df.filter(F.col(BLOCK_COLUMN).isNotNull())
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias(name)
                for name, value in lasts.items()
            ),
        )
    )
    cross_block_columns = _preceding_window_columns(
        keys, [BLOCK_COLUMN], {n: F.col(n) for n in sums}, {n: F.col(n) for n in lasts}
    )
    cross_block_df = block_summaries.select(
        *keys,
        BLOCK_COLUMN,
        F.struct(*(value.alias(n) for n, value in cross_block_columns.items())).alias(
            "_carried"
        ),
    )
    within_block_df = df.withColumns(
        _preceding_window_columns([*keys, BLOCK_COLUMN], order, sums, lasts)
    )
    return within_block_df.join(cross_block_df, [*keys, BLOCK_COLUMN], "left").select(
        *df.columns,
        *(
            (F.col(name) + null_to_zero(f"_carried.{name}")).alias(name)
            for name in sums
        ),
        *(F.coalesce(name, f"_carried.{name}").alias(name) for name in lasts),
    )


def _preceding_window_columns(
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: dict[str, Column],
    lasts: dict[str, Column],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: null_to_zero(F.sum(value).over(window))
            for name, value in sums.items()
        },
        **{
            name: F.last(value, ignorenulls=True).over(window)
            for name, value in lasts.items()
        },
    }


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number by `order` as bigint column `name`, using one shuffle."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return number_presorted_rows(sorted_df, F.spark_partition_id(), name)


def append_rows(
    df: DataFrame, new_df: DataFrame, position_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Append `new_df` using the columns of `df`, numbering its rows after the max `position_col`."""
    max_position = df.agg(null_to_zero(F.max(position_col))).scalar()
    numbered_df = with_global_row_number(new_df.drop(position_col), order, position_col)
    return df.union(
        numbered_df.withColumn(position_col, F.col(position_col) + max_position).select(
            df.columns
        )
    )


def number_presorted_rows(
    df: DataFrame,
    block_id: Column,
    name: str,
    block_order: Sequence[Column | str] = (BLOCK_COLUMN,),
) -> DataFrame:
    """Add 1-based row numbers. Each block must already be sorted and contiguous in one partition.

    Consecutive IDs are assigned within each partition and materialized, then adjusted by a
    per-block offset. The offsets are broadcast, so there should be only about one block per task.
    """
    indexed_df = stash(
        df.withColumns({BLOCK_COLUMN: block_id, name: F.monotonically_increasing_id()})
    )
    offset = F.sum("rows").over(Window.orderBy(*block_order)) - F.col("last_id")
    block_offsets = (
        indexed_df.groupBy(BLOCK_COLUMN)
        .agg(F.count("*").alias("rows"), F.max(name).alias("last_id"))
        .select(BLOCK_COLUMN, offset.alias("_shift"))
    )
    row_number = (F.col(name) + F.col("_shift")).alias(name)
    return indexed_df.join(F.broadcast(block_offsets), BLOCK_COLUMN).select(
        *df.columns, row_number
    )


def sort_and_number_summary(
    summary: DataFrame, *order: Column | str, name: str = "position"
) -> DataFrame:
    """Sort and number report rows. Runs in a single task, so use it only on aggregated data."""
    position = F.row_number().over(Window.orderBy(*order))
    return summary.select(position.alias(name), "*").orderBy(name)
