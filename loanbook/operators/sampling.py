"""Deterministic sampling based on a hash of the row ID and a seed.

The same rows are selected regardless of input partitioning, row order or task retries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.ordering import BLOCK_COLUMN, magnitude_block
from loanbook.operators.skew import get_shuffle_partitions
from loanbook.sources.scratch import stash

HASH_RANGE = 2**53
BLOCKS_PER_PARTITION = 16


def sampling_hash(id_col: str, seed: int | str) -> Column:
    """Return a uniform integer in `[0, HASH_RANGE)`. Different seeds give independent values."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(HASH_RANGE))


def is_sampled(id_col: str, rate: float, seed: int | str) -> Column:
    """Return a predicate that selects each row with probability `rate`."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must be between 0 and 1, not {rate}")
    return sampling_hash(id_col, seed) < round(rate * HASH_RANGE)


def sample_n(df: DataFrame, id_col: str, n: int, seed: int | str) -> DataFrame:
    """Return the `n` rows with the lowest sampling hashes, or all rows if there are fewer.

    A histogram of the hashes gives a cutoff that keeps slightly more than `n` rows, so the final
    sort processes about `n` rows in total rather than `n` per task.
    """
    block_id = magnitude_block(sampling_hash(id_col, seed))
    preceding_count = F.sum("count").over(Window.orderBy(BLOCK_COLUMN)) - F.col("count")
    histogram = (
        df.groupBy(block_id.alias(BLOCK_COLUMN))
        .count()
        .withColumn("below", preceding_count)
    )
    cutoff_block = (
        histogram.filter(F.col("below") < n).agg(F.max(BLOCK_COLUMN)).scalar()
    )
    return (
        df.filter(block_id <= cutoff_block)
        .orderBy(sampling_hash(id_col, seed), id_col)
        .limit(n)
    )


def stratified_sample(
    df: DataFrame,
    stratum: str,
    id_col: str,
    sample_size_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample exactly `sample_size_fn(population)` rows per non-null stratum, or all if it has fewer.

    Adds `population` (the stratum size) and `weight` (the number of rows each sampled row
    represents). Each stratum is split into blocks by sampling hash. Only the blocks needed to fill
    the sample are sorted, each independently.
    """
    df = stash(df.filter(F.col(stratum).isNotNull()))
    row_hash = sampling_hash(id_col, seed)
    num_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    df_with_blocks = df.withColumn(
        BLOCK_COLUMN, F.floor(row_hash / HASH_RANGE * num_blocks)
    )
    stratum_window = Window.partitionBy(stratum)
    population = F.col("population")
    sample_size = F.least(sample_size_fn(population), population)
    selected_blocks = (
        df_with_blocks.groupBy(stratum, BLOCK_COLUMN)
        .agg(F.count("*").alias("_rows"))
        .withColumn("population", F.sum("_rows").over(stratum_window))
        .withColumn(
            "_ahead",
            F.sum("_rows").over(stratum_window.orderBy(BLOCK_COLUMN)) - F.col("_rows"),
        )
        .filter(F.col("_ahead") < sample_size)
    )
    block_window = Window.partitionBy(stratum, BLOCK_COLUMN).orderBy(row_hash, id_col)
    return (
        df_with_blocks.join(selected_blocks, [stratum, BLOCK_COLUMN])
        .withColumn("_place", F.col("_ahead") + F.row_number().over(block_window))
        .filter(F.col("_place") <= sample_size)
        .select(*df.columns, population, (population / sample_size).alias("weight"))
    )
