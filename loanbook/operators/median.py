"""Distributed medians that, unlike Spark's `median`, never collect all values in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.ordering import BLOCK_COLUMN, magnitude_block
from loanbook.sources.scratch import stash

LOW_CARDINALITY_THRESHOLD = 10_000

SKETCH_ACCURACY = 10_000
"""The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY."""


def exact_medians_from_counts(counts: DataFrame) -> DataFrame:
    """Compute exact `(name, median)` rows from a `(name, value, rows)` frequency table.

    Block totals locate the one or two blocks containing the median, and only those are sorted. For
    an even row count, the median is the mean of the two middle values.
    """
    counts = counts.withColumn(BLOCK_COLUMN, magnitude_block(F.col("value")))
    name_window = Window.partitionBy("name")
    block_counts = (
        counts.groupBy("name", BLOCK_COLUMN)
        .agg(F.sum("rows").alias("rows"))
        .withColumn("through", F.sum("rows").over(name_window.orderBy(BLOCK_COLUMN)))
        .withColumn("all_rows", F.sum("rows").over(name_window))
    )
    preceding_count = F.col("through") - F.col("rows")
    contains_median = F.col("all_rows").between(
        preceding_count * 2, F.col("through") * 2
    )
    median_blocks = block_counts.filter(contains_median).select(
        "name", BLOCK_COLUMN, "all_rows", preceding_count.alias("start")
    )
    block_window = Window.partitionBy("name", BLOCK_COLUMN).orderBy("value")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        counts.join(F.broadcast(median_blocks), ["name", BLOCK_COLUMN])
        .withColumn("through", F.col("start") + F.sum("rows").over(cumulative_window))
        .filter(contains_median)
        .groupBy("name")
        .agg((F.min("value") / 2 + F.max("value") / 2).alias("median"))
    )


def exact_median(
    rows: DataFrame, value: Column, few: int = LOW_CARDINALITY_THRESHOLD
) -> float | None:
    """Return the median of the non-null values, or None if there are none.

    Low-cardinality columns (at most `few` distinct values), such as scores and tenors, use a
    single frequency-weighted percentile.
    """
    counts = (
        rows.groupBy(value.cast("double").alias("value"))
        .agg(F.count("*").alias("rows"))
        .filter(F.col("value").isNotNull())
    )
    weighted_median = F.percentile("value", 0.5, F.col("rows"))
    distinct_count, median = (
        counts.limit(few + 1).agg(F.count("*"), weighted_median).first()
    )
    if distinct_count <= few:
        return median
    return (
        exact_medians_from_counts(stash(counts.withColumn("name", F.lit(""))))
        .first()
        .median
    )


def approx_median(value: Column) -> Column:
    """Return an aggregate expression that estimates the median in one pass with bounded memory."""
    return F.percentile_approx(value, 0.5, SKETCH_ACCURACY)


def approximate_median(rows: DataFrame, value: Column) -> float | None:
    """Estimate the median as a cheaper alternative to `exact_median`."""
    return rows.agg(approx_median(value)).first()[0]
