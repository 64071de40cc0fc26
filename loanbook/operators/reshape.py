"""Reshape aggregates into report rows that are emitted even when the input is empty."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.groups import union_by_name

OVERALL = "overall"


def make_struct(**fields: object) -> Column:
    """Build a struct from the given columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_to_rows(records: Iterable[dict[str, object]]) -> Column:
    """Return a generator column that explodes a row or global aggregate into one row per record."""
    return F.inline(F.array(*(make_struct(**record) for record in records)))


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant expressions, entirely in the JVM."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def literals_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from plain Python values."""
    return single_row_df(
        spark, *(F.lit(value).alias(name) for name, value in values.items())
    )


def aggregate_with_overall(
    df: DataFrame, dimension: str, *measures: Column
) -> DataFrame:
    """Aggregate `measures` per non-null `dimension` value and overall, in a single pass.

    `scope` is the dimension's name or 'overall'. A rollup over empty input has no grand total, so
    an all-null placeholder row is added first; the measures must ignore nulls.
    """
    null_row_df = single_row_df(
        df.sparkSession, F.lit(None).cast("string").alias(dimension)
    )
    scope = (
        F.when(F.grouping(dimension) == 1, OVERALL).otherwise(dimension).alias("scope")
    )
    totals = union_by_name([df, null_row_df]).rollup(dimension).agg(scope, *measures)
    is_reported = (F.col("scope") == OVERALL) | F.col(dimension).isNotNull()
    return totals.filter(is_reported).select("scope", *totals.drop("scope").columns)
