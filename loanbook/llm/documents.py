"""Document keys and helpers for joining per-document results back to the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_COLUMNS = ["id", "variant"]
"""The document id and text hash. Neither is ever null, so both are safe to use as join keys."""

NULL_ID_SENTINEL = -(1 << 63)

MOST_BROADCAST_ROWS = 1 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the corpus table `<folder>/<table_name>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> dict[str, Column]:
    """Return the expression for each of `KEY_COLUMNS`."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        "variant": F.xxhash64(text_or_empty()),
    }


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only `KEY_COLUMNS` and `text`, so input columns cannot collide with temporary ones."""
    key_exprs = (expr.alias(name) for name, expr in document_key().items())
    return docs.select(*key_exprs, text_or_empty().alias("text"))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, so a build side that grows with the corpus is never broadcast.

    Spark estimates size from compressed files, which can underestimate it by a factor of 20.
    """
    return df.hint("shuffle_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of a few fixed-width columns if it is within the row limit."""
    return (
        F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else disable_broadcast(df)
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by `key` for joining back to `df`, which may contain hot keys.

    Spark only splits a skewed join if both sides come directly from a shuffle. Returning the key as
    an aggregate hides the output partitioning, which forces a separate shuffle.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *agg_exprs).drop("_group")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns returned by `derive_columns(expr)`, evaluating `expr` once per row."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, expr)
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `docs` and add the columns returned by `derive_columns`.

    `results` must be unique on `KEY_COLUMNS`. `derive_columns` receives the matching row as a
    struct, or null if there is no match.
    """
    join_keys = {
        unique_column_name(docs, name): expr for name, expr in document_key().items()
    }
    result_col = unique_column_name(docs, "found")
    result_struct = F.struct(
        *(name for name in results.columns if name not in KEY_COLUMNS)
    )
    keyed_results = results.select(*KEY_COLUMNS, result_struct).toDF(
        *join_keys, result_col
    )
    joined = docs.withColumns(join_keys).join(
        disable_broadcast(keyed_results), list(join_keys), "left"
    )
    return joined.withColumns(derive_columns(F.col(result_col))).drop(
        *join_keys, result_col
    )
