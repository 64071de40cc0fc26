"""Profile and validate the raw extracts before cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Extracts
from loanbook.errors import DateParseError
from loanbook.functions.dates import parse_day, parse_day_strict
from loanbook.functions.numbers import null_to_zero, total
from loanbook.operators.groups import union_by_name, with_group_aggregates
from loanbook.operators.median import exact_medians_from_counts
from loanbook.operators.reshape import single_row_df
from loanbook.operators.skew import find_hot_keys
from loanbook.quality.cleaning import MAX_SCORE, MIN_SCORE, nan_to_null
from loanbook.schemas import SEQ, TABLES, Table
from loanbook.sources.scratch import stash


def value_counts(raw: Extracts) -> DataFrame:
    """Return `(name, value, rows)` for every numeric column. Missing values are counted as null."""
    return union_by_name(
        raw[table]
        .groupBy(nan_to_null(table, name).alias("value"))
        .agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("name"), F.col("value").cast("double"), "rows")
        for table in TABLES
        for name in table.numeric_fields
    )


def count_violations(counts: DataFrame) -> DataFrame:
    """Aggregate `value_counts` into missing, negative, zero and out-of-range counts and min/max."""
    value = F.col("value")
    is_invalid_score = (F.col("name") == "credit_score") & ~value.between(
        MIN_SCORE, MAX_SCORE
    )
    metrics = {
        "row_count": total("rows"),
        "missing": total("rows", where=value.isNull()),
        "negative": total("rows", where=value < 0),
        "zero": total("rows", where=value == 0),
        "out_of_range": total("rows", where=is_invalid_score),
        "distinct_values": F.count(value),
    }
    column_stats = counts.groupBy("name").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    names = [name for table in TABLES for name in table.numeric_fields]
    return (
        single_row_df(counts.sparkSession, F.explode(F.lit(names)).alias("name"))
        .join(column_stats, "name", "left")
        .select(
            "name",
            *(null_to_zero(name).alias(name) for name in metrics),
            "min_value",
            "max_value",
        )
    )


def profile_numeric_columns(raw: Extracts) -> DataFrame:
    """Compute violation counts, min/max and exact median per numeric column, over all raw rows."""
    counts = stash(value_counts(raw))
    medians = exact_medians_from_counts(counts.filter(F.col("value").isNotNull()))
    profile = count_violations(counts).join(medians, "name", "left")
    return profile.withColumnsRenamed({"name": "column_name", "median": "median_value"})


def find_duplicate_conflicts(raw: Extracts) -> DataFrame:
    """Return the row count, distinct version count and differing columns of each duplicated id."""
    return union_by_name(_find_table_conflicts(raw[table], table) for table in TABLES)


def _find_table_conflicts(df: DataFrame, table: Table) -> DataFrame:
    non_key_cols = [name for name in table.fields if name != table.key]
    with_counts = with_group_aggregates(
        df, find_hot_keys(df, table.key), {"copies": F.count("*")}
    )
    versions = (
        with_counts.filter(F.col("copies") > 1)
        .groupBy(
            table.key,
            "copies",
            *(nan_to_null(table, name).alias(name) for name in non_key_cols),
        )
        .agg(F.min(SEQ).alias(SEQ))
    )
    differing_cols = F.concat_ws(
        ",", *(F.when(_has_multiple_values(name), name) for name in non_key_cols)
    )
    return (
        versions.groupBy(F.col(table.key).alias("record_id"), "copies")
        .agg(
            F.min(SEQ).alias("kept_seq"),
            F.count("*").alias("versions"),
            differing_cols.alias("differing_columns"),
        )
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def _has_multiple_values(name: str) -> Column:
    """Check whether a column has multiple distinct values in its group, including null."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)


def summarize_date_validity(df: DataFrame, table: Table) -> DataFrame:
    """Return one row with valid, missing and invalid date counts and the first invalid value."""
    date_str = F.col(table.date)
    flagged = df.select(
        SEQ,
        date_str,
        (date_str.isNotNull() & parse_day(date_str).isNull()).alias("bad"),
    )
    invalid_seq = F.when(F.col("bad"), F.col(SEQ))
    return flagged.agg(
        F.lit(table.name).alias("table_name"),
        (F.count(date_str) - F.count_if("bad")).alias("valid_rows"),
        F.count_if(date_str.isNull()).alias("missing_rows"),
        F.count_if("bad").alias("invalid_rows"),
        F.min(invalid_seq).alias("first_bad_seq"),
        F.min_by(date_str, invalid_seq).alias("first_bad_text"),
        (F.count_if("bad") == 0).alias("passed"),
    )


def parse_dates_strict(df: DataFrame, table: Table) -> DataFrame:
    """Parse the date column, raising `DateParseError` on values that cleaning would set to null."""
    summary = summarize_date_validity(df, table).first()
    if not summary.passed:
        raise DateParseError(
            f"{table.name}.{table.date} is unreadable in {summary.invalid_rows} rows,"
            f" first at {SEQ} {summary.first_bad_seq}: {summary.first_bad_text!r}"
        )
    return df.withColumn(table.date, parse_day_strict(F.col(table.date)))
