"""Lossless reading and writing of well-formed CSV files (RFC 4180, with a header).

Null is written as an empty field and an empty string as `""`. For input that may contain
malformed lines, see `csv_lines`.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from loanbook.book import Book, StoredBook
from loanbook.errors import UnclosedQuoteError
from loanbook.functions.dates import parse_day
from loanbook.operators.ordering import (
    BLOCK_COLUMN,
    number_presorted_rows,
    with_global_row_number,
)
from loanbook.operators.positions import RowIdSet
from loanbook.operators.skew import is_large
from loanbook.schemas import SEQ, TABLES, Table
from loanbook.session import map_concurrently
from loanbook.sources.files import exists, require_safe_to_overwrite
from loanbook.sources.scratch import stash
from loanbook.sources.tables import require_columns

LINE = "_line"

# Tokens that export tools use for missing values.
NULL_TOKENS = ("", "NA", "NaN", "null")

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless a different null marker is set. Unicode
# reserves this code point for internal use.
NULL_MARKER = chr(0xFDD0)
PARSE_OPTIONS = {**DIALECT, "nullValue": NULL_MARKER, "mode": "FAILFAST"}

# Matches a line that ends inside a quoted field, or starts with the remainder of one.
QUOTED_TEXT = '(?:[^"]++|"")*+'
MULTILINE_BOUNDARY_PATTERN = rf'(?:^|,)"{QUOTED_TEXT}\z|^{QUOTED_TEXT}"(?:,|\r?\z)'


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Overwrite the folder at `path` with one CSV file per task."""
    writer = rows.write.mode("overwrite").options(
        **DIALECT, partitionOverwriteMode="static"
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(
        require_safe_to_overwrite(rows.sparkSession, path), compression=compression
    )


def write_report(lines: DataFrame, path: str, numbered_by: str | None = None) -> None:
    """Overwrite the folder at `path` with a single CSV file. Use only for aggregated data.

    If `numbered_by` is given, rows are sorted by that column and it is dropped from the output.
    """
    lines = lines.repartition(1)
    if numbered_by:
        lines = lines.sortWithinPartitions(numbered_by).drop(numbered_by)
    write_csv(lines, path)


def _build_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(**PARSE_OPTIONS, multiLine=multiline, enforceSchema=False)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, multiline: bool = True
) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or row that does not match it.

    Each file is read by a single task, which suits the output of `write_csv`. If no field contains
    a line break, `multiline=False` lets Spark split a large file across tasks.
    """
    return _build_reader(spark, multiline).schema(schema).csv(path)


def read_csv_book(spark: SparkSession, folder: str) -> StoredBook:
    """Read clean tables as is from `<table>` folders or `<table>_clean.csv` files.

    `ingest_seq` is optional. No rows are dropped or repaired, and all strings are preserved.
    """

    def read_table(table: Table) -> DataFrame:
        path = f"{folder}/{table.name}"
        if not exists(spark, path):
            path += "_clean.csv"
        elif csv_header(spark, path) == list(table.columns):
            return read_csv(spark, path, table.clean_schema)
        df = read_raw_csv(spark, path, table, keep_text=True)
        return df.withColumn(table.date, parse_day(F.col(table.date)))

    return StoredBook(*map_concurrently(spark, read_table, TABLES))


def write_csv_book(book: Book, folder: str) -> StoredBook:
    """Write the clean tables as plain CSV, without `ingest_seq`, and read them back."""

    def write_table(table: Table) -> None:
        write_csv(book.select(table, *table.fields), f"{folder}/{table.name}")

    map_concurrently(book.spark, write_table, TABLES)
    return read_csv_book(book.spark, folder)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header's column names. Later reads validate each file's header against them."""
    return _build_reader(spark, multiline=False).csv(path).columns


def read_raw_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    *,
    multiline: bool = True,
    keep_text: bool = False,
) -> DataFrame:
    """Parse a raw CSV table once and cast it to its declared types, matching columns by name.

    If `ingest_seq` is absent, it is derived from file name order and then row order. Empty fields,
    NA, NaN and null are read as null, but with `keep_text` string columns preserve those tokens
    and quoted empty strings.

    Large files are split across tasks. Pass `multiline=False` only if no field contains a line
    break; it skips the scan for multiline records.
    """
    header = csv_header(spark, path)
    require_columns(path, table.fields, header)
    string_schema = StructType([StructField(name, StringType()) for name in header])
    typed_cols = [
        _cast_column(table, name, keep_text).alias(name) for name in table.fields
    ]
    lines = spark.read.text(path, lineSep="\n")
    # Spark's line reader would also split on a lone carriage return.
    has_line_break = _is_multiline_boundary() | F.col("value").rlike(
        r'(?d)"[^"\r]*+\r.'
    )
    is_multiline = multiline and not lines.filter(has_line_break).isEmpty()
    if is_multiline:
        df = _parse_multiline_records(lines, string_schema)
    else:
        df = read_csv(spark, path, string_schema, multiline=False)
    if SEQ in header:
        return stash(df.select(F.col(SEQ).cast("bigint"), *typed_cols))
    if is_multiline and is_large(lines):
        numbered = RowIdSet(df, LINE).number(df.select(LINE, *typed_cols), SEQ)
        return stash(numbered.select(table.columns))
    if is_multiline:
        return with_global_row_number(df.select(LINE, *typed_cols), [LINE], SEQ).select(
            table.columns
        )
    return _number_in_file_order(df.select(typed_cols), SEQ).select(table.columns)


def _number_in_file_order(scan: DataFrame, output_col: str) -> DataFrame:
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return number_presorted_rows(
        scan,
        file_split,
        output_col,
        [_natural_sort_key(F.col(BLOCK_COLUMN).file_path), BLOCK_COLUMN],
    )


def _is_multiline_boundary() -> Column:
    return (F.regexp_count("value", F.lit('"')) % 2 == 1) & F.col("value").rlike(
        MULTILINE_BOUNDARY_PATTERN
    )


def _parse_multiline_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse records that may span several lines, storing each one's starting line in `LINE`.

    Spark's multiline reader would use a single task per file. Lines that open and close a quoted
    field alternate, so numbering only those boundaries is enough to group lines into records.
    """
    is_large_input = is_large(lines)
    lines = _number_in_file_order(lines, LINE)
    boundaries = with_global_row_number(
        lines.filter(_is_multiline_boundary()).select(LINE), [LINE], "turn"
    )
    if boundaries.count() % 2:
        raise UnclosedQuoteError(
            "a quote is not closed; if no field spans lines, use --one-line-rows"
        )
    spans = boundaries.groupBy(F.ceil(F.col("turn") / 2)).agg(
        F.min(LINE).alias("first"), F.max(LINE).alias("last")
    )
    span_lines = stash(
        spans.select("first", F.explode(F.sequence("first", "last")).alias(LINE))
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(LINE, "value"))).value, "\n"
    )
    if is_large_input:
        flagged = RowIdSet(span_lines, LINE).mark(lines, "is_piece")
        fragments = flagged.filter("is_piece")
        single_line_records = flagged.filter("NOT is_piece").drop("is_piece")
    else:
        fragments = lines
        single_line_records = lines.join(span_lines, LINE, "left_anti")
    multiline_records = (
        fragments.join(span_lines, LINE)
        .groupBy("first")
        .agg(merged_text)
        .toDF(LINE, "value")
    )
    records = single_line_records.unionByName(multiline_records)
    record = F.regexp_replace("value", r"\r\z", "")
    is_header = F.replace(record, F.lit('"')) == ",".join(schema.names)
    fields = F.from_csv(record, schema.toDDL(), PARSE_OPTIONS).alias("fields")
    data_records = records.filter((F.trim(record) != "") & ~is_header)
    return data_records.select(LINE, fields).select(LINE, "fields.*")


def _cast_column(table: Table, name: str, keep_text: bool) -> Column:
    raw_value = F.col(name)
    data_type = table.types[name]
    has_value = ~raw_value.isin(*NULL_TOKENS)
    if name not in table.numeric_fields:
        return raw_value if keep_text else F.when(has_value, raw_value)
    # Integers are often exported with a decimal point, e.g. 24.0.
    number = (
        raw_value.try_cast("double") if data_type == IntegerType() else raw_value
    ).try_cast(data_type)
    cast_error = F.raise_error(
        F.format_string(f"{table.name}.{name}: '%s' is not a number", raw_value)
    )
    return F.when(has_value, F.coalesce(number, cast_error))


def _natural_sort_key(path: Column) -> Column:
    """Zero-pad each digit sequence to a fixed width so that part-9 sorts before part-10."""
    padded = F.regexp_replace(path, "[0-9]+", "0" * 20 + "$0")
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")
