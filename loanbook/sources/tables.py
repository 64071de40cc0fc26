"""Read and write Parquet tables with their declared schemas.

Each input is stored at `<folder>/<name>.parquet`, as either a file or a folder of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook import schemas
from loanbook.book import Book, StoredBook
from loanbook.errors import MissingColumnsError
from loanbook.schemas import TABLES, Table
from loanbook.session import map_concurrently
from loanbook.sources.files import is_folder, require_safe_to_overwrite, total_bytes
from loanbook.sources.scratch import CODEC

INPUT_SCHEMAS: dict[str, StructType] = {
    **{f"{table.name}_raw": table.raw_schema for table in TABLES},
    "loan_snapshots": schemas.SNAPSHOTS,
    "loan_updates": schemas.LOAN_UPDATES,
    "repayment_feed": schemas.REPAYMENT_FEED,
    "csv_lines": schemas.CSV_LINES,
    "dashboard_filters": schemas.SAVED_FILTERS,
}


def require_columns(path: str, required: Sequence[str], actual: Sequence[str]) -> None:
    """Raise `MissingColumnsError` for `path` if any `required` column is missing from `actual`."""
    if missing := [name for name in required if name not in actual]:
        raise MissingColumnsError(f"{path} lacks {', '.join(missing)}")


def check_inputs(spark: SparkSession, folder: str) -> None:
    """Check the inputs present in `folder` for missing columns, which Spark would read as null."""

    def check_input(name: str) -> None:
        path = f"{folder}/{name}.parquet"
        if total_bytes(spark, path):
            require_columns(
                path, INPUT_SCHEMAS[name].names, spark.read.parquet(path).columns
            )

    map_concurrently(spark, check_input, INPUT_SCHEMAS)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named input with its schema from `INPUT_SCHEMAS`."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the named input as a file stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder}/{name}.parquet"
    # The file stream source requires a folder or a glob, so wrap a single file in a glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{folder}/{{{name}.parquet}}"
    )


def read_book(spark: SparkSession, folder: str) -> StoredBook:
    """Read the clean tables written by `write_book`."""
    tables = (
        spark.read.schema(t.clean_schema).parquet(f"{folder}/{t.name}") for t in TABLES
    )
    return StoredBook(*tables)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the folder at `path` with `rows` and read them back."""
    spark = rows.sparkSession
    rows.write.parquet(
        require_safe_to_overwrite(spark, path), mode="overwrite", compression=CODEC
    )
    return spark.read.schema(rows.schema).parquet(path)


def write_book(book: Book, folder: str) -> StoredBook:
    """Write the clean tables as Parquet, overwriting existing ones, and read them back."""

    def write_table(table: Table) -> None:
        write_parquet(book.select(table), f"{folder}/{table.name}")

    map_concurrently(book.spark, write_table, TABLES)
    return read_book(book.spark, folder)
