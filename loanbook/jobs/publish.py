"""Publish the clean book as three catalog tables, range-partitioned and sorted by join key.

This layout enables file skipping for key lookups and effective partial aggregation by key.
Bucketing would too, but it would put all rows of a pooled loan into one task that cannot be split.
Here a skewed key spans several files, and adaptive query execution (AQE) splits it in a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.numbers import total
from loanbook.operators.groups import union_by_name
from loanbook.operators.skew import get_shuffle_partitions
from loanbook.schemas import SEQ, TABLES, Table
from loanbook.session import map_concurrently
from loanbook.sources.files import qualify_path, require_safe_to_overwrite
from loanbook.sources.scratch import CODEC


def get_join_key(table: Table) -> str:
    """Return the column a table is clustered by: its parent's key, or its own if it has no parent."""
    return (table.parent or table).key


def _resolve_table_location(spark: SparkSession, folder: str, table: Table) -> str:
    """Return a fully qualified path, as the catalog resolves relative paths against its warehouse."""
    return qualify_path(spark, f"{folder}/{table.name}")


def publish_tables(
    book: Book,
    location: str,
    files: int | None = None,
    tables: Sequence[Table] = TABLES,
) -> None:
    """Overwrite `customers`, `loans` and `repayments` in the current database.

    Each table is written under `location` in files of roughly equal size. `files` sets the file
    count and defaults to the session's number of shuffle partitions.
    """
    files = files or get_shuffle_partitions(book.spark)

    def publish_table(table: Table) -> None:
        sort_columns = get_join_key(table), SEQ
        path = require_safe_to_overwrite(
            book.spark, _resolve_table_location(book.spark, location, table)
        )
        sorted_df = (
            book.select(table)
            .repartitionByRange(files, *sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        sorted_df.write.saveAsTable(
            table.name, "parquet", "overwrite", path=path, compression=CODEC
        )

    map_concurrently(book.spark, publish_table, tables)


def register_tables(spark: SparkSession, location: str) -> None:
    """Register already published files as the three tables, replacing any existing definitions."""
    for table in TABLES:
        schema_ddl = table.clean_schema.toDDL()
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")
        spark.sql(
            f"CREATE TABLE {table.name} ({schema_ddl}) USING parquet LOCATION :path",
            args={"path": _resolve_table_location(spark, location, table)},
        )


def describe_tables(spark: SparkSession) -> DataFrame:
    """Return each published table's row count, distinct join key count, total amount and date range."""

    def describe_table(table: Table) -> DataFrame:
        total_amount = total(table.money) if table.money else F.lit(0)
        return spark.table(table.name).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(get_join_key(table)).alias("join_keys"),
            total_amount.cast("double").alias("total_money"),
            F.min(table.date).alias("first_date"),
            F.max(table.date).alias("last_date"),
        )

    return union_by_name(describe_table(table) for table in TABLES)
