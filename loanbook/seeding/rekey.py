"""Copy a loan book with new sequential ids, preserving referential integrity."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book, StoredBook
from loanbook.functions.text import format_id
from loanbook.operators.ordering import with_global_row_number
from loanbook.operators.positions import RowIdSet
from loanbook.operators.skew import is_large
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ, TABLES, Table

# Id prefix and minimum number of digits for each table.
ID_FORMATS = {CUSTOMERS: ("CUST", 5), LOANS: ("LN", 6), REPAYMENTS: ("TXN", 7)}


def with_new_id(
    df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add `new_id`, numbering the rows from 1 in `ingest_seq` order.

    `transform` may modify the business columns. Large tables get their row numbers from a lookup
    instead of a sort. The lookup runs after `transform`, to keep the numbers out of its shuffles.
    """
    prefix, width = ID_FORMATS[table]
    if is_large(df):
        numbered = RowIdSet(df).number(transform(df), "new_id")
    else:
        numbered = transform(with_global_row_number(df, [SEQ], "new_id"))
    return numbered.withColumn("new_id", format_id(prefix, F.col("new_id"), width))


def renumbered(book: Book) -> StoredBook:
    """Return the book with new ids. It is backed by scratch space, so save it with `write_book`."""
    numbered: dict[Table, DataFrame] = {}

    def remap_foreign_key(table: Table, df: DataFrame) -> DataFrame:
        if parent := table.parent:
            id_mapping = numbered[parent].select(
                parent.key, F.col("new_id").alias("new_parent")
            )
            df = book.source.link(table).join(df, id_mapping)
            df = df.drop(parent.key).withColumnRenamed("new_parent", parent.key)
        return df

    def replace_primary_key(table: Table) -> DataFrame:
        return (
            numbered[table].withColumn(table.key, F.col("new_id")).select(table.columns)
        )

    for table in TABLES:
        numbered[table] = with_new_id(
            book.select(table), table, partial(remap_foreign_key, table)
        )
    return StoredBook(*map(replace_primary_key, TABLES))
