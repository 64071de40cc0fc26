"""Run SQL against a book's clean tables: `customers`, `loans` and `repayments`.

The `.sql` files in this package define the named reports. They also run unmodified against the
tables written by `jobs.publish`. Unlike `metrics.portfolio`, they round results, keep null groups
and omit empty ones.

They round a quotient a / b to two decimal places with `round((200 * a DIV b) * 0.005, 2)`. This is
exact, whereas Spark's `/` followed by `round` would round twice.
"""

import re
import threading
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from loanbook.book import Book
from loanbook.errors import EmptyScriptError
from loanbook.schemas import LOANS, REPAYMENTS, TABLES

REPORTS = (
    "delinquency_by_bucket",
    "delinquency_by_segment",
    "portfolio_recovery",
    "avg_dpd_by_loan_type",
    "monthly_collections",
    "top_risk_states",
    "recovery_by_segment_and_status",
)

COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
STATEMENT_PATTERN = re.compile(
    f"(?:{COMMENT_PATTERN}|{QUOTED_PATTERN}|[^;])+", re.DOTALL
)

_temp_view_lock = threading.Lock()


@contextmanager
def _register_temp_views(
    book: Book, script: str, without: Collection[str] = ()
) -> Iterator[None]:
    """Register temp views for the tables `script` references, excluding the columns in `without`.

    The views exist only while Spark resolves the script, so they do not shadow published tables
    later. Any existing temp view with the same name is restored on exit.
    """
    tables = {
        table.name: book.select(
            table, *(name for name in table.columns if name not in without)
        )
        for table in TABLES
        if table.name in script.lower()
    }
    with _temp_view_lock, ExitStack() as stack:
        for name, df in tables.items():
            stack.enter_context(_hide_existing_view(book.spark, name))
            df.createTempView(name)
            stack.callback(book.spark.catalog.dropTempView, name)
        yield


@contextmanager
def _hide_existing_view(spark: SparkSession, name: str) -> Iterator[None]:
    """Drop the temp view `name`, if it exists, and restore it when the context exits."""
    if not (
        spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
    ):
        yield
        return
    view = spark.table(name)
    was_cached = spark.catalog.isCached(name)
    spark.catalog.dropTempView(name)
    try:
        yield
    finally:
        view.createTempView(name)
        if was_cached:
            spark.catalog.cacheTable(name)


def run_sql(book: Book, statement: str, *, without: Collection[str] = ()) -> DataFrame:
    """Run one SQL statement against the tables of `book`, excluding the columns in `without`."""
    with _register_temp_views(book, statement, without):
        return book.spark.sql(statement)


def split_statements(script: str) -> list[str]:
    """Split a script into statements on semicolons outside quotes and comments."""
    statements = (statement.strip() for statement in STATEMENT_PATTERN.findall(script))
    return [
        statement
        for statement in statements
        if re.sub(COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip()
    ]


def run_script(book: Book, script: str) -> list[DataFrame]:
    """Run a script's statements in order. Later statements can use views defined earlier."""
    if not split_statements(script):
        raise EmptyScriptError("the script holds no SQL statement")
    with _register_temp_views(book, script):
        return [book.spark.sql(statement) for statement in split_statements(script)]


def read_report_sql(name: str) -> str:
    """Return the SQL text of a report in `REPORTS`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_report(book: Book, name: str) -> DataFrame:
    """Run a report in `REPORTS`, pruning unreferenced columns to avoid cleaning them."""
    query = read_report_sql(name)
    tokens = set(re.findall(r"\w+", re.sub(COMMENT_PATTERN, "", query)))
    unused_cols = (
        {column for table in TABLES for column in table.columns} - tokens - {LOANS.key}
    )
    if {LOANS.name, REPAYMENTS.name} <= tokens:
        book = book.with_loans_at_hand(
            *(name for name in LOANS.columns if name not in unused_cols)
        )
    return run_sql(book, query, without=unused_cols)
