"""Predefined queries and jobs, each a function `(spark, folder) -> DataFrame`.

`folder` contains the input tables as `<name>.parquet`; the three extracts may be CSV instead. Plans
clean their input first unless documented as using raw rows. Metrics, reports and models also accept
a folder containing an already cleaned loan book instead of the extracts, and then skip cleaning.

Plans that write data also take an `output` folder, which defaults to a new directory under
`spark.checkpoint.dir`. The CLI uses a plan's docstring as its help text and exposes its remaining
parameters as options.

Most modules have a companion `_sql` module with a reference implementation in plain DuckDB SQL.
These are not designed to scale; the tests use them to verify the Spark results.
"""

from pyspark.sql import DataFrame, SparkSession

from loanbook.book import Book
from loanbook.quality.audit import AuditedBook
from loanbook.schemas import LOANS, Table
from loanbook.sources.csv_files import read_csv_book
from loanbook.sources.files import matches_any
from loanbook.sources.raw_files import RawFiles, read_extracts
from loanbook.sources.tables import read_book

SNAPSHOTS = "loan_snapshots"
UPDATES = "loan_updates"
PAYMENTS = "repayment_feed"


def load_clean_book(spark: SparkSession, folder: str) -> Book:
    """Load a cleaned book from Parquet or CSV, or clean the raw extracts if `folder` has them."""
    loans_path = f"{folder}/{LOANS.name}"
    if not matches_any(spark, f"{loans_path}_raw.*"):
        if matches_any(spark, f"{loans_path}/*.parquet"):
            return read_book(spark, folder)
        if matches_any(spark, f"{loans_path}{{/*.csv,/*.csv.gz,_clean.csv}}"):
            return read_csv_book(spark, folder)
    return load_audited_book(spark, folder)


def load_audited_book(spark: SparkSession, folder: str) -> AuditedBook:
    """Return a cleaned view of the raw extracts in `folder`."""
    return AuditedBook(read_extracts(spark, folder))


def read_raw_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the raw extract for `table` from `folder`."""
    return RawFiles(spark, folder).table(table)
