"""CSV exports for consumers outside Spark: the stakeholder report and payments by month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import format_month_index, to_month_index
from loanbook.functions.numbers import total
from loanbook.metrics.report import report_headline, report_lines, report_sections
from loanbook.operators.skew import is_large, estimate_task_count
from loanbook.schemas import REPAYMENTS
from loanbook.session import SHUFFLE_PARTITIONS, run_concurrently, settings
from loanbook.sources.csv_files import read_csv, write_csv, write_report
from loanbook.sources.scratch import stash, stash_scope

REPORT = "stakeholder_risk_report"
REPORT_SCHEMA = """
    report_section string,
    dpd_bucket string, loan_count bigint, total_exposure double, avg_loan_size double,
    pct_of_portfolio double,
    segment string, total_loans bigint, delinquent_loans bigint, delinquency_rate_pct double,
    loan_type string, recovery_rate_pct double, avg_dpd double
"""

HEADLINE = "headline"
HEADLINE_SCHEMA = "recovery_rate_pct double, avg_dpd double"

WRITE_IN_PLACE = {
    # Each task keeps one writer open per month, and falls back to sorting only above this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "256",
    # Cap the file size, because each file is read back by a single task.
    "spark.sql.files.maxRecordsPerFile": "1000000",
}


def write_stakeholder_report(book: Book, folder: str) -> DataFrame:
    """Write the report and its two headline metrics as separate CSVs. Return the report."""
    with stash_scope(book.spark):
        sections = stash(report_sections(book), scoped=False)
    report = report_lines(sections)
    run_concurrently(
        book.spark,
        partial(write_report, report, f"{folder}/{REPORT}", numbered_by="row_no"),
        partial(write_report, report_headline(sections), f"{folder}/{HEADLINE}"),
    )
    return report


def read_stakeholder_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report written by `write_stakeholder_report`."""
    return read_csv(spark, f"{folder}/{REPORT}", REPORT_SCHEMA)


def read_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Read the two headline metrics written by `write_stakeholder_report`."""
    return read_csv(spark, f"{folder}/{HEADLINE}", HEADLINE_SCHEMA)


def export_by_month(book: Book, folder: str) -> DataFrame:
    """Overwrite `repayments_by_month` in `folder` with CSV files partitioned by payment month.

    Return monthly control totals, computed by reading the files back as a consumer would.

    A small book is rebalanced by month to reduce the file count. A large one is written without a
    shuffle, and shuffle partitions are scaled to bound the task size of its distinct loan count.
    """
    path = f"{folder}/repayments_by_month"
    month = F.coalesce(
        format_month_index(to_month_index("payment_date")), F.lit("undated")
    )
    payments = book.select(REPAYMENTS, *REPAYMENTS.fields).withColumn("month", month)
    source = book.source[REPAYMENTS]
    if not is_large(source):
        return _write_monthly_partitions(payments.hint("rebalance", "month"), path)
    with settings(
        book.spark,
        WRITE_IN_PLACE | {SHUFFLE_PARTITIONS: str(estimate_task_count(source))},
    ):
        return stash(_write_monthly_partitions(payments, path), scoped=False)


def _write_monthly_partitions(payments: DataFrame, path: str) -> DataFrame:
    """Write payments partitioned by `month`, and return control totals for the written files."""
    write_csv(payments, path, partition_by="month")
    return (
        read_csv(payments.sparkSession, path, payments.schema)
        .groupBy("month")
        .agg(
            F.count("*").alias("row_count"),
            total("amount_paid").cast("double").alias("total_paid"),
            F.count_distinct("loan_id").alias("loans"),
            total(F.length("payment_method")).alias("method_chars"),
        )
    )
