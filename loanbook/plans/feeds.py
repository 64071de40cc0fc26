"""Daily batch and streaming plans that update tables from the loan change and payment feeds.

Rerun a plan with the same `output` to process only new data or to resume after a failure.
Duplicate, late and out-of-order messages do not affect the final table state.

Daily plans apply deliveries up to the `through` date, or all by default. Streaming plans stop
after processing the available data, unless `every` sets a trigger interval such as "1 minute".
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.risk import AS_OF_DATE
from loanbook.incremental import timeline
from loanbook.incremental.loans import LoanTable, get_upserted_loan_ids
from loanbook.incremental.maintained import apply_deliveries
from loanbook.incremental.months import MonthlyCollections
from loanbook.incremental.orphans import OrphanQuarantine
from loanbook.incremental.payments import FeedPayments, PaymentLedger
from loanbook.incremental.whole_book import IncrementalBook, union_feeds
from loanbook.plans import PAYMENTS, UPDATES, load_audited_book
from loanbook.sources.scratch import create_work_folder
from loanbook.sources.tables import read_input, stream_input
from loanbook.streaming import catch_up
from loanbook.streaming.bursts import PaymentBursts
from loanbook.streaming.follow_up import OverdueFollowUp, union_notices_and_payments
from loanbook.streaming.totals import BucketExposure, DailyCollections, QualityMonitor


def upsert_loans(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge the change feed into the loan table to keep it current between extracts.

    The latest change upserts or deletes each loan, regardless of arrival order. Messages missing
    a loan ID, a known customer or a principal are quarantined with a rejection reason.
    """
    table = LoanTable(
        load_audited_book(spark, folder), output or create_work_folder(spark, "loans")
    )
    return apply_deliveries(table, read_input(spark, folder, UPDATES), through=through)


def append_repayments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Append new feed transactions to the payment ledger to keep it current between extracts.

    The extract's five cleaning rules apply, and their counts are logged per run. Transaction IDs
    already in the extract are never inserted again, even if cleaning dropped the original row.
    """
    table = PaymentLedger(
        load_audited_book(spark, folder), output or create_work_folder(spark, "ledger")
    )
    return apply_deliveries(table, read_input(spark, folder, PAYMENTS), through=through)


def daily_book_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally refresh the loan book and its report from both feeds, keeping them in sync.

    A payment is in the ledger while its loan exists, and is pending otherwise. Returns book totals
    after each delivery. Tables are exposed to SQL in `global_temp`, e.g. `global_temp.loans`.
    """
    output = output or create_work_folder(spark, "book")
    book = IncrementalBook(load_audited_book(spark, folder), output)
    feed_df = union_feeds(
        read_input(spark, folder, UPDATES), read_input(spark, folder, PAYMENTS)
    )
    history_df = apply_deliveries(book, feed_df, through=through)
    book.publish(f"{output}/report")
    return history_df


def loan_version_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each loan's principal, rate, days past due and status.

    This supports point-in-time lookups. A new version starts only when a tracked column changes,
    and late-arriving messages correct the adjacent versions.
    """
    book = load_audited_book(spark, folder)
    table = timeline.VersionHistory(
        book, output or create_work_folder(spark, "versions")
    )
    return apply_deliveries(table, read_input(spark, folder, UPDATES), through=through)


def restate_monthly_collections(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Update monthly collections and return what each delivery added to each month.

    Late-arriving payments restate previously reported months. The result is an audit trail of
    those adjustments, with the running total after each delivery.
    """
    table = MonthlyCollections(
        load_audited_book(spark, folder), output or create_work_folder(spark, "months")
    )
    return apply_deliveries(table, read_input(spark, folder, PAYMENTS), through=through)


def rematch_orphans(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recover orphan payments that cleaning dropped because they had no matching loan.

    Each is released from quarantine exactly once, when the change feed inserts or corrects its
    loan. Returns all payments released so far.
    """
    book = load_audited_book(spark, folder)
    quarantine = OrphanQuarantine(book, output or create_work_folder(spark, "orphans"))
    return quarantine.release(
        get_upserted_loan_ids(book, read_input(spark, folder, UPDATES))
    )


def daily_kpi_history(
    spark: SparkSession,
    folder: str,
    first_day: date = AS_OF_DATE,
    last_day: date = date(2026, 7, 31),
) -> DataFrame:
    """Compute end-of-day active loans, exposure and delinquency for each day since the extract.

    Changes apply from their effective date rather than their send date, so the history reflects
    all data received so far.
    """
    updates_df = read_input(spark, folder, UPDATES)
    return timeline.daily_kpis(
        load_audited_book(spark, folder), updates_df, first_day, last_day
    )


def stream_clean_repayments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and deduplicate the payment stream into a table with one row per valid transaction.

    Deduplication keeps the lowest message ID, even if it arrives last. Orphans and messages
    without an amount are quarantined with the rule they failed.
    """
    table = FeedPayments(
        load_audited_book(spark, folder),
        output or create_work_folder(spark, "payments"),
    )
    return catch_up(table, stream_input(spark, folder, PAYMENTS), every)


def stream_daily_collections(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the cleaned payment stream by payment date and customer segment.

    Late-arriving payments count toward the date on which they were made.
    """
    table = DailyCollections(
        load_audited_book(spark, folder), output or create_work_folder(spark, "daily")
    )
    return catch_up(table, stream_input(spark, folder, PAYMENTS), every)


def stream_quality_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the payment message defect rate over six-hour windows that slide hourly.

    Counts unknown loans, null or negative amounts and unparseable dates, so upstream failures
    are detected within hours rather than at the next extract.
    """
    table = QualityMonitor(
        load_audited_book(spark, folder), output or create_work_folder(spark, "monitor")
    )
    return catch_up(table, stream_input(spark, folder, PAYMENTS), every)


def stream_bucket_exposure(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain totals for the five days-past-due buckets from the loan change stream.

    Each micro-batch subtracts its loans from their previous buckets and adds them to their new
    ones, which avoids re-aggregating the full book.
    """
    table = BucketExposure(
        load_audited_book(spark, folder), output or create_work_folder(spark, "buckets")
    )
    return catch_up(table, stream_input(spark, folder, UPDATES), every)


def stream_delinquency_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each change that takes an active loan over 90 days past due.

    A loan alerts again only if it cures and then crosses the threshold again. Late-arriving
    messages can add alerts or retract existing ones.
    """
    book = load_audited_book(spark, folder)
    table = timeline.DelinquencyAlerts(
        book, output or create_work_folder(spark, "alerts")
    )
    return catch_up(table, stream_input(spark, folder, UPDATES), every)


def stream_overdue_follow_up(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each overdue notice to the loan's first payment in the following seven days.

    Notices come from the change feed and payments from the payment feed. Unmatched notices
    identify the loans that need follow-up.
    """
    table = OverdueFollowUp(spark, output or create_work_folder(spark, "follow-up"))
    streams = (stream_input(spark, folder, name) for name in (UPDATES, PAYMENTS))
    return catch_up(table, union_notices_and_payments(*streams), every)


def stream_payment_bursts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect bursts of payment messages by sessionizing them per loan with a ten-minute gap.

    Borrowers rarely pay twice within minutes, so a burst suggests a retry posted as a duplicate.
    Uses the raw feed, because cleaning would hide duplicate transactions.
    """
    table = PaymentBursts(spark, output or create_work_folder(spark, "bursts"))
    return catch_up(table, stream_input(spark, folder, PAYMENTS), every)
