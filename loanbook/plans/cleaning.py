"""Plans for data cleaning, audit logging and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.risk import AS_OF_DATE
from loanbook.jobs import clean
from loanbook.operators.groups import union_by_name
from loanbook.plans import (
    PAYMENTS,
    SNAPSHOTS,
    UPDATES,
    load_audited_book,
    read_raw_table,
)
from loanbook.quality import anomalies, audit, monitoring, profile
from loanbook.schemas import LOANS, TABLES
from loanbook.sources.csv_lines import parse_lines
from loanbook.sources.raw_files import RawFiles, read_extracts
from loanbook.sources.scratch import create_work_folder
from loanbook.sources.tables import read_input


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated customers with corrected credit scores and parsed onboarding dates.

    The first ingested row per ID is kept, even if later rows differ. Missing scores are imputed
    with the exact median, then all scores are clipped to [300, 900]. Invalid onboarding dates are
    set to null, because dropping the customer would also drop their loans.
    """
    return load_audited_book(spark, folder).customers


def clean_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated, corrected loans that have a matching customer and a non-null principal.

    Deduplication keeps the first ingested row per ID and runs before validation, so a later
    duplicate never replaces a rejected row. Negative rates are made positive, missing tenors are
    imputed with the median, invalid dates are set to null and days past due are floored at 0.
    Null days past due stay null so that the loan is not treated as current.
    """
    return load_audited_book(spark, folder).loans


def clean_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated payments that match a cleaned loan and have a non-null amount.

    Payments on dropped loans are also dropped, so recovery never counts payments against principal
    that is not in the book. Negative amounts are made positive and invalid dates are set to null.
    """
    return load_audited_book(spark, folder).repayments


def clean_portfolio(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    approximate_medians: bool = False,
    keep_text: bool = False,
) -> DataFrame:
    """Clean all three extracts and write them, with the quality report, as CSV.

    A rerun overwrites the files. Returns each table's row counts in the raw input and the written
    files. `approximate_medians` imputes missing values from a sketch instead of the exact median.
    In CSV input, empty strings, NA, NaN and null are read as missing unless `keep_text` is set.
    """
    raw = RawFiles(spark, folder, keep_text=keep_text).read()
    output = output or create_work_folder(spark, "clean")
    return clean.clean_portfolio(raw, output, approximate=approximate_medians)


def quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the number of rows affected by each of the sixteen cleaning rules.

    Use it to spot data quality regressions in an extract. Each rule applies only to rows kept by
    earlier rules, so a removed row is counted once but a corrected row may count under several.
    """
    output = output or create_work_folder(spark, "quality")
    clean.write_quality_report(
        audit.quality_report(load_audited_book(spark, folder)), output
    )
    return clean.read_quality_report(spark, output)


def row_audit_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Log every raw row that a rule removed, corrected or flagged.

    This is the row-level detail of the quality report, for tracing individual records. Removed
    rows are also written in full to `quarantine` so that they can be fixed in the source system.
    """
    return clean.write_row_audit(
        load_audited_book(spark, folder), output or create_work_folder(spark, "audit")
    )


def cleaning_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and cleaned principal and payment totals by cleaning step.

    Accounts for differences from the source system: the cleaned total equals the raw total, minus
    duplicates and orphans, plus sign corrections.
    """
    return audit.build_reconciliation(load_audited_book(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse loan CSV lines into typed columns and flag malformed lines.

    Returns one row per loan data line in `csv_lines`. Malformed lines have null fields and a
    `reject_reason`: 'shape' for bad quoting or a wrong field count, 'number' for an invalid number.
    """
    parsed_df = parse_lines(read_input(spark, folder, "csv_lines"), LOANS)
    return parsed_df.select("line_id", *LOANS.fields, "reject_reason")


def clean_csv_book(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse and clean a full loan book supplied as CSV lines, such as an acquired lender's.

    Writes the cleaned tables, their quality report, and the rejected lines with file and line
    number. Returns the number of lines rejected, removed and kept for each table.
    """
    lines_df = read_input(spark, folder, "csv_lines")
    return clean.clean_csv_book(lines_df, output or create_work_folder(spark, "intake"))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each numeric column over all raw rows.

    Reports missing, negative, zero, out-of-range and distinct value counts, along with the minimum,
    maximum and exact median, to reveal unit or sign changes before cleaning masks them.
    """
    return profile.profile_numeric_columns(read_extracts(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate IDs in the raw tables and list the columns with conflicting values.

    Exact duplicates are safe to drop. If an ID has multiple `versions`, keeping the first row
    discards conflicting data and may need manual review.
    """
    return profile.find_duplicate_conflicts(read_extracts(spark, folder))


def strict_date_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each raw table would pass strict date validation.

    Missing dates are allowed. The first invalid value is included to help identify the date format
    the source used. To enforce the check during a load, run `loanbook clean --strict-dates`.
    """
    return union_by_name(
        profile.summarize_date_validity(read_raw_table(spark, folder, table), table)
        for table in TABLES
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmatched foreign keys in loans and payments, with the row count and amount for each.

    `cause` indicates whether the key is null, refers to a parent removed by cleaning, matches only
    when ignoring case and surrounding spaces, or has no match at all.
    """
    return anomalies.orphan_keys(load_audited_book(spark, folder))


def timeline_violations(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Find cleaned loans and payments whose dates are valid but chronologically inconsistent.

    Flags loans disbursed before customer onboarding, payments made before disbursement, and either
    dated after `as_of`. A `days_off` value near a multiple of 365 suggests a mistyped year.
    """
    return anomalies.find_timeline_violations(load_audited_book(spark, folder), as_of)


def suspected_double_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments that match an earlier one on loan, date, amount and method but not on ID.

    Cleaning cannot distinguish them from legitimate payments, so they are kept and may inflate
    collections. Each row includes the transaction ID of the first payment in its group.
    """
    return anomalies.find_suspected_double_postings(load_audited_book(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw labels that differ from a more frequent spelling only in case or surrounding spaces.

    Metrics match labels exactly, so a loan marked 'active' is not counted as active and 'retail'
    becomes a separate segment. These variants should be corrected in the source system.
    """
    return monitoring.find_label_variants(read_extracts(spark, folder))


def snapshot_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find month-end snapshots that are inconsistent with the loan's previous snapshot.

    Flags missing months, days past due that grew by more than the elapsed days, and closed or
    written-off loans that became active again. All three distort roll rates and downstream metrics.
    """
    return monitoring.snapshot_anomalies(read_input(spark, folder, SNAPSHOTS))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct, duplicate and late-arriving messages per feed and day.

    A message is late if it is sent on a later day than the change or payment that it reports.
    The delay indicates how long daily metrics should be treated as provisional.
    """
    updates_df, payments_df = (
        read_input(spark, folder, name) for name in (UPDATES, PAYMENTS)
    )
    return monitoring.feed_health(updates_df, payments_df)
