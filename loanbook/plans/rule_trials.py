"""Apply individual cleaning steps to a raw table to preview their effect in isolation.

A repair rule trial returns every row with its original value (`before`), its repaired value
(`after`) and whether the rule matched (`hit`).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.median import exact_median, exact_medians_from_counts
from loanbook.plans import load_audited_book, read_raw_table
from loanbook.quality import anomalies, profile, rules
from loanbook.quality.cleaning import nan_to_null
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ, Table
from loanbook.sources.raw_files import read_extracts
from loanbook.sources.scratch import stash


def first_loan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw loans, keeping the earliest row for each loan ID."""
    return load_audited_book(spark, folder).first_rows(LOANS)


def loans_with_known_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw loan rows that reference an existing customer."""
    extracts = read_extracts(spark, folder)
    return extracts.link(LOANS).keep_known(extracts[LOANS]).select(LOANS.columns)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated raw payments with no matching clean loan."""
    return anomalies.orphan_rows(load_audited_book(spark, folder), REPAYMENTS).select(
        REPAYMENTS.columns
    )


def payments_with_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw payment rows with a non-null amount."""
    return read_raw_table(spark, folder, REPAYMENTS).filter(
        F.col(REPAYMENTS.money).isNotNull()
    )


def imputed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing credit scores with the median across all raw rows."""
    raw_df = read_raw_table(spark, folder, CUSTOMERS)
    compute_median = partial(
        exact_median, raw_df, nan_to_null(CUSTOMERS, "credit_score")
    )
    return _evaluate_rule(
        raw_df, CUSTOMERS, rules.impute("trial", "credit_score", compute_median)
    )


def clipped_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Clip credit scores to their valid range."""
    return _run_rule_trial(
        spark, folder, CUSTOMERS, "credit_score_out_of_range_clipped"
    )


def floored_days_past_due(spark: SparkSession, folder: str) -> DataFrame:
    """Replace negative days past due with zero."""
    return _run_rule_trial(spark, folder, LOANS, "negative_days_past_due_floored")


def unsigned_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace negative payment amounts with their absolute values."""
    return _run_rule_trial(
        spark, folder, REPAYMENTS, "negative_amount_paid_corrected_to_absolute"
    )


def parsed_payment_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse payment dates, returning null for invalid values."""
    return _run_rule_trial(spark, folder, REPAYMENTS, "invalid_payment_date")


def checked_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Flag unrecognized loan statuses."""
    return _run_rule_trial(spark, folder, LOANS, "unrecognized_loan_status")


def violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, negative, zero and out-of-range values in each raw numeric column."""
    return profile.count_violations(profile.value_counts(read_extracts(spark, folder)))


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median of each raw numeric column with at least one non-missing value."""
    return exact_medians_from_counts(
        stash(profile.value_counts(read_extracts(spark, folder)).dropna())
    )


def _run_rule_trial(
    spark: SparkSession, folder: str, table: Table, name: str
) -> DataFrame:
    book = load_audited_book(spark, folder)
    (rule,) = (rule for rule in book.repairs[table] if rule.name == name)
    return _evaluate_rule(book.source[table], table, rule)


def _evaluate_rule(rows: DataFrame, table: Table, rule: rules.Rule) -> DataFrame:
    value = nan_to_null(table, rule.column)
    return rows.select(
        SEQ,
        table.key,
        value.alias("before"),
        rule.fix(value).alias("after"),
        rule.hits(value).eqNullSafe(True).alias("hit"),
    )
