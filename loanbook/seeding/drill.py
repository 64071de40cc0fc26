"""End-to-end audit check: inject defects into a clean book and verify that all are detected.

Defects are injected only into rows that no earlier rule removes, so each count must match exactly.
While a dirty table is built, a boolean column named after each rule flags the rows it should detect.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.jobs.clean import read_quality_report, write_clean_book
from loanbook.operators.groups import union_by_name
from loanbook.operators.reshape import explode_to_rows, single_row_df
from loanbook.quality.audit import AuditedBook
from loanbook.quality.cleaning import REMOVALS
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, TABLES, Table
from loanbook.seeding import defects
from loanbook.seeding.defects import (
    INJECTED,
    SEED,
    SOURCE,
    inject_negatives,
    inject_nulls,
)
from loanbook.session import map_concurrently
from loanbook.sources.csv_files import write_csv
from loanbook.sources.raw_files import RawFiles
from loanbook.sources.scratch import stash

# Number of duplicate and orphan rows to append.
DUPLICATE_COUNTS = {CUSTOMERS: 15, LOANS: 8, REPAYMENTS: 20}
ORPHAN_LOAN_COUNT = 3

MAX_BROADCAST_IDS = 1 << 20

# (injector, column, rate) for each value defect, keyed by the rule that should detect it.
VALUE_DEFECTS = {
    CUSTOMERS: {
        "missing_credit_score_imputed_with_median": (
            inject_nulls,
            "credit_score",
            0.02,
        ),
    },
    LOANS: {
        "null_principal_amount_removed": (inject_nulls, "principal_amount", 0.015),
        "negative_interest_rate_corrected_to_absolute": (
            inject_negatives,
            "interest_rate",
            0.01,
        ),
        "missing_tenor_months_imputed_with_median": (
            inject_nulls,
            "tenor_months",
            0.01,
        ),
    },
    REPAYMENTS: {
        "null_amount_paid_removed": (inject_nulls, "amount_paid", 0.01),
        "negative_amount_paid_corrected_to_absolute": (
            inject_negatives,
            "amount_paid",
            0.005,
        ),
    },
}


def run_defect_drill(book: Book, folder: str, seed: int = SEED) -> DataFrame:
    """Write a dirty copy of `book` as CSV, clean it, and return `(rule, injected, found)`.

    The cleaned output is a third copy of the book, so its CSV files are gzipped.
    """

    def write_dirty_table(table: Table) -> dict[str, int]:
        dirty = build_dirty_table(book, table, seed)
        observation = Observation()
        metrics = (
            F.count_if(rule).alias(rule) for rule in dirty.drop(*table.columns).columns
        )
        observed = dirty.observe(observation, *metrics)
        write_csv(observed.select(table.fields), f"{folder}/dirty/{table.name}_raw.csv")
        return observation.get

    injected = explode_to_rows(
        {"rule": rule, "injected": F.lit(row_count).cast("bigint")}
        for counts in map_concurrently(book.spark, write_dirty_table, TABLES)
        for rule, row_count in counts.items()
    )
    raw = RawFiles(book.spark, f"{folder}/dirty", "csv", keep_text=True).read()
    write_clean_book(AuditedBook(raw), f"{folder}/clean", compression="gzip")
    report = read_quality_report(book.spark, f"{folder}/clean")
    detected = report.select("rule", F.col("rows_affected").alias("found"))
    return single_row_df(book.spark, injected).join(detected, "rule")


def build_dirty_table(book: Book, table: Table, seed: int = SEED) -> DataFrame:
    """Inject all defects into a table. Appended rows land in its last partition and output file."""
    df = _inject_value_defects(book, table, seed)
    rule_names = REMOVALS[table]
    retained = df.filter("stays").select(table.columns)
    duplicates = defects.sample_duplicates(retained, DUPLICATE_COUNTS[table], seed)
    rows_by_rule = {rule_names.duplicate: duplicates}
    if table is LOANS:
        customers = book.select(CUSTOMERS, CUSTOMERS.key)
        orphans = defects.generate_orphans(
            retained, table.key, df, customers, ORPHAN_LOAN_COUNT, seed
        )
        conflicting = duplicates.withColumns(defects.build_dpd_increase(seed))
        rows_by_rule = {rule_names.duplicate: conflicting, rule_names.orphan: orphans}
    flagged = stash(
        union_by_name(
            rows.withColumn(rule, F.lit(True)) for rule, rows in rows_by_rule.items()
        )
    )
    return defects.append_rows(df, flagged, [*rows_by_rule, SOURCE]).drop(
        "stays", INJECTED, SOURCE
    )


def _inject_value_defects(book: Book, table: Table, seed: int) -> DataFrame:
    """Inject value defects and add a `stays` flag, true for rows that cleaning will retain."""
    df = book.select(table).withColumn("stays", F.lit(True))
    if table is REPAYMENTS:
        df = _join_loan_retention_flag(book, df.drop("stays"), seed)
    is_retained = (
        F.col("stays") & F.col(table.money).isNotNull()
        if table.money
        else F.col("stays")
    )
    for rule, (inject, column, rate) in VALUE_DEFECTS[table].items():
        is_eligible = (
            F.col(column) > 0
            if inject is inject_negatives
            else F.col(column).isNotNull()
        )
        df = inject(df, column, rate, seed, where=is_retained & is_eligible, mark=rule)
    return df.withColumn("stays", is_retained)


def _join_loan_retention_flag(book: Book, payments: DataFrame, seed: int) -> DataFrame:
    """Add the loan's `stays` flag. Every clean payment has a loan, so join only removed loans."""
    removed_loans = stash(
        _inject_value_defects(book, LOANS, seed)
        .filter(~F.col("stays"))
        .select(LOANS.key, "stays")
    )
    if removed_loans.count() <= MAX_BROADCAST_IDS:
        joined = payments.join(F.broadcast(removed_loans), LOANS.key, "left")
    else:
        joined = book.source.link(REPAYMENTS).join(payments, removed_loans, "left")
    return joined.fillna({"stays": True})
