"""Sampling, defect injection and rekeying of a loan book for audits and tests.

The same `seed` selects the same rows regardless of input file layout or row order.
"""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import sampling
from loanbook.plans import load_audited_book, read_raw_table
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ, Table
from loanbook.seeding import defects, drill, rekey
from loanbook.seeding.defects import SEED
from loanbook.sources.scratch import create_work_folder
from loanbook.sources.tables import write_book


def sample_payments(
    spark: SparkSession, folder: str, n: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return a uniform random sample of exactly `n` raw payment rows for auditing."""
    return sampling.sample_n(read_raw_table(spark, folder, REPAYMENTS), SEQ, n, seed)


def inject_nulls(
    spark: SparkSession,
    folder: str,
    rate: float = 0.02,
    seed: int = SEED,
    table: Table = CUSTOMERS,
    column: str = "credit_score",
) -> DataFrame:
    """Inject nulls into a raw table's `column` at `rate` to test the missing-value rules.

    The `injected` column flags the selected rows.
    """
    return defects.inject_nulls(
        read_raw_table(spark, folder, table), column, rate, seed
    )


def inject_negatives(
    spark: SparkSession,
    folder: str,
    rate: float = 0.005,
    seed: int = SEED,
    table: Table = REPAYMENTS,
    column: str = "amount_paid",
) -> DataFrame:
    """Make values in a raw table's `column` negative at `rate` to test the sign rules.

    The `injected` column flags the selected rows.
    """
    return defects.inject_negatives(
        read_raw_table(spark, folder, table), column, rate, seed
    )


def inject_duplicates(
    spark: SparkSession, folder: str, n: int = 8, seed: int = SEED, table: Table = LOANS
) -> DataFrame:
    """Append duplicates of `n` rows to a raw table; `source_seq` references the original row.

    Customers and payments are copied exactly. Duplicate loans get slightly higher days past due
    to detect deduplication that keeps any row other than the first.
    """
    overrides = defects.build_dpd_increase(seed) if table is LOANS else None
    return defects.inject_duplicates(
        read_raw_table(spark, folder, table), n, seed, overrides
    )


def inject_orphans(
    spark: SparkSession, folder: str, n: int = 3, seed: int = SEED
) -> DataFrame:
    """Append `n` loans that reference a nonexistent customer to the raw loans.

    The generated IDs sort after all existing IDs to avoid collisions with real rows.
    """
    customer_ids = read_raw_table(spark, folder, CUSTOMERS).select(CUSTOMERS.key)
    return defects.inject_orphans(
        read_raw_table(spark, folder, LOANS), LOANS.key, customer_ids, n, seed
    )


def defect_drill(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Validate the audit by injecting ten defect types into the clean book and cleaning it again.

    The corrupted book goes through CSV files and the regular cleaning job, like a real extract.
    For each rule, `found` should equal `injected`.
    """
    output = output or create_work_folder(spark, "drill")
    original_book = write_book(load_audited_book(spark, folder), f"{output}/original")
    return drill.run_defect_drill(original_book, output, seed)


def renumber_keys(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the clean book with new sequential IDs, preserving referential integrity.

    The copy produces the same metrics without exposing real account numbers. Return the new
    transaction, loan and customer IDs for each payment.
    """
    rekeyed_book = rekey.renumbered(load_audited_book(spark, folder))
    stored_book = write_book(
        rekeyed_book, output or create_work_folder(spark, "renumbered")
    )
    keys = [table.key for table in (REPAYMENTS, LOANS, CUSTOMERS)]
    return stored_book.select(REPAYMENTS, SEQ, *keys).toDF(
        SEQ, *(f"new_{key}" for key in keys)
    )
