"""Report anomalies that cleaning exposes or does not catch, for manual review."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import date_literal, parse_day
from loanbook.functions.numbers import as_double, total
from loanbook.functions.risk import AS_OF_DATE
from loanbook.functions.text import fold_ascii
from loanbook.operators.groups import union_by_name, with_group_aggregates
from loanbook.operators.reshape import explode_to_rows
from loanbook.operators.skew import find_hot_keys
from loanbook.quality.cleaning import CleanedBook
from loanbook.schemas import LOANS, REPAYMENTS, SEQ, Table

DOUBLE_POSTING_KEYS = ("loan_id", "payment_date", "amount_paid", "payment_method")


def orphan_rows(book: CleanedBook, table: Table) -> DataFrame:
    """Return the first raw row per ID if its foreign key is null or matches no clean parent."""
    parent_keys = book.select(table.parent, table.parent.key)
    return book.source.link(table).join(
        book.first_rows(table), parent_keys, "left_anti"
    )


def orphan_keys(book: CleanedBook) -> DataFrame:
    """Return the unmatched foreign keys of loans and payments, each with its likely `cause`.

    The cause is `null_key`, `parent_removed` (dropped during cleaning), `near_match` (matches a
    clean ID when case and surrounding spaces are ignored) or `unknown`.
    """
    return union_by_name(
        _summarize_orphans(book, table) for table in (LOANS, REPAYMENTS)
    )


def _summarize_orphans(book: CleanedBook, table: Table) -> DataFrame:
    parent_key = table.parent.key
    match_flag = F.lit(True)
    clean_ids = book.select(table.parent, parent_key)
    raw_ids = (
        book.source[table.parent]
        .select(parent_key, match_flag.alias("extracted"))
        .distinct()
    )
    normalized_key = fold_ascii(F.col(parent_key))
    normalized_ids = clean_ids.select(
        normalized_key.alias("folded"), match_flag.alias("similar")
    ).distinct()
    cause = (
        F.when(F.col(parent_key).isNull(), "null_key")
        .when(F.col("extracted"), "parent_removed")
        .when(F.col("similar"), "near_match")
        .otherwise("unknown")
    )
    return (
        book.mark_orphans(table, book.first_rows(table), "is_orphan")
        .filter("is_orphan")
        .groupBy(parent_key)
        .agg(F.count("*").alias("orphan_rows"), total(table.money).alias("amount"))
        .join(raw_ids, parent_key, "left")
        .withColumn("folded", normalized_key)
        .join(normalized_ids, "folded", "left")
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(parent_key).alias("parent_id"),
            cause.alias("cause"),
            "orphan_rows",
            as_double("amount"),
        )
    )


def find_timeline_violations(book: Book, as_of: date = AS_OF_DATE) -> DataFrame:
    """Find loans before onboarding, payments before disbursement, and either after `as_of`."""
    as_of_date = date_literal(as_of)
    disbursement_date = F.col("disbursement_date")
    payment_date = F.col("payment_date")
    loan_gaps = {
        "loan_before_onboarding": F.datediff("onboarding_date", disbursement_date),
        "loan_in_future": F.datediff(disbursement_date, as_of_date),
    }
    payment_gaps = {
        "payment_before_disbursement": F.datediff(disbursement_date, payment_date),
        "payment_in_future": F.datediff(payment_date, as_of_date),
    }
    return union_by_name(
        [
            _find_date_violations(book, LOANS, loan_gaps),
            _find_date_violations(book, REPAYMENTS, payment_gaps),
        ]
    )


def _find_date_violations(
    book: Book, table: Table, date_gaps: dict[str, Column]
) -> DataFrame:
    checks = explode_to_rows(
        {"violation": name, "days_off": days} for name, days in date_gaps.items()
    )
    return (
        book.select(table, SEQ, table.key, table.date, table.parent.date)
        .select(SEQ, F.col(table.key).alias("record_id"), checks)
        .filter(F.col("days_off") > 0)
        .select("violation", SEQ, "record_id", "days_off")
    )


def find_suspected_double_postings(book: Book) -> DataFrame:
    """Find payments that duplicate an earlier one's loan, date, amount and method with a new ID."""
    source_payments = book.source[REPAYMENTS].withColumns(
        {
            "payment_date": parse_day(F.col("payment_date").cast("string")),
            "amount_paid": F.abs("amount_paid"),
        }
    )
    is_eligible = F.col("payment_date").isNotNull() & (F.col("amount_paid") > 0)
    payments_with_stats = with_group_aggregates(
        book.repayments.filter(is_eligible),
        find_hot_keys(source_payments, *DOUBLE_POSTING_KEYS),
        {
            "original_seq": F.min(SEQ),
            "original_transaction_id": F.min_by("transaction_id", SEQ),
            "group_size": F.count("*"),
        },
    )
    return payments_with_stats.filter(F.col(SEQ) != F.col("original_seq")).select(
        SEQ,
        "transaction_id",
        "loan_id",
        "payment_date",
        "amount_paid",
        "original_transaction_id",
        "group_size",
    )
