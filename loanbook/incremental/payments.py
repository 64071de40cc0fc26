"""Incremental cleaning of the payment feed, using the same rules as the extract.

Messages are deduplicated by transaction id, keeping the lowest `message_id` even if it is invalid.
They can arrive out of order, so a stored payment may be replaced or retracted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import get_delivery_date
from loanbook.incremental.maintained import IncrementalTable, get_rows_to_upsert
from loanbook.operators.groups import union_by_name
from loanbook.operators.joins import ParentChildJoin, filter_by_keys
from loanbook.operators.reshape import explode_to_rows
from loanbook.quality.audit import REMOVED_BY, is_kept
from loanbook.quality.cleaning import (
    PAYMENT_RULES,
    REMOVALS,
    CleanedBook,
    build_cleaned_columns,
)
from loanbook.schemas import LOANS, REPAYMENTS
from loanbook.sources.store import Store

REMOVAL_RULES = REMOVALS[REPAYMENTS]
KEY = REPAYMENTS.key
REPAIRED_COLUMNS = [rule.column for rule in PAYMENT_RULES]


def join_stored_loans(df: DataFrame, messages: DataFrame, store: Store) -> DataFrame:
    """Left join `df`, a subset of `messages`, to the stored `loans` and add a `has_loan` flag."""
    loan_join = ParentChildJoin(
        "loan_id", messages, store.read("loans"), spread_by=["message_id"]
    )
    loans = store.lookup("loans", messages).withColumn("has_loan", F.lit(True))
    joined = loan_join.join(df, loans, "left")
    return joined.fillna({"has_loan": False})


def _removal_reason() -> Column:
    """Build the `removed_by` column for deduplicated transactions. Requires `has_loan`."""
    return (
        F.when(~F.col("has_loan").eqNullSafe(True), REMOVAL_RULES.orphan)
        .when(F.col("amount_paid").isNull(), REMOVAL_RULES.null_money)
        .alias(REMOVED_BY)
    )


class FeedPayments(IncrementalTable):
    """Valid payments from the feed, deduplicated by transaction id."""

    lookups = {"extract": KEY, "feed": KEY, "loans": "loan_id"}

    loan_columns: tuple[str, ...] = ()
    """Loan or customer columns to store with each payment."""

    def __init__(self, book: Book, folder: str):
        self.book = book
        super().__init__(book.spark, folder)

    def start(self) -> None:
        self.store.replace(
            "loans", self.book.select(LOANS, "loan_id", *self.loan_columns)
        )

    def apply(self, messages: DataFrame) -> None:
        self.merge(messages)

    def merge(self, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert the messages. Return the upserted rows and the rows they replaced."""
        ids = messages.select(KEY)
        stored_tables = (name for name in ("extract", "feed") if name in self.store)
        existing = {name: self.store.lookup(name, messages) for name in stored_tables}
        # Extract rows have a null message id, which sorts first, so they are never replaced.
        existing_keys = union_by_name(
            [ids.limit(0), *(df.select(KEY, "message_id") for df in existing.values())]
        )
        to_upsert = get_rows_to_upsert(messages, existing_keys, KEY, ["message_id"])
        validated = join_stored_loans(to_upsert, messages, self.store).select(
            "message_id",
            "sent_at",
            *build_cleaned_columns(REPAYMENTS, PAYMENT_RULES, REPAYMENTS.fields),
            *self.loan_columns,
            _removal_reason(),
            F.struct(*REPAIRED_COLUMNS).alias("as_sent"),
        )
        upserted = self.store.upsert("feed", [KEY], validated)
        return upserted, filter_by_keys(
            existing.get("feed", upserted.limit(0)), upserted.select(KEY)
        )

    def payments(self) -> DataFrame:
        """Return the clean payments from the feed."""
        return self.store.read("feed").filter(is_kept()).drop(REMOVED_BY, "as_sent")

    def result(self) -> DataFrame:
        return self.payments()

    def quarantine(self) -> DataFrame:
        """Return orphaned and null-amount messages with their raw values and the failed `rule`."""
        return (
            self.store.read("feed")
            .filter(~is_kept())
            .withColumns({name: F.col("as_sent")[name] for name in REPAIRED_COLUMNS})
            .select(
                "message_id",
                "sent_at",
                *REPAYMENTS.fields,
                F.col(REMOVED_BY).alias("rule"),
            )
        )


class PaymentLedger(FeedPayments):
    """The clean extract, written once, plus new transactions from the feed.

    Ids of rows removed by cleaning stay stored, so later messages with those ids are duplicates.
    """

    book: CleanedBook

    def start(self) -> None:
        super().start()
        deduplicated = self.book.mark_orphans(
            REPAYMENTS, self.book.first_rows(REPAYMENTS), "is_orphan"
        )
        flagged = deduplicated.withColumn("has_loan", ~F.col("is_orphan"))
        columns = build_cleaned_columns(REPAYMENTS, PAYMENT_RULES, REPAYMENTS.fields)
        null_message_id = F.lit(None).cast("bigint").alias("message_id")
        self.store.replace(
            "extract", flagged.select(*columns, null_message_id, _removal_reason())
        )

    def merge(self, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
        upserted, replaced = super().merge(messages)
        self.store.append("log", _build_batch_audit_log(messages, upserted))
        return upserted, replaced

    def extract(self) -> DataFrame:
        """Return the clean payments from the extract."""
        return self.store.read("extract").filter(is_kept()).drop(REMOVED_BY)

    def result(self) -> DataFrame:
        feed_dfs = [self.payments()] if "feed" in self.store else []
        return union_by_name([self.extract(), *feed_dfs]).select(
            *REPAYMENTS.fields, "message_id"
        )

    def log(self) -> DataFrame:
        """Return the number of messages affected by each of the five rules, per delivery batch."""
        return self.store.read("log")


def _build_batch_audit_log(messages: DataFrame, upserted: DataFrame) -> DataFrame:
    """Count the rows each rule affected in a batch. Messages not upserted count as duplicates."""
    is_upserted = F.col("message_id").isNotNull()
    counts = {
        REMOVAL_RULES.duplicate: F.count("day") - F.count_if(is_upserted),
        REMOVAL_RULES.orphan: F.count_if(F.col(REMOVED_BY) == REMOVAL_RULES.orphan),
        REMOVAL_RULES.null_money: F.count_if(
            F.col(REMOVED_BY) == REMOVAL_RULES.null_money
        ),
    }
    for rule in PAYMENT_RULES:
        is_affected = rule.hits(F.col("as_sent")[rule.column])
        counts[rule.name] = F.count_if(is_upserted & is_kept() & is_affected)
    return union_by_name(
        [upserted, messages.select(get_delivery_date().alias("day"))]
    ).agg(
        F.min("day").alias("first_delivery"),
        F.max("day").alias("last_delivery"),
        explode_to_rows(
            {"rule": rule, "rows_affected": count} for rule, count in counts.items()
        ),
    )
