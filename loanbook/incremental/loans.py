"""The loan table, maintained from the loan system's change data capture (CDC) feed.

Each message contains a full loan row or deletes the loan. For each loan, the latest accepted
message by `changed_at`, then `message_id`, takes precedence regardless of arrival order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.incremental.maintained import (
    IncrementalTable,
    deduplicate_messages,
    get_rows_to_upsert,
)
from loanbook.operators.groups import keep_first
from loanbook.operators.joins import ParentChildJoin, filter_by_keys
from loanbook.quality.cleaning import (
    CleanedBook,
    build_loan_rules,
    build_cleaned_columns,
)
from loanbook.quality.rules import FillValueProvider, no_fill
from loanbook.schemas import CUSTOMERS, LOANS
from loanbook.session import run_concurrently
from loanbook.sources.scratch import stash


def latest_first_order() -> list[Column]:
    """Return the newest-first event sort order. Extract rows have no timestamp and sort last."""
    return [F.desc_nulls_last("changed_at"), F.desc_nulls_last("message_id")]


def get_customer_ids(book: Book) -> DataFrame:
    """Return the customer ids that a message may reference."""
    return book.select(CUSTOMERS, "customer_id")


def validate_updates(updates_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Deduplicate the raw messages and add `refusal`: the rejection reason, or null if valid."""
    customer_join = ParentChildJoin(
        "customer_id", updates_df, customers_df, spread_by=["message_id"]
    )
    known_customers_df = customers_df.withColumn("known", F.lit(True))
    joined_df = customer_join.join(
        deduplicate_messages(updates_df), known_customers_df, "left"
    )
    rejection_reason = (
        F.when(F.col("loan_id").isNull(), "null_loan_id")
        .when(F.col("is_deleted"), None)
        .when(F.col("known").isNull(), "unknown_customer")
        .when(F.col("principal_amount").isNull(), "null_principal_amount")
    )
    return joined_df.select(*updates_df.columns, rejection_reason.alias("refusal"))


def build_initial_events(book: Book, columns: Sequence[str]) -> DataFrame:
    """Return the extract's loans with the same schema as `build_accepted_events`."""
    return (
        book.select(LOANS, "loan_id", *columns)
        .filter(F.col("loan_id").isNotNull())
        .withColumns(
            {
                "changed_at": F.lit(None).cast("timestamp_ntz"),
                "message_id": F.lit(None).cast("bigint"),
                "is_deleted": F.lit(False),
            }
        )
    )


def build_accepted_events(
    validated_df: DataFrame,
    columns: Sequence[str],
    median_tenor: FillValueProvider = no_fill,
) -> DataFrame:
    """Return the accepted messages, cleaning loan `columns` with the same rules as the extract."""
    return validated_df.filter(F.col("refusal").isNull()).select(
        "loan_id",
        *build_cleaned_columns(LOANS, build_loan_rules(median_tenor), columns),
        "changed_at",
        "message_id",
        F.col("is_deleted").eqNullSafe(True).alias("is_deleted"),
    )


def get_upserted_loan_ids(book: Book, updates_df: DataFrame) -> DataFrame:
    """Return the ids of loans whose latest accepted message is not a delete."""
    events_df = build_accepted_events(
        validate_updates(updates_df, get_customer_ids(book)), []
    )
    latest_df = keep_first(events_df, ["loan_id"], latest_first_order())
    return latest_df.filter(~F.col("is_deleted")).select("loan_id")


class LoanTable(IncrementalTable):
    """The current row of every loan.

    Each batch writes only the loans it changes. Deleted loans are kept as tombstones so that an
    older, late-arriving message cannot restore them.
    """

    lookups = {"loans": "loan_id", "customers": "customer_id"}
    columns: Sequence[str] = LOANS.fields[1:]

    def __init__(self, book: CleanedBook, folder: str):
        self.book = book
        super().__init__(book.spark, folder)

    def start(self) -> None:
        run_concurrently(
            self.spark,
            lambda: self.store.replace(
                "loans", build_initial_events(self.book, self.columns)
            ),
            lambda: self.store.replace("customers", get_customer_ids(self.book)),
        )
        if "tenor_months" in self.columns:
            self.store.notes["median_tenor"] = self.book.median_tenor()

    def apply(self, messages_df: DataFrame) -> None:
        self.merge(messages_df)

    def merge(self, messages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply the messages and return the upserted rows and the rows they replaced."""
        return self.merge_screened(self.screen(messages_df))

    def screen(self, messages_df: DataFrame) -> DataFrame:
        """Run `validate_updates` against the stored customers."""
        return stash(
            validate_updates(messages_df, self.store.lookup("customers", messages_df))
        )

    def merge_screened(self, validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like `merge`, but for messages already validated by `screen`."""
        rejected_df = validated_df.filter(F.col("refusal").isNotNull())
        events_df = build_accepted_events(
            validated_df, self.columns, lambda: self.store.notes["median_tenor"]
        )
        existing_df = self.store.lookup("loans", validated_df)
        upserts_df = get_rows_to_upsert(
            events_df, existing_df, "loan_id", latest_first_order()
        )
        written_df, _ = run_concurrently(
            self.spark,
            partial(self.store.upsert, "loans", ["loan_id"], upserts_df),
            partial(self.store.append, "refused", rejected_df),
        )
        return written_df, filter_by_keys(existing_df, written_df.select("loan_id"))

    def result(self) -> DataFrame:
        return (
            self.store.read("loans")
            .filter(~F.col("is_deleted"))
            .select(
                "loan_id", *self.columns, F.col("message_id").alias("last_message_id")
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected messages, with the rejection reason in `refusal`."""
        return deduplicate_messages(self.store.read("refused"))
