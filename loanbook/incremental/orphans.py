"""Quarantine orphan payments until their parent loan arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.joins import ParentChildJoin
from loanbook.quality.anomalies import orphan_rows
from loanbook.quality.cleaning import PAYMENT_RULES, CleanedBook, build_cleaned_columns
from loanbook.schemas import LOANS, REPAYMENTS, SEQ
from loanbook.sources.scratch import stash
from loanbook.sources.store import Store


class OrphanQuarantine:
    """Stores the extract's orphan payments in `folder` on first use and tracks their release."""

    def __init__(self, book: CleanedBook, folder: str):
        self.book = book
        self.store = Store(book.spark, folder)
        if "waiting" not in self.store:
            with self.store.batch():
                orphans_df = orphan_rows(book, REPAYMENTS)
                self.store.replace("waiting", orphans_df.select(REPAYMENTS.columns))

    def waiting(self) -> DataFrame:
        """Return the raw payments that are still quarantined."""
        return self.store.read("waiting")

    def release(self, loans_df: DataFrame) -> DataFrame:
        """Clean and release quarantined payments matching `loans_df`. Return all released so far.

        `cause` indicates whether the loan was invalid in the extract or is new. A payment is
        removed from quarantine in the batch that releases it, so it is never released twice. The
        same batch re-quarantines, in raw form, any payment whose loan is no longer in `loans_df`.
        """
        extracted_df = self.book.source[LOANS].select(
            "loan_id", F.lit("loan_repaired").alias("cause")
        )
        causes_df = loans_df.select("loan_id").join(
            extracted_df.distinct(), "loan_id", "left"
        )
        causes_df = stash(causes_df.fillna({"cause": "loan_arrived"}))

        def join_causes(payments_df: DataFrame, how: str) -> DataFrame:
            return ParentChildJoin(
                "loan_id", payments_df, causes_df, spread_by=[SEQ]
            ).join(payments_df, causes_df, how)

        to_release_df = join_causes(
            self.waiting().filter(F.col("amount_paid").isNotNull()), "inner"
        )
        prev_released_df = (
            self.store.read("released")
            if "released" in self.store
            else to_release_df.limit(0)
        )
        requarantined_df = join_causes(prev_released_df, "left_anti").select(
            REPAYMENTS.columns
        )
        with self.store.batch():
            released_df = self.store.upsert(
                "released", [SEQ], to_release_df, instead_of=requarantined_df
            )
            self.store.upsert(
                "waiting", [SEQ], requarantined_df, instead_of=released_df
            )
        cleaned_cols = build_cleaned_columns(
            REPAYMENTS, PAYMENT_RULES, REPAYMENTS.columns
        )
        return self.store.read("released").select(*cleaned_cols, "cause")
