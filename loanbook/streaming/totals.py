"""Streaming aggregates. Each batch adds its new rows and retracts the rows they replace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import get_delivery_date, parse_day
from loanbook.functions.numbers import as_double, percent
from loanbook.functions.risk import dpd_bucket, is_active
from loanbook.incremental.loans import LoanTable
from loanbook.incremental.maintained import (
    TOTALS,
    IncrementalTable,
    insert_new_messages,
    update_totals,
)
from loanbook.incremental.payments import FeedPayments, join_stored_loans
from loanbook.incremental.timeline import KPI_COLUMNS
from loanbook.metrics.portfolio import fill_missing_buckets, percent_of_total
from loanbook.quality.audit import is_kept
from loanbook.schemas import LOANS


def _one_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


class BucketExposure(LoanTable):
    """Loan count and exposure for each of the five delinquency buckets.

    An updated loan is subtracted from its old bucket and added to its new one. Every batch
    overwrites the `buckets` table with the five result rows.
    """

    columns = KPI_COLUMNS

    def start(self) -> None:
        super().start()
        self._publish(self.store.read("loans"))

    def apply(self, messages: DataFrame) -> None:
        self._publish(*self.merge(messages))

    def result(self) -> DataFrame:
        return self.store.read("buckets")

    def _publish(self, *added_and_removed: DataFrame) -> None:
        totals = update_totals(
            self.store, ["dpd_bucket"], *map(self._counted, added_and_removed)
        )
        buckets = (
            fill_missing_buckets(totals)
            .withColumn("pct_of_portfolio", percent_of_total("loan_count"))
            .orderBy("position")
            .select(
                "dpd_bucket",
                "loan_count",
                as_double("total_exposure"),
                "pct_of_portfolio",
            )
        )
        self.store.replace("buckets", buckets)

    @staticmethod
    def _counted(loans: DataFrame) -> DataFrame:
        return loans.filter(is_active() & ~F.col("is_deleted")).select(
            dpd_bucket().alias("dpd_bucket"),
            F.lit(1).alias("loan_count"),
            F.col("principal_amount").alias("total_exposure"),
        )


class DailyCollections(FeedPayments):
    """Collections aggregated by segment and payment date, regardless of delivery date."""

    loan_columns = ("segment",)

    def apply(self, messages: DataFrame) -> None:
        changes = map(self._counted, self.merge(messages))
        update_totals(self.store, ["payment_date", "segment"], *changes)

    @staticmethod
    def _counted(payments: DataFrame) -> DataFrame:
        return payments.filter(is_kept()).select(
            "payment_date",
            "segment",
            F.lit(1).alias("payments"),
            F.col("amount_paid").alias("total_collected"),
            _one_if(get_delivery_date() > F.col("payment_date")).alias("late_payments"),
        )

    def result(self) -> DataFrame:
        totals = self.store.read(TOTALS).filter(F.col("payments") > 0)
        return totals.withColumn(
            "total_collected", F.col("total_collected").cast("double")
        )


class QualityMonitor(IncrementalTable):
    """Sliding-window defect counts over the deduplicated messages of the payment feed."""

    lookups = {"loans": "loan_id"}

    def __init__(
        self, book: Book, folder: str, length: str = "6 hours", slide: str = "1 hour"
    ):
        self.book = book
        self.length = length
        self.slide = slide
        super().__init__(book.spark, folder)

    def start(self) -> None:
        self.store.replace("loans", self.book.select(LOANS, "loan_id"))

    def apply(self, messages: DataFrame) -> None:
        projected_messages = messages.drop("transaction_id", "payment_method")
        new_messages = insert_new_messages(self.store, "messages", projected_messages)
        defect_checks = {
            "orphans": ~F.col("has_loan"),
            "null_amounts": F.col("amount_paid").isNull(),
            "negative_amounts": F.col("amount_paid") < 0,
            "invalid_dates": parse_day(F.col("payment_date")).isNull(),
        }
        windowed_flags = (
            join_stored_loans(new_messages, new_messages, self.store)
            .select(
                "sent_at",
                *(
                    _one_if(condition).alias(name)
                    for name, condition in defect_checks.items()
                ),
            )
            .select(
                F.window("sent_at", self.length, self.slide).start.alias(
                    "window_start"
                ),
                F.lit(1).alias("messages"),
                *defect_checks,
                F.greatest(*defect_checks).alias("defective"),
            )
        )
        update_totals(self.store, ["window_start"], windowed_flags)

    def result(self) -> DataFrame:
        defect_pct = percent(F.col("defective"), F.col("messages"))
        return (
            self.store.read(TOTALS)
            .withColumn("defect_pct", defect_pct)
            .drop("defective")
        )
