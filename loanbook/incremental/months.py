"""Monthly collections, restated for late-arriving payments.

The stored `months` table has one row per month: its current totals, `opening` (totals from the
extract alone) and `restatements` (one entry per delivery that added payments to it). Each batch
recomputes only the affected months from their opening totals. The `payers` table lists the loans
that paid in each month of the extract, so batches never need to read the extract's payments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import (
    get_delivery_date,
    format_month_index,
    to_month_index,
)
from loanbook.functions.numbers import as_double, total
from loanbook.incremental.payments import PaymentLedger
from loanbook.operators.groups import union_by_name
from loanbook.operators.reshape import make_struct
from loanbook.quality.audit import is_kept
from loanbook.sources.scratch import stash

TOTAL_TYPE = "decimal(38,2)"
UNDATED_MONTH = -1
"""Sentinel for a null month in join keys."""


class MonthlyCollections(PaymentLedger):
    """A payment ledger that also maintains each month's collections and paying loan count."""

    lookups = {**PaymentLedger.lookups, "payers": "loan_id"}

    def start(self) -> None:
        super().start()
        by_loan_month = _with_month(self.extract()).groupBy("loan_id", "month")
        payers_df = self.store.replace(
            "payers", by_loan_month.agg(F.sum("amount_paid").alias("paid")), "month"
        )
        opening_df = (
            payers_df.groupBy("month")
            .agg(F.sum("paid").alias("amount"), F.count("*").alias("loans"))
            .withColumns(
                {"delivery_date": F.lit(None).cast("date"), "payments": F.lit(0)}
            )
        )
        self.store.replace("months", _aggregate_monthly_increments(opening_df))

    def apply(self, messages_df: DataFrame) -> None:
        changed_df = union_by_name(self.merge(messages_df)).filter(is_kept())
        affected_months_df = stash(_with_month(changed_df).select("month").distinct())
        is_affected = _build_month_filter(affected_months_df)
        delivered_df = self.payments().withColumn("delivery_date", get_delivery_date())
        required_cols = ("loan_id", "month", "delivery_date", "amount_paid")
        added_df = stash(
            _with_month(delivered_df).filter(is_affected).select(*required_cols)
        )

        opening_df = (
            self.store.read("months").filter(is_affected).select("month", "opening.*")
        )
        amounts_df = added_df.groupBy("month", "delivery_date").agg(
            F.count("*").alias("payments"), F.sum("amount_paid").alias("amount")
        )
        payer_counts_df = _count_new_paying_loans(
            added_df, self.store.lookup("payers", added_df).filter(is_affected)
        )
        # Include every affected month so that one whose only payment was removed is also rewritten.
        increments_df = union_by_name(
            [opening_df, amounts_df, payer_counts_df, affected_months_df]
        )
        self.store.upsert(
            "months", ["month"], _aggregate_monthly_increments(increments_df)
        )

    def months(self) -> DataFrame:
        """Return the current amount collected and distinct paying loan count for each month."""
        current_df = self.store.read("months").filter(F.col("loans_touched") > 0)
        return current_df.select(
            "collection_month", as_double("total_collected"), "loans_touched"
        )

    def result(self) -> DataFrame:
        """Return one row for each delivery and each month it added payments to."""
        restatements_df = self.store.read("months").select(
            "collection_month", F.inline("restatements")
        )
        return restatements_df.select(
            "delivery_date", *restatements_df.drop("delivery_date").columns
        )


def _with_month(payments_df: DataFrame) -> DataFrame:
    return payments_df.withColumn("month", to_month_index("payment_date"))


def _build_month_filter(months_df: DataFrame) -> Column:
    """Build a `month` predicate that can be pushed down to the scan.

    Collecting to the driver is safe because there is at most one row per calendar month.
    """
    months = [month for (month,) in months_df.collect()]
    in_months = F.col("month").isin([month for month in months if month is not None])
    return in_months | F.col("month").isNull() if None in months else in_months


def _count_new_paying_loans(added_df: DataFrame, payers_df: DataFrame) -> DataFrame:
    """Count, per month and delivery, the loans with no previous payment in that month."""
    key_cols = [
        F.col("loan_id"),
        F.coalesce("month", F.lit(UNDATED_MONTH)).alias("period"),
    ]
    first_deliveries_df = added_df.groupBy(*key_cols).agg(
        F.min("month").alias("month"), F.min("delivery_date").alias("delivery_date")
    )
    known_payers_df = payers_df.select(*key_cols, F.lit(True).alias("known"))
    return (
        first_deliveries_df.join(known_payers_df, ["loan_id", "period"], "left")
        .groupBy("month", "delivery_date")
        .agg(F.count_if(F.col("known").isNull()).alias("loans"))
    )


def _aggregate_monthly_increments(increments_df: DataFrame) -> DataFrame:
    """Aggregate increments into one row per month. Extract increments have a null delivery date."""
    day = F.col("delivery_date")
    amount = F.col("amount")
    loans = F.col("loans")
    cumulative_window = Window.partitionBy("month").orderBy(day)
    restatement = make_struct(
        delivery_date=day,
        added_payments=F.col("payments"),
        added_amount=amount.cast("double"),
        total_collected=F.sum(amount).over(cumulative_window).cast("double"),
        loans_touched=F.sum(loans).over(cumulative_window),
    )
    opening = make_struct(
        amount=total(amount, where=day.isNull()).cast(TOTAL_TYPE),
        loans=total(loans, where=day.isNull()),
    )
    return (
        increments_df.groupBy("month", day)
        .agg(*(total(name).alias(name) for name in ("payments", "amount", "loans")))
        .withColumn("restatement", F.when(day.isNotNull(), restatement))
        .groupBy("month")
        .agg(
            format_month_index(F.col("month")).alias("collection_month"),
            F.sum(amount).cast(TOTAL_TYPE).alias("total_collected"),
            F.sum(loans).alias("loans_touched"),
            opening.alias("opening"),
            F.sort_array(F.collect_list("restatement")).alias("restatements"),
        )
    )
