"""Core portfolio metrics: delinquency, recovery, days past due and collections.

Exposure is the sum of principal. Values are not rounded. Loans with a null segment or type are
included in overall metrics but excluded from the breakdown by that dimension.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import format_month_index, to_month_index
from loanbook.functions.numbers import (
    as_double,
    null_to_zero,
    percent,
    safe_divide,
    total,
)
from loanbook.functions.risk import BUCKETS, dpd_bucket, is_active, is_overdue
from loanbook.operators.ordering import sort_and_number_summary
from loanbook.operators.reshape import OVERALL, aggregate_with_overall, single_row_df
from loanbook.schemas import LOANS, REPAYMENTS

DELINQUENCY_STATE_COLUMNS = ("loan_status", "days_past_due")


def active_loans(book: Book, *columns: str) -> DataFrame:
    """Return active loans with the requested columns, loan status and days past due."""
    return book.select(LOANS, *columns, *DELINQUENCY_STATE_COLUMNS).filter(is_active())


def repaid_per_loan(payments: DataFrame) -> DataFrame:
    """Return the payment count, total repaid and latest payment date for each loan."""
    return payments.groupBy("loan_id").agg(
        F.count("*").alias("payments"),
        F.sum("amount_paid").alias("total_repaid"),
        F.max("payment_date").alias("last_payment_date"),
    )


def with_repaid(book: Book, loans: DataFrame) -> DataFrame:
    """Left join `repaid_per_loan` onto `loans`, filling missing counts and totals with zero.

    Aggregating before the join avoids double-counting principal. It also limits skew: a pooled
    loan with millions of payments is reduced to one row per task before the shuffle by loan.
    """
    repayment_totals = repaid_per_loan(
        book.payments_to_match("loan_id", "amount_paid", "payment_date")
    )
    zero_filled_columns = {
        name: null_to_zero(name) for name in ("payments", "total_repaid")
    }
    return loans.join(repayment_totals, "loan_id", "left").withColumns(
        zero_filled_columns
    )


def fill_missing_buckets(summary: DataFrame) -> DataFrame:
    """Expand a `dpd_bucket` summary to all five buckets, zero-fill nulls and add `position`."""
    buckets = single_row_df(summary.sparkSession, F.posexplode(F.lit(list(BUCKETS))))
    measures = summary.drop("dpd_bucket").columns
    return (
        buckets.select(
            (F.col("pos") + 1).alias("position"), F.col("col").alias("dpd_bucket")
        )
        .join(F.broadcast(summary), "dpd_bucket", "left")
        .select(
            "position",
            "dpd_bucket",
            *(null_to_zero(name).alias(name) for name in measures)
        )
    )


def percent_of_total(measure: str) -> Column:
    """Return each row's `measure` as a percentage of the total over all rows."""
    return percent(F.col(measure), F.sum(measure).over(Window.partitionBy()))


def exposure_measures() -> list[Column]:
    """Return aggregates for the non-null loan ID count and all rows' total and mean principal."""
    exposure = F.sum("principal_amount")
    return [
        F.count("loan_id").alias("loan_count"),
        exposure.cast("double").alias("total_exposure"),
        safe_divide(exposure, F.count("principal_amount")).alias("avg_loan_size"),
    ]


def delinquency_by_bucket(book: Book) -> DataFrame:
    """Summarize active loans by DPD bucket. Portfolio share is by loan count, not exposure."""
    summary = (
        active_loans(book, "loan_id", "principal_amount")
        .groupBy(dpd_bucket().alias("dpd_bucket"))
        .agg(*exposure_measures())
    )
    bucket_shares = fill_missing_buckets(summary).withColumn(
        "pct_of_portfolio", percent_of_total("loan_count")
    )
    return bucket_shares.orderBy("position")


def delinquency_by(book: Book, dimension: str = "segment") -> DataFrame:
    """Return the delinquency rate of active loans by `dimension`, highest first."""
    rates = (
        active_loans(book, "loan_id", dimension)
        .filter(F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(
            F.count("loan_id").alias("total_loans"),
            F.count_if(is_overdue()).alias("delinquent_loans"),
            percent(F.count_if(is_overdue()), F.count("loan_id")).alias(
                "delinquency_rate_pct"
            ),
        )
    )
    return sort_and_number_summary(
        rates, F.desc_nulls_last("delinquency_rate_pct"), dimension
    )


def recovery_rate(book: Book, dimension: str = "loan_type") -> DataFrame:
    """Return repayments as a percentage of principal for loans of any status. May exceed 100."""
    principal = total("principal_amount")
    repaid = total("total_repaid")
    return aggregate_with_overall(
        with_repaid(book, book.select(LOANS, "loan_id", dimension, "principal_amount")),
        dimension,
        principal.cast("double").alias("total_principal"),
        repaid.cast("double").alias("total_repaid"),
        percent(repaid, principal).alias("recovery_rate_pct"),
    )


def avg_dpd(book: Book, dimension: str = "loan_type") -> DataFrame:
    """Return mean days past due of active loans: overall at position 0, then highest first."""
    means = aggregate_with_overall(
        active_loans(book, dimension),
        dimension,
        F.avg("days_past_due").alias("avg_dpd"),
    )
    sort_keys = (F.col("scope") != OVERALL, F.desc_nulls_last("avg_dpd"), dimension)
    return sort_and_number_summary(means, *sort_keys).withColumn(
        "position", F.col("position") - 1
    )


def monthly_collections(book: Book) -> DataFrame:
    """Return the total collected in each month with payments. Undated payments sort first."""
    totals = (
        book.select(REPAYMENTS, "payment_date", "amount_paid")
        .groupBy(to_month_index("payment_date").alias("month"))
        .agg(F.sum("amount_paid").alias("total_collected"))
        .select(
            format_month_index(F.col("month")).alias("month"),
            as_double("total_collected"),
        )
    )
    return sort_and_number_summary(totals, "month")
