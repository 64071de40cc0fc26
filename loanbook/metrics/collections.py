"""Collections metrics by month, payment method, cohort and loan."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import (
    format_month_index,
    date_to_month_index,
    to_month_index,
)
from loanbook.functions.numbers import as_double, null_to_zero, percent, total
from loanbook.functions.risk import REPORTING_MONTH
from loanbook.functions.text import fold_ascii
from loanbook.operators.ordering import split_hot_groups, with_preceding_aggregates
from loanbook.schemas import LOANS, REPAYMENTS, SEQ

# The payment methods in use.
PAYMENT_METHODS = ("NACH", "UPI", "Cheque", "Cash", "NEFT")


def collected_by_month(book: Book, *dimensions: str) -> DataFrame:
    """Apply `sum_by_month` to all payments in the book."""
    payments = book.select(REPAYMENTS, *dimensions, "payment_date", "amount_paid")
    return sum_by_month(payments, *dimensions)


def sum_by_month(payments: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return `(*group_cols, month, collected)`, where `month` is a month index. Keeps null keys.

    The month is computed as an aggregate to block predicate pushdown, so downstream filters run
    on the few aggregated rows instead of reparsing every payment date several times.
    """
    return (
        payments.groupBy(*group_cols, to_month_index("payment_date").alias("_month"))
        .agg(
            to_month_index(F.max("payment_date")).alias("month"),
            F.sum("amount_paid").alias("collected"),
        )
        .drop("_month")
    )


def collections_trend(book: Book, dimension: str = "segment") -> DataFrame:
    """Return monthly collections with growth, a trailing three-month total and a running total.

    The windows use range frames over calendar months, so a month without payments counts as zero.
    """

    def sum_collected(start: int, end: int) -> Column:
        window = Window.partitionBy(dimension).orderBy("month").rangeBetween(start, end)
        return null_to_zero(F.sum("collected").over(window))

    previous = sum_collected(-1, -1)
    return (
        collected_by_month(book, dimension)
        .dropna()
        .select(
            dimension,
            "month",
            F.col("collected").cast("double").alias("total_collected"),
            previous.cast("double").alias("previous_collected"),
            percent(F.col("collected") - previous, previous).alias("growth_pct"),
            sum_collected(-2, 0).cast("double").alias("trailing_3_months"),
            sum_collected(Window.unboundedPreceding, 0)
            .cast("double")
            .alias("collected_to_date"),
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def payment_method_mix(book: Book) -> DataFrame:
    """Pivot monthly collections by payment method, ignoring surrounding spaces and ASCII case."""
    method = fold_ascii(F.col("payment_method"))
    is_known_method = method.isin([name.upper() for name in PAYMENT_METHODS])
    conditions = {
        **{name.lower(): method == name.upper() for name in PAYMENT_METHODS},
        "other": ~is_known_method.eqNullSafe(True),
        "total_collected": None,
    }
    return (
        collected_by_month(book, "payment_method")
        .groupBy(format_month_index(F.col("month")).alias("month"))
        .agg(
            *(
                total("collected", cond).cast("double").alias(n)
                for n, cond in conditions.items()
            )
        )
    )


def loan_statements(book: Book) -> DataFrame:
    """Number each loan's payments by date, nulls last, and add a running total."""
    payment_date = F.col("payment_date")
    amount = F.col("amount_paid")
    order_by = [payment_date.isNull(), payment_date, F.col(SEQ)]
    columns = (SEQ, "loan_id", "payment_date", "amount_paid")
    payments = split_hot_groups(
        book.select(REPAYMENTS, *columns, "principal_amount"),
        book.source.link(REPAYMENTS).hot_keys,
        order_by,
    )
    statements = with_preceding_aggregates(
        payments,
        ["loan_id"],
        order_by,
        sums={"earlier": F.lit(1), "paid_earlier": amount},
        lasts={"previous_day": payment_date},
    )
    cumulative_paid = F.col("paid_earlier") + amount
    return statements.select(
        *columns,
        (F.col("earlier") + 1).alias("payment_no"),
        cumulative_paid.cast("double").alias("cumulative_paid"),
        (F.col("principal_amount") - cumulative_paid)
        .cast("double")
        .alias("principal_left"),
        F.datediff(payment_date, "previous_day").alias("days_since_previous"),
    )


def recovery_curves(book: Book, through: date = REPORTING_MONTH) -> DataFrame:
    """Return the share of principal recovered per cohort and months on book, up to `through`."""
    last_month = date_to_month_index(through)
    cohort = F.col("cohort")
    payment_month = F.col("month")
    cohort_spine = (
        book.select(LOANS, "disbursement_date", "principal_amount")
        .groupBy(to_month_index("disbursement_date").alias("cohort"))
        .agg(F.sum("principal_amount").alias("cohort_principal"))
        .filter(cohort <= last_month)
        .withColumn(
            "months_on_book", F.explode(F.sequence(F.lit(0), last_month - cohort))
        )
    )
    payments = book.select(
        REPAYMENTS, "disbursement_date", "payment_date", "amount_paid"
    )
    collections = (
        sum_by_month(payments, to_month_index("disbursement_date").alias("cohort"))
        .filter(payment_month <= last_month)
        .groupBy(
            "cohort",
            F.greatest(payment_month - cohort, F.lit(0)).alias("months_on_book"),
        )
        .agg(F.sum("collected").alias("collected"))
    )
    running_total = F.sum("collected").over(
        Window.partitionBy("cohort").orderBy("months_on_book")
    )
    return (
        cohort_spine.join(collections, ["cohort", "months_on_book"], "left")
        .withColumn("collected", null_to_zero("collected"))
        .select(
            "cohort",
            "months_on_book",
            as_double("cohort_principal"),
            as_double("collected"),
            running_total.cast("double").alias("cumulative_collected"),
            percent(running_total, F.col("cohort_principal")).alias("recovery_pct"),
        )
        .withColumn("cohort", format_month_index(cohort))
    )
