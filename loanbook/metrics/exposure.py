"""Exposure metrics by loan, borrower and cohort."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions import risk
from loanbook.functions.dates import subtract_days, format_month_index, to_month_index
from loanbook.functions.numbers import as_double, percent, total
from loanbook.functions.risk import is_active, is_overdue, is_severely_delinquent
from loanbook.metrics.portfolio import (
    DELINQUENCY_STATE_COLUMNS,
    active_loans,
    with_repaid,
)
from loanbook.operators.groups import top_n_per_group
from loanbook.operators.ordering import assign_range_blocks, with_preceding_aggregates
from loanbook.schemas import CUSTOMERS, LOANS, SEQ


def loan_facts(book: Book) -> DataFrame:
    """Return every loan with its customer attributes and repayment totals."""
    columns = (
        SEQ,
        "loan_id",
        "customer_id",
        "segment",
        "state",
        "loan_type",
        "loan_status",
        "principal_amount",
    )
    return with_repaid(book, book.select(LOANS, *columns)).select(
        *columns,
        "payments",
        as_double("total_repaid"),
        "last_payment_date",
        percent(F.col("total_repaid"), F.col("principal_amount")).alias("recovery_pct"),
    )


def customer_exposure(book: Book) -> DataFrame:
    """Return principal, exposure and repayment totals per customer, zero if they have no loans."""
    loans = book.select(
        LOANS, "loan_id", "customer_id", "principal_amount", *DELINQUENCY_STATE_COLUMNS
    )
    aggregates = {
        "loans": F.count("*"),
        "total_principal": total("principal_amount").cast("double"),
        "active_exposure": total("principal_amount", where=is_active()).cast("double"),
        "overdue_exposure": total("principal_amount", where=is_overdue()).cast(
            "double"
        ),
        "worst_dpd": F.max(F.when(is_active(), F.col("days_past_due"))),
        "total_repaid": total("total_repaid").cast("double"),
        "last_payment_date": F.max("last_payment_date"),
    }
    customer_totals = (
        with_repaid(book, loans)
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        book.select(CUSTOMERS, "customer_id", "segment", "state")
        .filter(F.col("customer_id").isNotNull())
        .join(customer_totals, "customer_id", "left")
        .fillna(
            0,
            [
                name
                for name in aggregates
                if name not in ("worst_dpd", "last_payment_date")
            ],
        )
    )


def exposure_concentration(book: Book) -> DataFrame:
    """Rank borrowers with active exposure, largest first, and compute their cumulative share."""
    exposure = F.col("active_exposure")
    order_by = [-exposure, "customer_id"]
    borrowers = assign_range_blocks(
        active_loans(book, "customer_id", "principal_amount")
        .groupBy("customer_id")
        .agg(F.sum("principal_amount").alias("active_exposure"))
        .filter(exposure > 0),
        order_by,
    )
    total_exposure = borrowers.agg(F.sum(exposure)).scalar()
    return with_preceding_aggregates(
        borrowers, [], order_by, sums={"ahead": F.lit(1), "held": exposure}
    ).select(
        "customer_id",
        (F.col("ahead") + 1).alias("position"),
        as_double("active_exposure"),
        percent(exposure, total_exposure).alias("share_pct"),
        percent(F.col("held") + exposure, total_exposure).alias("cumulative_share_pct"),
    )


def collections_worklist(book: Book, top_n: int = 50) -> DataFrame:
    """Return the `top_n` severely delinquent loans per state, ranked by unpaid principal."""
    loans = active_loans(
        book, "loan_id", "customer_id", "segment", "state", "principal_amount"
    )
    candidates = with_repaid(
        book, loans.filter(is_severely_delinquent() & F.col("loan_id").isNotNull())
    )
    unpaid = F.greatest(F.col("principal_amount") - F.col("total_repaid"), F.lit(0))
    order_by = [F.desc("unpaid"), F.desc("days_past_due"), "loan_id"]
    top_loans = top_n_per_group(
        candidates.withColumn("unpaid", unpaid), ["state"], order_by, top_n
    )
    return top_loans.select(
        "state",
        "position",
        "loan_id",
        "customer_id",
        "segment",
        "days_past_due",
        as_double("unpaid"),
        "last_payment_date",
    )


def cross_default_watchlist(book: Book) -> DataFrame:
    """Return active, non-defaulted loans whose borrower has defaulted on another loan.

    A loan counts as defaulted if it is severely delinquent or written off.
    """
    columns = (SEQ, "loan_id", "customer_id", "principal_amount", "days_past_due")
    loans = book.select(LOANS, *columns, "loan_status")
    defaulters = (
        loans.filter(
            is_severely_delinquent() | (F.col("loan_status") == risk.WRITTEN_OFF)
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("defaulted_loans"),
            F.sum("principal_amount").cast("double").alias("defaulted_principal"),
        )
    )
    performing = loans.filter(is_active() & ~risk.has_defaulted())
    watchlist = book.source.link(LOANS).join(performing, defaulters)
    return watchlist.select(*columns, "defaulted_loans", "defaulted_principal")


def status_check(book: Book, as_of: date = risk.AS_OF_DATE) -> DataFrame:
    """Check each loan's stored status against the write-off rule and add its arrears start date."""
    dpd = F.col("days_past_due")
    derived_status = risk.derive_loan_status()
    return book.select(
        LOANS, SEQ, "loan_id", "days_past_due", "loan_status"
    ).withColumns(
        {
            "derived_status": derived_status,
            "status_differs": ~derived_status.eqNullSafe(F.col("loan_status")),
            "overdue_since": F.when(dpd > 0, subtract_days(as_of, dpd)),
        }
    )


def vintage_delinquency(book: Book) -> DataFrame:
    """Return current delinquency and write-off metrics by disbursement month."""
    loan_count = F.count("*")
    active_count = F.count_if(is_active())
    overdue_count = F.count_if(is_overdue())
    written_off_count = F.count_if(F.col("loan_status") == risk.WRITTEN_OFF)
    return (
        book.select(
            LOANS, "disbursement_date", "principal_amount", *DELINQUENCY_STATE_COLUMNS
        )
        .groupBy(to_month_index("disbursement_date").alias("cohort"))
        .agg(
            loan_count.alias("loans"),
            total("principal_amount").cast("double").alias("total_principal"),
            active_count.alias("active_loans"),
            written_off_count.alias("written_off_loans"),
            overdue_count.alias("delinquent_loans"),
            F.count_if(is_severely_delinquent()).alias("loans_90plus"),
            percent(overdue_count, active_count).alias("delinquency_rate_pct"),
            percent(written_off_count, loan_count).alias("write_off_rate_pct"),
        )
        .withColumn("cohort", format_month_index(F.col("cohort")))
    )
