"""Repayment schedules and metrics that compare payments with amounts due.

A schedule consists of equal, interest-free monthly instalments starting one month after
disbursement. Only `expand_instalments` explodes each loan's full schedule; the other metrics are
derived arithmetically.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import (
    date_literal,
    format_month_index,
    date_to_month_index,
    to_month_index,
)
from loanbook.functions.numbers import (
    as_double,
    null_to_zero,
    percent,
    divide_half_up,
    total,
    integer_divide,
)
from loanbook.functions.risk import AS_OF_DATE, REPORTING_MONTH
from loanbook.metrics.collections import sum_by_month
from loanbook.metrics.portfolio import active_loans
from loanbook.operators.groups import union_by_name
from loanbook.operators.ordering import split_hot_groups, with_preceding_aggregates
from loanbook.operators.reshape import make_struct
from loanbook.schemas import LOANS, MONEY, REPAYMENTS, SEQ

MAX_TENOR_MONTHS = 600
"""Tenors longer than this are treated as data errors."""

PAID_OFF_THRESHOLD = 0.005
MINOR_CURRENCY_UNIT = Decimal("0.01")

SCHEDULE_INPUT_COLUMNS = ("principal_amount", "tenor_months", "disbursement_date")
BALANCE_INPUT_COLUMNS = ("principal_amount", "interest_rate", "disbursement_date")


def has_valid_tenor() -> Column:
    """Check that the tenor is within the limit. NaN fails, as Spark orders it above all numbers."""
    return F.col("tenor_months") <= MAX_TENOR_MONTHS


def _schedule_columns() -> dict[str, Column]:
    """Build `instalments` (count) and `instalment` (amount); both are null for an invalid tenor."""
    tenor = F.when(has_valid_tenor(), F.greatest("tenor_months", F.lit(1.0)))
    instalment = divide_half_up(
        F.col("principal_amount"), tenor.cast("decimal(19,16)"), 2
    )
    return {
        "instalments": F.ceil(tenor).cast("int"),
        "instalment": instalment.cast(MONEY),
    }


def with_schedule(loans: DataFrame) -> DataFrame:
    """Keep loans with a valid tenor and non-null principal; add `instalments` and `instalment`."""
    return loans.filter(
        has_valid_tenor() & F.col("principal_amount").isNotNull()
    ).withColumns(_schedule_columns())


def _instalment_numbers() -> Column:
    return F.explode(F.sequence(F.lit(1), "instalments"))


def expand_instalments(loans: DataFrame) -> DataFrame:
    """Explode each loan row into one row per instalment. Expects a parsed `disbursement_date`."""
    instalments = with_schedule(loans).withColumn(
        "instalment_no", _instalment_numbers()
    )
    due_date = F.add_months("disbursement_date", F.col("instalment_no")).alias(
        "due_date"
    )
    return instalments.select(SEQ, "loan_id", "instalment_no", due_date, "instalment")


def due_by_month(loans: DataFrame, dimension: str) -> DataFrame:
    """Return the instalment count and amount due by `dimension` and month index.

    Loans with the same cohort and instalment count are aggregated before exploding the schedule.
    """
    return (
        with_schedule(loans)
        .groupBy(
            dimension,
            to_month_index("disbursement_date").alias("cohort"),
            "instalments",
        )
        .agg(F.count("*").alias("loans"), F.sum("instalment").alias("amount"))
        .withColumn("instalment_no", _instalment_numbers())
        .groupBy(dimension, (F.col("cohort") + F.col("instalment_no")).alias("month"))
        .agg(
            F.sum("loans").alias("instalments_due"), F.sum("amount").alias("amount_due")
        )
    )


def collection_efficiency(book: Book, through: date = REPORTING_MONTH) -> DataFrame:
    """Compare amounts collected and due by month and loan type, for loans with a schedule."""
    monthly_due = due_by_month(
        book.select(LOANS, "loan_type", *SCHEDULE_INPUT_COLUMNS), "loan_type"
    )
    payments = book.select(
        REPAYMENTS, "payment_date", "amount_paid", "loan_type", *SCHEDULE_INPUT_COLUMNS
    )
    eligible_payments = payments.filter(
        has_valid_tenor() & F.col("disbursement_date").isNotNull()
    )
    return (
        union_by_name([monthly_due, sum_by_month(eligible_payments, "loan_type")])
        .filter(F.col("month") <= date_to_month_index(through))
        .groupBy(format_month_index(F.col("month")).alias("month"), "loan_type")
        .agg(
            total("instalments_due").alias("instalments_due"),
            total("amount_due").cast("double").alias("amount_due"),
            total("collected").cast("double").alias("amount_collected"),
            percent(total("collected"), total("amount_due")).alias("efficiency_pct"),
        )
    )


def arrears_from_payments(book: Book, as_of: date = AS_OF_DATE) -> DataFrame:
    """Derive each active loan's arrears and days past due from its payments before `as_of`.

    Payments are applied to the oldest instalment first.
    """
    as_of_date = date_literal(as_of)
    disbursement_date = F.col("disbursement_date")
    instalment = F.col("instalment")
    instalment_count = F.col("instalments")
    loans = with_schedule(
        active_loans(book, "loan_id", *SCHEDULE_INPUT_COLUMNS)
    ).filter(
        F.col("loan_id").isNotNull() & disbursement_date.isNotNull() & (instalment > 0)
    )
    repayment_totals = (
        book.payments_to_match("loan_id", "payment_date", "amount_paid")
        .groupBy("loan_id")
        .agg(
            total("amount_paid", where=F.col("payment_date") < as_of_date).alias("paid")
        )
    )
    age_months = date_to_month_index(as_of) - to_month_index(disbursement_date)
    elapsed_months = F.when(
        F.add_months(disbursement_date, age_months) < as_of_date, age_months
    ).otherwise(age_months - 1)
    total_paid = null_to_zero("paid")
    due_count = F.col("instalments_due")
    covered_count = F.col("instalments_covered")
    count_columns = {
        "instalments_due": F.least(
            F.greatest(elapsed_months, F.lit(0)), instalment_count
        ),
        "instalments_covered": F.least(
            integer_divide(total_paid, instalment), instalment_count
        ).cast("int"),
    }
    days_past_due = F.datediff(
        as_of_date, F.add_months(disbursement_date, covered_count + 1)
    )
    return (
        loans.join(repayment_totals, "loan_id", "left")
        .withColumns(count_columns)
        .select(
            "loan_id",
            due_count,
            covered_count,
            total_paid.cast("double").alias("paid"),
            F.greatest(due_count * instalment - total_paid, F.lit(0))
            .cast("double")
            .alias("arrears"),
            F.when(covered_count >= due_count, 0)
            .otherwise(days_past_due)
            .alias("derived_dpd"),
            F.col("days_past_due").alias("stored_dpd"),
        )
    )


def payment_allocation(book: Book) -> DataFrame:
    """Allocate each payment to instalments, oldest unpaid first (FIFO).

    Each payment spans an interval of its loan's running total. Dividing by the instalment amount
    gives the instalments it overlaps, which avoids exploding and joining the full schedule.
    """
    payment_date = F.col("payment_date")
    amount = F.col("amount_paid")
    instalment = F.col("instalment")
    sort_keys = [payment_date.isNull(), payment_date, F.col(SEQ)]
    payment_columns = (SEQ, "loan_id", "payment_date")
    payments = book.select(
        REPAYMENTS, *payment_columns, "amount_paid", *SCHEDULE_INPUT_COLUMNS
    ).filter(amount > 0)
    payments = split_hot_groups(
        payments, book.source.link(REPAYMENTS).hot_keys, sort_keys
    )
    paid_before = F.col("before")
    paid_after = F.col("before") + amount
    total_owed = F.col("owed")

    def get_instalment_no(cumulative_paid: Column) -> Column:
        return (integer_divide(cumulative_paid, instalment) + 1).cast("int")

    instalment_range = F.sequence(
        get_instalment_no(paid_before),
        get_instalment_no(F.least(paid_after, total_owed) - F.lit(MINOR_CURRENCY_UNIT)),
    )
    instalment_numbers = F.concat(
        F.when(paid_before < total_owed, instalment_range).otherwise(F.array()),
        F.when(paid_after > total_owed, F.array(F.lit(None).cast("int"))).otherwise(
            F.array()
        ),
    )
    instalment_no = F.col("instalment_no")
    lower_bound = F.coalesce((instalment_no - 1) * instalment, total_owed)
    upper_bound = instalment_no * instalment
    due_date = F.add_months("disbursement_date", instalment_no)
    return (
        with_preceding_aggregates(
            payments, ["loan_id"], sort_keys, sums={"before": amount}
        )
        .withColumns(_schedule_columns())
        .withColumn(
            "owed",
            F.when(instalment > 0, instalment * F.col("instalments")).otherwise(0),
        )
        .withColumn("instalment_no", F.explode(instalment_numbers))
        .select(
            *payment_columns,
            instalment_no,
            due_date.alias("due_date"),
            (F.least(paid_after, upper_bound) - F.greatest(paid_before, lower_bound))
            .cast(MONEY)
            .alias("allocated"),
            F.datediff(payment_date, due_date).alias("days_late"),
            (paid_after >= upper_bound).eqNullSafe(True).alias("settles"),
        )
    )


def first_payment_defaults(
    book: Book, as_of: date = AS_OF_DATE, grace_days: int = 30
) -> DataFrame:
    """Summarize first payment defaults by cohort and loan type.

    A loan counts as a default if nothing is paid by `grace_days` after its first due date. Loans
    whose deadline is on or after `as_of` are excluded.
    """
    deadline = F.date_add(F.add_months("disbursement_date", 1), grace_days)
    positive_payment_date = F.when(F.col("amount_paid") > 0, F.col("payment_date"))
    first_payments = (
        book.payments_to_match("loan_id", "payment_date", "amount_paid")
        .groupBy("loan_id")
        .agg(F.min(positive_payment_date).alias("first_paid"))
    )
    missed_deadline = ~(F.col("first_paid") <= deadline).eqNullSafe(True)
    return (
        book.select(
            LOANS, "loan_id", "loan_type", "principal_amount", "disbursement_date"
        )
        .filter(F.col("loan_id").isNotNull() & (deadline < date_literal(as_of)))
        .join(first_payments, "loan_id", "left")
        .groupBy(to_month_index("disbursement_date").alias("cohort"), "loan_type")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(missed_deadline).alias("missed_loans"),
            total("principal_amount", where=missed_deadline)
            .cast("double")
            .alias("missed_principal"),
            percent(F.count_if(missed_deadline), F.count("*")).alias("missed_pct"),
        )
        .withColumn("cohort", format_month_index(F.col("cohort")))
    )


def outstanding_balance(book: Book, through: date = REPORTING_MONTH) -> DataFrame:
    """Return balances of loans with an ID and positive principal disbursed by month `through`."""
    loans = (
        book.select(LOANS, "loan_id", *BALANCE_INPUT_COLUMNS)
        .filter(F.col("loan_id").isNotNull() & (F.col("principal_amount") > 0))
        .filter(to_month_index("disbursement_date") <= date_to_month_index(through))
    )
    return with_balance(book, loans, through).drop(*BALANCE_INPUT_COLUMNS)


def with_balance(
    book: Book, loans: DataFrame, through: date = REPORTING_MONTH
) -> DataFrame:
    """Add `balance`, `interest_accrued` and `paid_off_month` to loans with `BALANCE_INPUT_COLUMNS`.

    Each month after the disbursement month accrues interest and then applies its payments. Earlier
    payments are applied in the first such month. A loan with no disbursement date keeps its
    principal as its balance. Payments are pre-aggregated by month, so row size scales with the
    number of months rather than the number of payments.
    """
    last_month = date_to_month_index(through)
    first_month = F.col("first_month")
    map_entry = F.struct("month", as_double("collected"))
    monthly_payments = (
        sum_by_month(
            book.payments_to_match("loan_id", "payment_date", "amount_paid"), "loan_id"
        )
        .filter(F.col("month") <= last_month)
        .groupBy("loan_id")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(map_entry))).alias("paid"))
    )
    return (
        loans.withColumn("first_month", to_month_index("disbursement_date") + 1)
        .join(monthly_payments, "loan_id", "left")
        .select(
            *loans.columns,
            F.inline(
                F.array(_roll_balance_forward(first_month, last_month, F.col("paid")))
            ),
        )
        .withColumn("paid_off_month", format_month_index(F.col("paid_off_month")))
    )


def _roll_balance_forward(
    first_month: Column, last_month: int, paid_by_month: Column
) -> Column:
    """Apply interest and payments from `first_month` through `last_month` to a loan's balance."""
    initial_payments = F.map_values(
        F.map_filter(paid_by_month, lambda month, _: month <= first_month)
    )
    first_month_payment = F.aggregate(
        initial_payments, F.lit(0.0), lambda acc, amount: acc + amount
    )

    def apply_month(state: Column, month: Column) -> Column:
        interest = state.balance * null_to_zero("interest_rate") / 1200
        payment = null_to_zero(
            F.when(month == first_month, first_month_payment).otherwise(
                paid_by_month[month]
            )
        )
        next_state = make_struct(
            balance=state.balance + interest - payment,
            interest=state.interest + interest,
            month=month,
        )
        return F.when(state.balance < PAID_OFF_THRESHOLD, state).otherwise(next_state)

    def finalize_balance(state: Column) -> Column:
        is_paid_off = state.balance < PAID_OFF_THRESHOLD
        return make_struct(
            balance=F.when(is_paid_off, 0.0).otherwise(state.balance),
            interest_accrued=state.interest,
            paid_off_month=F.when(is_paid_off, state.month),
        )

    initial_state = make_struct(
        balance=F.col("principal_amount").cast("double"),
        interest=0.0,
        month=first_month,
    )
    months = F.when(
        first_month <= last_month, F.sequence(first_month, F.lit(last_month))
    ).otherwise(F.array())
    return F.aggregate(months, initial_state, apply_month, finalize_balance)
