"""Loan performance over time, computed from month-end snapshots.

`clean_snapshots` deduplicates to at most one row per loan and calendar month, so per-loan windows
and joins are bounded by the number of months, regardless of duplicates in the raw table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions import risk
from loanbook.functions.dates import format_month_index, to_month_index
from loanbook.functions.numbers import percent, total
from loanbook.functions.risk import (
    ACTIVE,
    CLOSED,
    WRITTEN_OFF,
    is_active,
    is_overdue,
)
from loanbook.operators.groups import reduce_per_key, union_by_name
from loanbook.operators.ordering import with_preceding_aggregates
from loanbook.operators.reshape import explode_to_rows
from loanbook.operators.skew import is_large, estimate_task_count
from loanbook.quality.cleaning import clean_snapshots
from loanbook.schemas import LOANS, REPAYMENTS


def _value_at_month_offset(
    value: Column, offset: int, within: str = "loan_id"
) -> Column:
    """Return `value` for the previous (-1) or next (1) month, or null if that month has no row."""
    window = Window.partitionBy(within).orderBy("month")
    is_adjacent = F.lead("month", offset).over(window) == F.col("month") + offset
    return F.when(is_adjacent, F.lead(value, offset).over(window))


def delinquency_trend(
    book: Book, snapshots: DataFrame, dimension: str = "segment"
) -> DataFrame:
    """Return month-end delinquency rates and their month-over-month change in percentage points."""
    loans = book.select(LOANS, "loan_id", "principal_amount", dimension)
    rate = F.col("delinquency_rate_pct")
    return (
        clean_snapshots(snapshots)
        .filter(is_active())
        .join(loans.filter(F.col(dimension).isNotNull()), "loan_id")
        .groupBy("month", dimension)
        .agg(
            F.count("*").alias("active_loans"),
            F.count_if(is_overdue()).alias("delinquent_loans"),
            total("principal_amount", where=is_overdue())
            .cast("double")
            .alias("overdue_exposure"),
            percent(F.count_if(is_overdue()), F.count("*")).alias(
                "delinquency_rate_pct"
            ),
        )
        .withColumn(
            "change_points", rate - _value_at_month_offset(rate, -1, within=dimension)
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def exposure_bridge(
    book: Book, snapshots: DataFrame, dimension: str = "segment"
) -> DataFrame:
    """Reconcile each month's opening and closing active exposure by movement type.

    Each active snapshot is exploded into two rows: the closing balance of its own month and the
    opening balance of the next.
    """
    month = F.col("month")
    status = F.col("loan_status")
    next_status = F.col("following")
    inflow = F.when(
        to_month_index("disbursement_date") == month, "new_lending"
    ).otherwise("other_in")
    outflow = F.when(next_status == CLOSED, "closed").when(
        next_status == WRITTEN_OFF, "written_off"
    )
    movement_in = F.when(F.col("was_active"), None).otherwise(inflow)
    movement_out = outflow.when(next_status == ACTIVE, None).otherwise("other_out")
    balance_rows = explode_to_rows(
        [
            {"month": month, "balance": "closing_exposure", "movement": movement_in},
            {
                "month": month + 1,
                "balance": "opening_exposure",
                "movement": movement_out,
            },
        ]
    )
    first_month, last_month = (
        snapshots.agg(agg_fn(to_month_index("snapshot_date"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    loans = book.select(
        LOANS, "loan_id", "principal_amount", "disbursement_date", dimension
    )

    def sum_principal(name: str) -> Column:
        condition = (F.col("balance") == name) | (F.col("movement") == name)
        return total("principal_amount", where=condition).cast("double").alias(name)

    movements = ("new_lending", "other_in", "closed", "written_off", "other_out")
    lag_lead_cols = {
        "was_active": _value_at_month_offset(is_active(), -1),
        "following": _value_at_month_offset(status, 1),
    }
    return (
        clean_snapshots(snapshots)
        .withColumns(lag_lead_cols)
        .filter(is_active())
        .join(loans, "loan_id")
        .select(dimension, "principal_amount", balance_rows)
        .filter((month > first_month) & (month <= last_month))
        .groupBy(format_month_index(month).alias("month"), dimension)
        .agg(*map(sum_principal, ["opening_exposure", *movements, "closing_exposure"]))
    )


def monthly_transitions(snapshots: DataFrame) -> DataFrame:
    """Return each loan's standing transitions between consecutive months, never across gaps."""
    return (
        clean_snapshots(snapshots)
        .select("loan_id", "month", risk.standing().alias("to_standing"))
        .withColumn("from_standing", _value_at_month_offset(F.col("to_standing"), -1))
        .dropna()
    )


def roll_rates(snapshots: DataFrame) -> DataFrame:
    """Return monthly transition counts and their percentage share of each `from_standing`."""
    from_standing_total = F.sum("loans").over(
        Window.partitionBy("month", "from_standing")
    )
    return (
        monthly_transitions(snapshots)
        .groupBy("month", "from_standing", "to_standing")
        .agg(F.count("*").alias("loans"))
        .withColumn("roll_pct", percent(F.col("loans"), from_standing_total))
        .withColumn("month", format_month_index(F.col("month")))
    )


def vintage_curves(book: Book, snapshots: DataFrame) -> DataFrame:
    """Return cumulative default rates by cohort and months on book, including cured defaults."""
    loans = (
        book.select(LOANS, "loan_id", "disbursement_date")
        .select("loan_id", to_month_index("disbursement_date").alias("cohort"))
        .dropna()
    )
    age = F.col("months_on_book")
    first_default_age = F.min(F.when(risk.has_defaulted(), age)).over(
        Window.partitionBy("loan_id")
    )
    observed = (
        clean_snapshots(snapshots)
        .join(loans, "loan_id")
        .withColumn("months_on_book", F.col("month") - F.col("cohort"))
        .filter(age >= 0)
        .withColumn("turns_bad", age == first_default_age)
        .groupBy("cohort", age)
        .agg(
            F.count("*").alias("observed_loans"),
            F.count_if(F.col("days_past_due") > 30).alias("loans_30plus"),
            F.count_if("turns_bad").alias("newly_bad"),
        )
    )
    cohort_sizes = loans.groupBy("cohort").agg(F.count("*").alias("cohort_loans"))
    ever_bad = F.sum("newly_bad").over(Window.partitionBy("cohort").orderBy(age))
    return (
        observed.join(cohort_sizes, "cohort")
        .select(
            "cohort",
            age,
            "cohort_loans",
            "observed_loans",
            "loans_30plus",
            ever_bad.alias("ever_bad_loans"),
            percent(ever_bad, F.col("cohort_loans")).alias("ever_bad_pct"),
        )
        .withColumn("cohort", format_month_index(F.col("cohort")))
    )


def delinquency_spells(snapshots: DataFrame) -> DataFrame:
    """Return each loan's runs of consecutive overdue months, with the next month's outcome."""
    status = F.col("loan_status")
    overdue = F.col("overdue")
    resolution = (
        F.when(is_active() & (F.col("days_past_due") == 0), "cured")
        .when(status == risk.CLOSED, "closed")
        .when(status == risk.WRITTEN_OFF, "written_off")
    )
    window = Window.partitionBy("loan_id").orderBy("month")
    return (
        clean_snapshots(snapshots)
        .withColumns({"overdue": is_overdue(), "ending": resolution})
        .withColumns(
            {
                "starts": ~_value_at_month_offset(overdue, -1).eqNullSafe(True),
                "outcome": _value_at_month_offset(F.col("ending"), 1),
            }
        )
        .filter(overdue)
        .withColumn("spell_no", F.count_if("starts").over(window).cast("int"))
        .groupBy("loan_id", "spell_no")
        .agg(
            format_month_index(F.min("month")).alias("first_month"),
            format_month_index(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.max("days_past_due").alias("peak_dpd"),
            # Only the last month of a spell can have a non-null outcome.
            F.coalesce(F.max("outcome"), F.lit("unknown")).alias("outcome"),
        )
    )


def cure_rates(snapshots: DataFrame) -> DataFrame:
    """Summarize `delinquency_spells` outcomes by peak DPD bucket.

    The denominator excludes spells with an unknown outcome, so open spells do not lower the rate.
    """
    outcome = F.col("outcome")
    counts = {
        name: F.count_if(outcome == name) for name in ("cured", "closed", "written_off")
    }
    return (
        delinquency_spells(snapshots)
        .withColumnRenamed("peak_dpd", "days_past_due")
        .groupBy(risk.dpd_bucket().alias("worst_bucket"))
        .agg(
            F.count("*").alias("spells"),
            *(count.alias(name) for name, count in counts.items()),
            percent(counts["cured"], F.count_if(outcome != "unknown")).alias(
                "cure_rate_pct"
            ),
            F.avg(F.when(outcome == "cured", F.col("months"))).alias(
                "avg_months_to_cure"
            ),
        )
    )


def aggregate_payments_by_period(
    book: Book, period_name: str, period: Column
) -> DataFrame:
    """Aggregate `payments` and `amount` per loan and `period`. The caller must join to loans."""

    def sum_payments(df: DataFrame) -> DataFrame:
        sums = (F.sum(measure).alias(measure) for measure in ("payments", "amount"))
        return df.groupBy("loan_id", period_name).agg(*sums)

    payments = book.payments_to_match(
        "loan_id", "payment_date", "amount_paid"
    ).withColumns(
        {period_name: period, "payments": F.lit(1), "amount": F.col("amount_paid")}
    )
    payments = payments.select("loan_id", period_name, "payments", "amount")
    return reduce_per_key(payments, book.source[REPAYMENTS], "loan_id", sum_payments)


def loan_events(
    book: Book,
    snapshots: DataFrame,
    payment_events: DataFrame,
    snapshot_events: DataFrame,
) -> DataFrame:
    """Union payment and snapshot events, repartitioning large inputs for per-loan windows."""
    events = union_by_name([payment_events, snapshot_events])
    sources = (book.source[REPAYMENTS], snapshots)
    if any(map(is_large, sources)):
        return events.repartition(estimate_task_count(*sources), "loan_id")
    return events


def collections_by_prior_state(book: Book, snapshots: DataFrame) -> DataFrame:
    """Return monthly collections by the loan's standing at its last snapshot before the payment.

    This is an as-of join implemented as one sorted pass over both tables. Payments are
    pre-aggregated by day, so even a pooled loan has only one payment row per day.
    """
    payment_events = aggregate_payments_by_period(book, "day", F.col("payment_date"))
    snapshot_events = clean_snapshots(snapshots).select(
        "loan_id",
        F.col("snapshot_date").alias("day"),
        F.coalesce(risk.standing(), F.lit("Other")).alias("standing"),
    )
    events = loan_events(book, snapshots, payment_events, snapshot_events)
    # Payments have a null standing, so they sort before a snapshot on the same day.
    order_by = ["day", "standing"]
    timeline = with_preceding_aggregates(
        events, ["loan_id"], order_by, lasts={"prior": F.col("standing")}
    )
    return (
        timeline.filter(F.col("payments").isNotNull() & F.col("day").isNotNull())
        .groupBy("loan_id", to_month_index("day").alias("month"), "prior")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
        .join(book.select(LOANS, "loan_id"), "loan_id")
        .groupBy(
            "month", F.coalesce("prior", F.lit("No snapshot")).alias("prior_standing")
        )
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("loans"),
            F.sum("amount").cast("double").alias("total_collected"),
        )
        .withColumn("month", format_month_index(F.col("month")))
    )
