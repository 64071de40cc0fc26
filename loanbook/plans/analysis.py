"""Plans for exposure, collections, repayment schedules, portfolio history and projections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import parse_day
from loanbook.functions.risk import AS_OF_DATE, REPORTING_MONTH
from loanbook.metrics import (
    collections,
    discrimination,
    exposure,
    history,
    projection,
    schedule,
)
from loanbook.plans import SNAPSHOTS, load_clean_book, read_raw_table
from loanbook.schemas import LOANS
from loanbook.sources.tables import read_input


def loans_with_repaid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan with its payment totals and its customer's segment and state.

    Use this as the base table for further analysis. It has one row per loan, so principal can be
    summed without double-counting loans that have multiple payments.
    """
    return exposure.loan_facts(load_clean_book(spark, folder))


def customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's lent, active, overdue and repaid amounts across all their loans.

    Intended for collectors and credit officers preparing for a call. Customers without loans have
    zero totals.
    """
    return exposure.customer_exposure(load_clean_book(spark, folder))


def exposure_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank borrowers with active exposure, largest first, with their cumulative share of the total.

    Shows how concentrated the portfolio is in its top 10, 100 or 1,000 borrowers.
    """
    return exposure.exposure_concentration(load_clean_book(spark, folder))


def collections_worklist(
    spark: SparkSession, folder: str, per_state: int = 50
) -> DataFrame:
    """List the top `per_state` loans to prioritize for collection in each state.

    Includes active loans over 90 days past due, ranked by unpaid principal, largest first.
    """
    return exposure.collections_worklist(load_clean_book(spark, folder), per_state)


def cross_default_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """List active, performing loans whose borrower has defaulted on another loan.

    A defaulted loan is written off, or active and over 90 days past due. Loan-level metrics miss
    this risk until the borrower stops paying the remaining loans too.
    """
    return exposure.cross_default_watchlist(load_clean_book(spark, folder))


def derive_loan_status(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Derive each loan's status from the write-off rule and compare it with the stored status.

    An open loan is due for write-off above 180 days past due, so `status_differs` flags both
    missed write-offs and misspelt statuses. `overdue_since` is calculated back from `as_of`.
    """
    return exposure.status_check(load_clean_book(spark, folder), as_of)


def vintage_delinquency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute current delinquency and write-off rates by origination month.

    Older cohorts have had longer to default; use `vintage_curves` to compare them at the same age.
    """
    return exposure.vintage_delinquency(load_clean_book(spark, folder))


def first_payment_defaults(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE, grace_days: int = 30
) -> DataFrame:
    """Summarize first-payment defaults by cohort and loan type.

    A loan counts if nothing was paid by `grace_days` after its first instalment was due. This
    indicates fraud or weak underwriting months before it shows in a cohort's write-offs.
    """
    return schedule.first_payment_defaults(
        load_clean_book(spark, folder), as_of, grace_days
    )


def score_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the credit score separates bad loans from good ones, overall and by segment.

    A bad loan is written off or over 90 days past due. `auc` is 0.5 for a random score and 1 for
    a perfect one; `ks` is the Kolmogorov-Smirnov statistic between the two groups. Both are exact.
    """
    return discrimination.score_discrimination(load_clean_book(spark, folder))


def collections_trend_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly collections per segment, with growth, trailing-quarter and running totals.

    Comparisons use calendar months, so a month without payments counts as zero.
    """
    return collections.collections_trend(load_clean_book(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot monthly collections by payment method to track channel shifts.

    Methods are trimmed and matched case-insensitively. Unknown methods are grouped under `other`.
    """
    return collections.payment_method_mix(load_clean_book(spark, folder))


def repayment_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Build a statement for each loan, with payments ordered by date, nulls last.

    Each row has the running total paid, the remaining principal and the days since the previous
    payment. Scales to pooled loans with any number of payments.
    """
    return collections.loan_statements(load_clean_book(spark, folder))


def recovery_curves(
    spark: SparkSession, folder: str, through: date = REPORTING_MONTH
) -> DataFrame:
    """Compute the cumulative share of each cohort's principal recovered, by months on book.

    The curves include every month up to `through`, so cohorts can be compared directly.
    """
    return collections.recovery_curves(load_clean_book(spark, folder), through)


def expand_instalments(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each raw loan row into equal, interest-free monthly instalments with due dates.

    This approximates the repayment schedule, which the extracts do not include. Rows without a
    principal or a plausible tenor produce no instalments.
    """
    loans = read_raw_table(spark, folder, LOANS)
    return schedule.expand_instalments(
        loans.withColumn(LOANS.date, parse_day(F.col(LOANS.date)))
    )


def collection_efficiency(
    spark: SparkSession, folder: str, through: date = REPORTING_MONTH
) -> DataFrame:
    """Compute collections as a percentage of instalments due, per month and loan type.

    Unlike total collections, this is not inflated by portfolio growth. Arrears payments and
    prepayments can push it above 100.
    """
    return schedule.collection_efficiency(load_clean_book(spark, folder), through)


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each payment to instalments, oldest first, and compute days late.

    Payments are applied in date order, nulls last. Amounts exceeding a loan's schedule, or paid on a
    loan without one, get a row with no instalment, so allocations always sum to the payment amount.
    """
    return schedule.payment_allocation(load_clean_book(spark, folder))


def arrears_from_payments(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Derive each active loan's arrears and days past due from its schedule and payments.

    All other metrics rely on the days past due reported by the loan system. This plan compares it
    with an independently calculated value, applying payments to the oldest instalment first.
    """
    return schedule.arrears_from_payments(load_clean_book(spark, folder), as_of)


def outstanding_balance(
    spark: SparkSession, folder: str, through: date = REPORTING_MONTH
) -> DataFrame:
    """Compute each loan's outstanding balance at the end of the month `through`.

    The extract has only the original principal. The balance is rolled forward monthly, accruing
    interest and subtracting payments, until it reaches zero.
    """
    return schedule.outstanding_balance(load_clean_book(spark, folder), through)


def delinquency_trend_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's month-end delinquency rate from the snapshots.

    `change_points` is the month-over-month change; positive values mean rising delinquency.
    """
    return history.delinquency_trend(
        load_clean_book(spark, folder), _read_snapshots(spark, folder)
    )


def exposure_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the month-over-month change in each segment's active exposure.

    New lending and other inflows increase it; closures, write-offs and other exits reduce it. A
    loan with a missing snapshot counts under other exits, so every row reconciles.
    """
    return history.exposure_bridge(
        load_clean_book(spark, folder), read_input(spark, folder, SNAPSHOTS)
    )


def roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly transitions between delinquency states, as counts and percentages.

    A state is a DPD bucket, 'Closed' or 'Written Off'. Rising roll rates into worse buckets are a
    leading indicator of losses. Only snapshots from consecutive months are paired.
    """
    return history.roll_rates(_read_snapshots(spark, folder))


def vintage_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cohort's cumulative default rate by months on book.

    A loan counts as defaulted once it has been written off or over 90 days past due, even if it
    later cures. A curve above those of earlier cohorts indicates riskier lending.
    """
    return history.vintage_curves(
        load_clean_book(spark, folder), _read_snapshots(spark, folder)
    )


def delinquency_spells(spark: SparkSession, folder: str) -> DataFrame:
    """List each loan's delinquency spells (consecutive overdue month ends) and their outcomes.

    Distinguishes one-off from repeat delinquency. The outcome is cured, closed, written_off, or
    unknown if the spell is still open or the next snapshot is unusable.
    """
    return history.delinquency_spells(_read_snapshots(spark, folder))


def cure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cure rates and time to cure for overdue loans, by the worst bucket reached.

    Helps decide when to escalate from payment reminders to recovery.
    """
    return history.cure_rates(_read_snapshots(spark, folder))


def collections_by_prior_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Group monthly collections by the loan's delinquency state at its last snapshot before payment.

    Separates routine repayments from amounts recovered on overdue and written-off
    loans.
    """
    book = load_clean_book(spark, folder)
    return history.collections_by_prior_state(book, _read_snapshots(spark, folder))


def roll_rate_projection(
    spark: SparkSession, folder: str, months: int = 12
) -> DataFrame:
    """Project the delinquency states of currently active loans for each of the next `months`.

    Assumes that historical roll rates hold, with no new loans or principal repayments.
    """
    book = load_clean_book(spark, folder)
    return projection.roll_rate_projection(book, _read_snapshots(spark, folder), months)


def lifetime_write_off_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lifetime write-off probability and principal at risk per loan type and bucket.

    Each loan type's roll rates are applied until the state distribution converges.
    """
    return projection.lifetime_write_off_risk(
        load_clean_book(spark, folder), _read_snapshots(spark, folder)
    )


def expected_credit_loss(
    spark: SparkSession,
    folder: str,
    through: date = REPORTING_MONTH,
    loss_share: float = 1.0,
) -> DataFrame:
    """Compute the expected credit loss on active loans, per loan type and bucket.

    The loss is outstanding balance * lifetime write-off probability * `loss_share`, the unrecovered
    fraction of a written-off balance (loss given default). No discounting is applied.
    """
    book = load_clean_book(spark, folder)
    snapshots = _read_snapshots(spark, folder)
    return projection.expected_credit_loss(book, snapshots, through, loss_share)


def _read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, SNAPSHOTS)
