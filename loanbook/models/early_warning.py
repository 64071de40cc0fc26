"""Predict which active loans will become severely delinquent within three months.

Each month end at which a loan was active and not yet severely delinquent is one example. Features
use only data up to that month, and the label uses only later months. The model trains on all month
ends before the scoring month, with labels censored at the scoring month. This prevents leakage of
future data into the scores and allows training with as few as two month ends.
"""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import date_to_month_index, to_month_index
from loanbook.functions.numbers import null_to_zero
from loanbook.functions.risk import SEVERE_DPD, dpd_bucket, has_defaulted, is_active
from loanbook.metrics.history import loan_events, aggregate_payments_by_period
from loanbook.models import classifier
from loanbook.models.classifier import FeatureSpec, clip_sql, probability
from loanbook.quality.cleaning import clean_snapshots
from loanbook.schemas import LOANS
from loanbook.sources.scratch import stash

HORIZON_MONTHS = 3

LOAN_TERM_COLUMNS = ("principal_amount", "interest_rate", "tenor_months", "loan_type")

_INSTALMENT = "double(principal_amount) / greatest(tenor_months, 1)"

FEATURES = FeatureSpec(
    numbers={
        "months_watched": "months_watched",
        "can_age_past_limit": f"int(days_past_due + 31 * months_watched > {SEVERE_DPD})",
        "dpd": "days_past_due",
        "dpd_a_month_ago": clip_sql("previous_dpd", 0, 120),
        "worst_dpd_of_quarter": clip_sql("worst_dpd", 0, 120),
        "months_overdue_of_quarter": "months_overdue",
        "instalments_paid_in_month": clip_sql(
            f"try_divide(paid_in_month, {_INSTALMENT})", 0, 2
        ),
        "instalments_paid_in_quarter": clip_sql(
            f"try_divide(paid_in_quarter, {_INSTALMENT})", 0, 4
        ),
        "score": "credit_score",
        "rate": clip_sql("interest_rate", 0, 100),
    },
    labels={"bucket": 32, "segment": 32, "loan_type": 32},
)


def build_behavioral_examples(book: Book, snapshots: DataFrame) -> DataFrame:
    """Return behavioral features, loan terms and `bad_month` per loan and eligible month end."""

    def month_window(start: int, end: int) -> WindowSpec:
        return Window.partitionBy("loan_id").orderBy("month").rangeBetween(start, end)

    dpd = F.col("days_past_due")
    monthly_status = clean_snapshots(snapshots).select(
        "loan_id", "month", "days_past_due", "loan_status"
    )
    monthly_payments = aggregate_payments_by_period(
        book, "month", to_month_index("payment_date")
    ).select("loan_id", "month", F.col("amount").cast("double").alias("paid"))
    behavior_columns = {
        "previous_dpd": F.max(dpd).over(month_window(-1, -1)),
        "worst_dpd": F.max(dpd).over(month_window(-2, 0)),
        "months_overdue": F.count_if(dpd > 0).over(month_window(-2, 0)),
        "paid_in_month": null_to_zero(F.sum("paid").over(month_window(0, 0))),
        "paid_in_quarter": null_to_zero(F.sum("paid").over(month_window(-2, 0))),
        "bad_month": F.min(F.when(has_defaulted(), F.col("month"))).over(
            month_window(1, HORIZON_MONTHS)
        ),
        "bucket": dpd_bucket(),
    }
    return (
        loan_events(book, snapshots, monthly_payments, monthly_status)
        .withColumns(behavior_columns)
        .filter(is_active() & (dpd <= SEVERE_DPD))
        .join(
            book.select(
                LOANS, "loan_id", "segment", "credit_score", *LOAN_TERM_COLUMNS
            ),
            "loan_id",
        )
        .drop("paid", "loan_status")
    )


def early_warning_scores(
    book: Book, snapshots: DataFrame, scoring_month: date, folder: str
) -> DataFrame:
    """Fit and save the model, then return the `risk` of each loan eligible in `scoring_month`."""
    month = F.col("month")
    scoring_index = date_to_month_index(scoring_month)
    examples = stash(
        build_behavioral_examples(book, snapshots).filter(month <= scoring_index)
    )
    months_observed = F.least(scoring_index - month, F.lit(HORIZON_MONTHS))
    train_df = examples.filter(month < scoring_index).withColumn(
        "months_watched", months_observed
    )
    regression = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    label = (F.col("bad_month") <= scoring_index).eqNullSafe(True)
    fit_fn = partial(classifier.fit_regression, regression)
    model = FEATURES.fit(train_df, label, fit_fn, spread_by=["loan_id", "month"])
    classifier.save(model, book.spark, folder)
    scoring_df = examples.filter(month == scoring_index).withColumn(
        "months_watched", F.lit(HORIZON_MONTHS)
    )
    defaulted = F.col("bad_month").isNotNull().alias("went_bad")
    return model.transform(scoring_df).select(
        "loan_id", "days_past_due", defaulted, probability().alias("risk")
    )
