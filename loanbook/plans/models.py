"""Fit, save and apply the models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.models import classifier, clusters, default_risk, early_warning, forecast
from loanbook.plans import SNAPSHOTS, load_clean_book
from loanbook.sources.csv_files import write_report
from loanbook.sources.scratch import create_work_folder
from loanbook.sources.tables import read_input

BACKTEST_MONTH = date(2026, 3, 1)
"""Training cutoff month for the forward-looking models, leaving one quarter for backtesting."""


def default_risk_logistic(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    saved_in: str | None = None,
) -> DataFrame:
    """Predict each loan's default probability by logistic regression on customer and loan features.

    The model is saved with its coefficients and evaluation metrics on a 20% holdout set. To score
    without training, pass the output path of a previous run as `saved_in`.
    """
    examples_df = default_risk.build_loan_examples(load_clean_book(spark, folder))
    if not saved_in:
        saved_in = output or create_work_folder(spark, "logistic")
        default_risk.save_with_report(
            default_risk.fit_logistic(examples_df), examples_df, saved_in
        )
    return default_risk.score(classifier.load(saved_in), examples_df)


def default_risk_boosted(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    saved_in: str | None = None,
) -> DataFrame:
    """Predict each loan's default probability with boosted trees and assign a 1-10 risk grade.

    Trees capture feature interactions that regression misses. Each grade is one decile of the
    book. Model persistence and `saved_in` work as in `default_risk_logistic`.
    """
    examples_df = default_risk.build_loan_examples(load_clean_book(spark, folder))
    if saved_in:
        model = classifier.load(saved_in)
    else:
        model = default_risk.fit_boosted(examples_df)
        default_risk.save_with_report(
            model, examples_df, output or create_work_folder(spark, "boosted")
        )
    return default_risk.with_risk_grades(default_risk.score(model, examples_df))


def default_risk_reasons(
    spark: SparkSession, folder: str, saved_in: str | None = None, most: int = 3
) -> DataFrame:
    """Return each loan's top risk factors and their values, limited to `most` per loan.

    Feature contributions are in log-odds relative to the average loan. Loads the
    `default_risk_logistic` model from `saved_in` if given; otherwise fits one the same way.
    """
    examples_df = default_risk.build_loan_examples(load_clean_book(spark, folder))
    model = (
        classifier.load(saved_in)
        if saved_in
        else default_risk.fit_logistic(examples_df)
    )
    return default_risk.top_risk_factors(model, examples_df, most)


def early_warning_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    month: date = BACKTEST_MONTH,
) -> DataFrame:
    """Score each active loan's risk of serious delinquency in the three months after `month`.

    Uses recent arrears and payments so collectors can intervene before 90 days past due. The saved
    model is trained only on data through `month`; `went_bad` is the actual outcome, for evaluation.
    """
    return early_warning.early_warning_scores(
        load_clean_book(spark, folder),
        read_input(spark, folder, SNAPSHOTS),
        month,
        output or create_work_folder(spark, "early-warning"),
    )


def borrower_clusters(
    spark: SparkSession, folder: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Assign borrowers to `k` clusters by score, amount borrowed, repayment ratio and max arrears.

    Clusters are numbered from least to most delinquent. Their sizes and feature means are written
    to `cluster_profiles` to inform a treatment strategy for each cluster.
    """
    clustered_df = clusters.borrower_clusters(load_clean_book(spark, folder), k)
    path = f"{output or create_work_folder(spark, 'clusters')}/cluster_profiles"
    write_report(clusters.cluster_profiles(clustered_df), path)
    return clustered_df


def collections_forecast(
    spark: SparkSession,
    folder: str,
    month: date = BACKTEST_MONTH,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast collections by segment for the months after `month`, for cash flow planning.

    Extrapolates a damped trend from the trailing year, using only data through `month`.
    Actual collections are included where available.
    """
    return forecast.collections_forecast(
        load_clean_book(spark, folder), month, months_ahead
    )
