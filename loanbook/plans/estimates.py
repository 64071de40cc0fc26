"""Sketch- and sample-based metrics for loan books too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.metrics import estimates
from loanbook.plans import load_audited_book
from loanbook.sources.raw_files import read_extracts
from loanbook.sources.scratch import create_work_folder
from loanbook.sources.tables import write_parquet


def approx_median_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score and tenor imputation values used by `loanbook clean --approximate-medians`.

    Each median is computed in a single pass with a rank error of at most 0.01%.
    """
    return estimates.approx_imputation_values(load_audited_book(spark, folder))


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts by loan type and month.

    Unlike the mean, these are robust to a few mistyped amounts. The rank error is at most 0.05%.
    """
    return estimates.payment_quantiles(load_audited_book(spark, folder))


def approx_loans_touched(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, trailing-quarter and cumulative counts of distinct loans with payments.

    Distinct counts are not additive across months, so sketches are merged, with about 1% error.
    """
    return estimates.loans_touched(load_audited_book(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in the raw data: loans by payment count and customers by loan count.

    These are usually pooled or suspense accounts rather than borrowers, and they skew averages.
    Keys with at least 0.2% of their table's rows are always included; those below 0.1% never are.
    """
    return estimates.find_heavy_hitters(read_extracts(spark, folder))


def approx_delinquency_preview(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a weighted sample of active loans and use it to estimate delinquency by segment.

    The sample is stratified by segment at 10%, with a minimum of 200 loans each, to keep
    dashboard queries fast while still representing small segments.
    """
    sample_df = estimates.preview_sample(load_audited_book(spark, folder))
    saved_df = write_parquet(
        sample_df, f"{output or create_work_folder(spark, 'preview')}/sample"
    )
    return estimates.delinquency_preview(saved_df)
