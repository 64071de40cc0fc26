"""Approximate metrics with documented error bounds, computed in one pass with bounded memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.book import Book, Extracts
from loanbook.functions.dates import format_month_index, to_month_index
from loanbook.functions.numbers import percent
from loanbook.functions.risk import is_overdue
from loanbook.metrics.portfolio import active_loans
from loanbook.operators.groups import union_by_name
from loanbook.operators.median import approx_median
from loanbook.operators.sampling import stratified_sample
from loanbook.quality.cleaning import CleanedBook, nan_to_null
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ, Table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
"""The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY."""

HLL_BITS = 15
"""2 ** 15 registers give distinct counts a standard error of 0.6%."""

HEAVY_HITTER_MIN_SHARE = 0.0015
MAX_TRACKED_ACCOUNTS = 20_000
MAX_LISTED_ACCOUNTS = 5_000
"""At these sizes, a frequent-items sketch has a count error of at most about 0.03% of its rows."""

MERGE_GROUPS = 64


def approx_imputation_values(book: CleanedBook) -> DataFrame:
    """Return the medians that `CleanedBook(approximate=True)` uses to impute scores and tenors."""

    def summarize_column(table: Table, name: str) -> DataFrame:
        value = nan_to_null(table, name)
        return book.screened(table).agg(
            F.lit(name).alias("column_name"),
            F.count(value).alias("known_values"),
            F.count_if(value.isNull()).alias("missing_values"),
            approx_median(value).alias("fill_value"),
        )

    return union_by_name(
        [
            summarize_column(CUSTOMERS, "credit_score"),
            summarize_column(LOANS, "tenor_months"),
        ]
    )


def payment_quantiles(book: Book) -> DataFrame:
    """Estimate payment amount quantiles per loan type and month."""
    amount = F.col("amount_paid").cast("double")
    quantiles = F.percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        book.select(REPAYMENTS, "loan_type", "payment_date", "amount_paid")
        .groupBy("loan_type", to_month_index("payment_date").alias("month"))
        .agg(
            F.count("*").alias("payments"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def loans_touched(book: Book) -> DataFrame:
    """Estimate distinct loans with a payment per month, trailing three months and to date.

    One HyperLogLog sketch is built per month. Longer periods merge the monthly sketches to avoid
    rescanning payments.
    """

    def estimate_distinct_loans(start: int) -> Column:
        window = Window.orderBy("month").rangeBetween(start, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("loans").over(window))

    return (
        book.select(REPAYMENTS, "loan_id", "payment_date")
        .groupBy(to_month_index("payment_date").alias("month"))
        .agg(
            F.count("payment_date").alias("payments"),
            F.hll_sketch_agg(F.xxhash64("loan_id"), HLL_BITS).alias("loans"),
        )
        .filter(F.col("payments") > 0)
        .select(
            "month",
            "payments",
            F.hll_sketch_estimate("loans").alias("loans_in_month"),
            estimate_distinct_loans(-2).alias("loans_in_3_months"),
            estimate_distinct_loans(Window.unboundedPreceding).alias("loans_to_date"),
        )
        .withColumn("month", format_month_index(F.col("month")))
    )


def find_heavy_hitters(raw: Extracts) -> DataFrame:
    """Find loans and customers with a disproportionate share of raw rows, such as pooled accounts.

    Accounts with at least 0.2% of the rows are always returned; those below 0.1% never are.
    """
    tables_by_kind = {"loan": REPAYMENTS, "customer": LOANS}
    return union_by_name(
        _approx_frequent_keys(raw[table], table.parent.key).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, table in tables_by_kind.items()
    )


def _approx_frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """Find frequent `key` values by merging per-task sketches in groups and summing the counts."""
    top_k = F.expr(
        f"approx_top_k({key}, {MAX_LISTED_ACCOUNTS}, {MAX_TRACKED_ACCOUNTS})"
    )
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.inline(top_k).alias("account_id", "rows"))
        .groupBy("account_id")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("table_rows", df.agg(F.count(key)).scalar())
        .filter(F.col("estimated_rows") >= F.col("table_rows") * HEAVY_HITTER_MIN_SHARE)
    )


def preview_sample(
    book: Book, one_in: int = 10, min_size: int = 200, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of active loans, stratified by segment, each with a `weight`."""

    def get_sample_size(population: Column) -> Column:
        return F.greatest(F.ceil(population / one_in), F.lit(min_size))

    loans = active_loans(book, SEQ, "loan_id", "segment", "principal_amount")
    return stratified_sample(loans, "segment", SEQ, get_sample_size, seed)


def delinquency_preview(sample: DataFrame) -> DataFrame:
    """Estimate each segment's delinquency rate from the output of `preview_sample`."""
    return sample.groupBy("segment").agg(
        F.max("population").alias("active_loans"),
        F.count("*").alias("sampled_loans"),
        percent(F.count_if(is_overdue()), F.count("*")).alias("estimated_rate_pct"),
    )
