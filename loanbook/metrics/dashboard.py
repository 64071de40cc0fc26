"""Dashboard datasets for a single selection or for all saved filters at once.

The book is pre-aggregated into additive totals per segment, state and loan type. Saved filters
are joined to these aggregates, so any number of filters needs only one pass over the book.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Book, Selection, SlicedBook
from loanbook.functions.dates import format_month_index, to_month_index
from loanbook.functions.numbers import percent, safe_divide, total
from loanbook.functions.risk import BUCKETS, dpd_bucket, is_active, is_overdue
from loanbook.functions.text import rupee_label, format_with_unit
from loanbook.metrics.portfolio import (
    DELINQUENCY_STATE_COLUMNS,
    active_loans,
    with_repaid,
)
from loanbook.operators.groups import union_by_name
from loanbook.operators.ordering import assign_range_blocks, with_preceding_aggregates
from loanbook.operators.reshape import explode_to_rows, single_row_df
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, TABLES

DIMENSIONS = ("segment", "state", "loan_type")


def filter_options(book: Book) -> DataFrame:
    """Return the distinct values of each dimension, numbered in code point order."""
    labels = union_by_name(
        book.select(table, *names).unpivot([], list(names), "dimension", "value")
        for table, names in ((CUSTOMERS, ("segment", "state")), (LOANS, ("loan_type",)))
    )
    # Labels can contain pasted free text, so their cardinality grows with the book.
    options = assign_range_blocks(labels.dropna().distinct(), ["dimension", "value"])
    ranked = with_preceding_aggregates(
        options, ["dimension"], ["value"], sums={"ahead": F.lit(1)}
    )
    return ranked.select(
        "dimension", "value", (F.col("ahead") + 1).cast("int").alias("position")
    )


def aggregate_by_dimensions(book: Book) -> DataFrame:
    """Compute additive totals for each combination of `DIMENSIONS` with at least one loan."""
    loans = book.select(
        LOANS, "loan_id", "principal_amount", *DELINQUENCY_STATE_COLUMNS, *DIMENSIONS
    )
    active_dpd = F.when(is_active(), F.col("days_past_due"))
    return (
        with_repaid(book, loans)
        .groupBy(*DIMENSIONS)
        .agg(
            F.count("*").alias("loans"),
            F.sum("principal_amount").alias("principal"),
            F.sum("payments").alias("repayments"),
            F.sum("total_repaid").alias("paid"),
            F.count_if(is_active()).alias("active"),
            total("principal_amount", where=is_active()).alias("active_principal"),
            F.count_if(is_overdue()).alias("overdue"),
            F.sum(active_dpd).alias("dpd_days"),
            F.count(active_dpd).alias("dpd_known"),
        )
    )


def _kpi_aggregates() -> list[Column]:
    """Return the four KPI expressions, which aggregate the output of `aggregate_by_dimensions`."""
    active_denominator = F.greatest(total("active"), F.lit(1))
    return [
        total("active_principal").cast("double").alias("active_exposure"),
        percent(total("overdue"), active_denominator).alias("delinquency_rate_pct"),
        percent(total("paid"), total("principal")).alias("recovery_rate_pct"),
        safe_divide(total("dpd_days"), total("dpd_known")).alias("avg_dpd"),
    ]


def with_kpi_labels(df: DataFrame) -> DataFrame:
    """Add a formatted display label for each KPI."""
    return df.withColumns(
        {
            "exposure_label": rupee_label(F.col("active_exposure")),
            "delinquency_label": format_with_unit(F.col("delinquency_rate_pct"), "%"),
            "recovery_label": format_with_unit(F.col("recovery_rate_pct"), "%"),
            "dpd_label": format_with_unit(F.col("avg_dpd"), " days"),
        }
    )


def kpis(book: Book, selection: Selection = Selection()) -> DataFrame:
    """Return a single row of KPIs and display labels for a selection."""
    return with_kpi_labels(
        aggregate_by_dimensions(SlicedBook(book, selection)).agg(*_kpi_aggregates())
    )


def kpis_by_filter(book: Book, filters: DataFrame) -> DataFrame:
    """Compute `kpis` for every saved filter."""
    return with_kpi_labels(
        _aggregate_by_filter(
            filters, [aggregate_by_dimensions(book)], _kpi_aggregates()
        )
    )


def totals_by_filter(book: Book, filters: DataFrame) -> DataFrame:
    """Return row counts, total principal and total paid for each saved filter."""
    customers = (
        book.select(CUSTOMERS, "segment", "state")
        .groupBy("segment", "state")
        .agg(F.count("*").alias("customers"))
    )
    measures = [
        *(total(name).alias(name) for name in ("customers", "loans", "repayments")),
        total("principal").cast("double").alias("total_principal"),
        total("paid").cast("double").alias("total_paid"),
    ]
    return _aggregate_by_filter(
        filters, [customers, aggregate_by_dimensions(book)], measures
    )


def risk_cube(book: Book) -> DataFrame:
    """Compute KPIs for every subset of the dimensions; `level` identifies the grouping set."""
    grouped_by = F.concat_ws(
        "+", *(F.when(F.grouping(name) == 0, name) for name in DIMENSIONS)
    )
    cube = aggregate_by_dimensions(book).cube(*DIMENSIONS)
    return cube.agg(
        F.when(grouped_by == "", "total").otherwise(grouped_by).alias("level"),
        total("loans").alias("loans"),
        total("active").alias("active_loans"),
        *_kpi_aggregates(),
    ).select(
        "level",
        *DIMENSIONS,
        "loans",
        "active_loans",
        "active_exposure",
        "delinquency_rate_pct",
        "avg_dpd",
        "recovery_rate_pct",
    )


def charts(book: Book, selection: Selection = Selection()) -> DataFrame:
    """Return the data points of the five charts for a selection."""
    sliced = SlicedBook(book, selection)
    return charts_by_filter(
        sliced, selection_to_filter_df(book.spark, Selection())
    ).drop("filter_id")


def build_initial_view(book: Book, selection: Selection = Selection()) -> DataFrame:
    """Return `(panel, label, value)` for the row counts, the KPIs and the five charts."""
    sliced = SlicedBook(book, selection)
    names = ("active_exposure", "delinquency_rate_pct", "recovery_rate_pct", "avg_dpd")
    kpi_rows = explode_to_rows(
        {"panel": "kpis", "label": name, "value": F.col(name)} for name in names
    )
    row_count = F.count("*").cast("double")
    counts = (
        sliced.select(table).agg(
            explode_to_rows(
                [{"panel": "rows", "label": table.name, "value": row_count}]
            )
        )
        for table in TABLES
    )
    points = charts(book, selection).withColumnRenamed("chart", "panel")
    return union_by_name([*counts, kpis(book, selection).select(kpi_rows), points])


def charts_by_filter(book: Book, filters: DataFrame) -> DataFrame:
    """Return `(filter_id, chart, label, value)` per saved filter, zero-filling empty buckets."""
    empty_buckets = explode_to_rows(
        {"chart": chart, "label": bucket}
        for chart in ("exposure_by_bucket", "loans_by_bucket")
        for bucket in BUCKETS
    )
    book = book.with_loans_at_hand(
        "loan_id", "principal_amount", *DIMENSIONS, *DELINQUENCY_STATE_COLUMNS
    )
    points = _join_matching_filters(
        filters, union_by_name([_loan_chart_points(book), _payment_chart_points(book)])
    )
    # Each data point is a sum, or a ratio of two sums if it has a denominator (`per`).
    value = safe_divide(total("amount"), F.coalesce(F.sum("per"), F.lit(1)))
    return (
        union_by_name([points, filters.select("filter_id", empty_buckets)])
        .groupBy("filter_id", "chart", "label")
        .agg(value.alias("value"))
    )


def _loan_chart_points(book: Book) -> DataFrame:
    def make_point(
        chart: str, label: str, amount: Column, denominator: Column | None = None
    ) -> dict:
        decimal_amount = amount.cast("decimal(28,2)")
        return {
            "chart": chart,
            "label": F.col(label),
            "amount": decimal_amount,
            "per": denominator,
        }

    loan_count = F.count("loan_id")
    dpd = F.col("days_past_due")
    points = [
        make_point("exposure_by_bucket", "bucket", F.sum("principal_amount")),
        make_point("loans_by_bucket", "bucket", loan_count),
        make_point(
            "delinquency_by_segment", "segment", F.count_if(dpd > 0) * 100, loan_count
        ),
        make_point("avg_dpd_by_loan_type", "loan_type", F.sum(dpd), F.count(dpd)),
    ]
    return (
        active_loans(book, "loan_id", "principal_amount", *DIMENSIONS)
        .withColumn("bucket", dpd_bucket())
        .groupBy(*DIMENSIONS, "bucket")
        .agg(explode_to_rows(points))
        .filter(F.col("label").isNotNull())
    )


def _payment_chart_points(book: Book) -> DataFrame:
    return (
        book.select(REPAYMENTS, "payment_date", "amount_paid", *DIMENSIONS)
        .groupBy(*DIMENSIONS, to_month_index("payment_date").alias("month"))
        .agg(F.sum("amount_paid").alias("amount"))
        .withColumns(
            {
                "chart": F.lit("monthly_collections"),
                "label": format_month_index(F.col("month")),
            }
        )
    )


def selection_to_filter_df(
    spark: SparkSession, selection: Selection, filter_id: int = 0
) -> DataFrame:
    """Convert a selection to a single-row DataFrame with the saved filter schema."""
    array_cols = (
        F.lit(None if values is None else list(values))
        .cast("array<string>")
        .alias(name)
        for name, values in asdict(selection).items()
    )
    return single_row_df(
        spark, F.lit(filter_id).cast("bigint").alias("filter_id"), *array_cols
    )


def _aggregate_by_filter(
    filters: DataFrame, summaries: list[DataFrame], measures: list[Column]
) -> DataFrame:
    """Aggregate the summary rows matching each filter. Filters with no matches still get a row."""
    matched = [_join_matching_filters(filters, summary) for summary in summaries]
    return (
        union_by_name([*matched, filters.select("filter_id")])
        .groupBy("filter_id")
        .agg(*measures)
    )


def _join_matching_filters(filters: DataFrame, summary: DataFrame) -> DataFrame:
    """Join each summary row to the filters it matches.

    This is an equi-join on segment. A filter is exploded to one `[segment]` join key per selected
    segment, or to the wildcard key `[]` if it selects all. Each summary row joins on both keys.
    """
    wildcard_key = F.array().cast("array<string>")
    segment_keys = F.transform(
        F.array_distinct(F.array_compact("segments")), lambda x: F.array(x)
    )
    keyed_filters = filters.withColumn(
        "entry", F.explode(F.coalesce(segment_keys, F.array(wildcard_key)))
    )
    keyed_summary = summary.withColumn(
        "entry", F.explode(F.array(wildcard_key, F.array("segment")))
    )
    joined = keyed_summary.join(keyed_filters, "entry")
    for dimension, filter_col in (("state", "states"), ("loan_type", "loan_types")):
        if dimension in summary.columns:
            joined = joined.filter(
                F.col(filter_col).isNull()
                | F.array_contains(filter_col, F.col(dimension))
            )
    return joined.select("filter_id", *summary.drop(*DIMENSIONS).columns)
