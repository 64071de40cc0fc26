"""Plans for the core metrics, dashboard, SQL reports and publishing jobs."""

from pyspark.sql import DataFrame, SparkSession

from loanbook import sql
from loanbook.book import Selection, SlicedBook, StoredBook
from loanbook.jobs import exports, publish
from loanbook.jobs.refresh import RefreshJob
from loanbook.metrics import dashboard, portfolio
from loanbook.plans import load_clean_book
from loanbook.sources.csv_files import write_csv_book
from loanbook.sources.raw_files import RawFiles
from loanbook.sources.scratch import create_work_folder
from loanbook.sources.tables import read_input


def delinquency_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aging report: active loan count and exposure by days-past-due bucket.

    All five buckets are always present, and percentages are based on loan count, not exposure.
    Loans with null days past due are conservatively assigned to the most delinquent bucket.
    """
    return portfolio.delinquency_by_bucket(load_clean_book(spark, folder))


def delinquency_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customer segments by the delinquency rate of their active loans.

    A loan is delinquent from its first day past due. Customers with a null segment are excluded.
    """
    return portfolio.delinquency_by(load_clean_book(spark, folder), "segment")


def recovery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payments as a percentage of principal, overall and by loan type.

    Includes closed and written-off loans. The rate is a ratio of totals, so it is weighted by
    principal and can exceed 100. Loans with a null type count only in the overall row.
    """
    return portfolio.recovery_rate(load_clean_book(spark, folder))


def avg_dpd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean days past due for active loans, overall and by loan type in descending order.

    Current loans count as 0, so the mean reflects both the frequency and severity of delinquency.
    """
    return portfolio.avg_dpd(load_clean_book(spark, folder))


def monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total amount collected per calendar month.

    Undated payments are listed first under a null month, so the rows reconcile to total payments.
    """
    return portfolio.monthly_collections(load_clean_book(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted segment, state and loan type options for the dashboard filters.

    Values are taken verbatim from the full cleaned book, regardless of the current selection.
    """
    return dashboard.filter_options(load_clean_book(spark, folder))


def slice_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer, loan and payment counts and total amounts for each saved filter.

    Segment and state filter customers, loan type filters their loans, and payments are limited to
    those loans. To use the rows of a single slice, pass a `SlicedBook` to any metric.
    """
    return dashboard.totals_by_filter(
        load_clean_book(spark, folder), _read_saved_filters(spark, folder)
    )


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four KPIs for each saved filter, as numeric values and formatted labels.

    The KPIs are active exposure, delinquency rate, recovery rate and mean days past due. All
    filters are evaluated in one pass over the book; use `selected_kpis` for an ad hoc filter.
    """
    return dashboard.kpis_by_filter(
        load_clean_book(spark, folder), _read_saved_filters(spark, folder)
    )


def dashboard_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points of the five dashboard charts for each saved filter.

    The charts show exposure and loans by bucket, delinquency by segment, mean days past due by
    loan type, and collections by month. Use `loanbook show` for an ad hoc filter.
    """
    return dashboard.charts_by_filter(
        load_clean_book(spark, folder), _read_saved_filters(spark, folder)
    )


def loan_drilldown(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the cleaned loans that match a dashboard selection, regardless of status.

    Cleaning runs before filtering, so a loan has the same values in every selection.
    """
    return SlicedBook(load_clean_book(spark, folder), selection).loans


def serve_clean_book(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Build the initial dashboard view (row counts, KPIs and charts) from a stored, cleaned book.

    Raw extracts are first cleaned and written to three CSV tables in `output`. Use that folder as
    the input to this or any other report to skip cleaning on later runs.
    """
    book = load_clean_book(spark, folder)
    if not isinstance(book, StoredBook):
        book = write_csv_book(book, output or create_work_folder(spark, "book"))
    return dashboard.build_initial_view(book, selection)


def risk_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cube of the KPIs over segment, state and loan type.

    Rates are not additive, so reporting tools need precomputed subtotals. `level` names each
    row's grouping set, which distinguishes subtotals from null dimension values.
    """
    return dashboard.risk_cube(load_clean_book(spark, folder))


def sql_delinquency_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Query the active loan count, exposure and mean loan size of each non-empty bucket."""
    return sql.run_report(load_clean_book(spark, folder), "delinquency_by_bucket")


def sql_delinquency_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Query the delinquency rate by segment, including the null segment."""
    return sql.run_report(load_clean_book(spark, folder), "delinquency_by_segment")


def sql_portfolio_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Query total payments as a percentage of total principal; null if there are no payments."""
    return sql.run_report(load_clean_book(spark, folder), "portfolio_recovery")


def sql_avg_dpd_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Query the active loan count and mean days past due by loan type, highest mean first."""
    return sql.run_report(load_clean_book(spark, folder), "avg_dpd_by_loan_type")


def sql_monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Query monthly collections and the exact count of distinct loans with payments."""
    return sql.run_report(load_clean_book(spark, folder), "monthly_collections")


def sql_top_risk_states(spark: SparkSession, folder: str) -> DataFrame:
    """Query the top ten states by active principal over 90 days past due."""
    return sql.run_report(load_clean_book(spark, folder), "top_risk_states")


def sql_over_portfolio(
    spark: SparkSession, folder: str, script: str | None = None
) -> DataFrame:
    """Run a custom SQL `script` against the cleaned `customers`, `loans` and `repayments` tables.

    Returns the result of the last statement. Defaults to an example query for recovery by
    segment and loan status. `loanbook query --file` reads the script from a file.
    """
    script = script or sql.read_report_sql("recovery_by_segment_and_status")
    return sql.run_script(load_clean_book(spark, folder), script)[-1]


def publish_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Overwrite the catalog tables `customers`, `loans` and `repayments` with the cleaned book.

    Each table is sorted by join key across `files` files, so lookups can skip most files and no
    single task processes an entire pooled loan. Returns control totals read back via the catalog.
    """
    output = output or create_work_folder(spark, "publish")
    publish.publish_tables(load_clean_book(spark, folder), f"{output}/tables", files)
    return publish.describe_tables(spark)


def stakeholder_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return a single CSV report for stakeholders who do not use the dashboard.

    It covers delinquency by bucket and by segment, and recovery and mean days past due by
    loan type. The two portfolio-level KPIs are written alongside it, to `headline`.
    """
    output = output or create_work_folder(spark, "report")
    return exports.write_stakeholder_report(load_clean_book(spark, folder), output)


def export_repayments_by_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the cleaned payments as CSV for downstream tools, partitioned by month.

    Returns control totals read back from the files, so consumers can reconcile their loads.
    """
    output = output or create_work_folder(spark, "export")
    return exports.export_by_month(load_clean_book(spark, folder), output)


def full_refresh(
    spark: SparkSession, folder: str, output: str | None = None, keep_text: bool = False
) -> DataFrame:
    """Run the clean, publish and report stages. Schedule this job for each new delivery.

    Rerunning with the same `output` skips stages already completed for the same input files.
    Returns a one-row summary of the outputs. In CSV input, empty strings, NA, NaN and null are
    treated as missing values unless `keep_text` is set.
    """
    source = RawFiles(spark, folder, keep_text=keep_text)
    job = RefreshJob(source, output or create_work_folder(spark, "refresh"))
    job.run()
    return job.summary()


def _read_saved_filters(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "dashboard_filters")
