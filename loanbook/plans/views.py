"""Common views of the clean loan book: operational listings and individual metrics."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Selection, SlicedBook
from loanbook.functions.dates import format_month_index, to_month_index
from loanbook.functions.numbers import as_double, percent, divide_half_up, total
from loanbook.functions.risk import (
    dpd_bucket,
    is_active,
    is_overdue,
    is_severely_delinquent,
)
from loanbook.jobs import publish
from loanbook.metrics import dashboard, exposure, portfolio, report
from loanbook.operators.groups import union_by_name
from loanbook.operators.ordering import append_rows, sort_and_number_summary
from loanbook.plans import PAYMENTS, load_clean_book, load_audited_book, read_raw_table
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ
from loanbook.seeding.rekey import with_new_id
from loanbook.sources.csv_files import read_csv, write_csv
from loanbook.sources.scratch import create_work_folder
from loanbook.sources.tables import read_input

LISTED = (SEQ, "loan_id", "customer_id", "principal_amount")


def active_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return loans whose status is exactly 'Active'."""
    return portfolio.active_loans(load_clean_book(spark, folder), *LISTED)


def severely_delinquent(spark: SparkSession, folder: str) -> DataFrame:
    """Return active loans that are more than 90 days past due."""
    return active_loans(spark, folder).filter(is_severely_delinquent())


def loan_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each active loan to its days-past-due bucket."""
    return active_loans(spark, folder).withColumn("dpd_bucket", dpd_bucket())


def arrears_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrears start date of each overdue loan."""
    loans = exposure.status_check(load_clean_book(spark, folder)).filter(is_overdue())
    return loans.select(SEQ, "loan_id", "days_past_due", "overdue_since")


def loans_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean loans enriched with customer segment and state."""
    return load_clean_book(spark, folder).select(LOANS, *LISTED, "segment", "state")


def raw_loans_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Left join raw loans to customers to add segment and state, which are null for orphans."""
    book = load_audited_book(spark, folder)
    customers = book.select(CUSTOMERS, "customer_id", "segment", "state")
    loans = book.source.link(LOANS).join(book.source[LOANS], customers, "left")
    return loans.select(*LISTED, "segment", "state")


def loan_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map each loan ID to its new ID in a rekeyed copy of the book."""
    return with_new_id(
        load_clean_book(spark, folder).select(LOANS, SEQ, "loan_id"), LOANS
    )


def payments_with_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean payments with their payment month formatted as yyyy-MM."""
    payments = load_clean_book(spark, folder).select(
        REPAYMENTS, SEQ, "transaction_id", "payment_date"
    )
    return payments.withColumn(
        "month", format_month_index(to_month_index("payment_date"))
    )


def all_payment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed rows to the payment extract in message order, without deduplicating."""
    feed = read_input(spark, folder, PAYMENTS)
    return append_rows(
        read_raw_table(spark, folder, REPAYMENTS), feed, SEQ, ["message_id"]
    )


def selected_customers(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Return customers in the segments and states of a dashboard selection."""
    return SlicedBook(load_clean_book(spark, folder), selection).customers


def selected_payments(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Return payments for the loans in a dashboard selection."""
    return SlicedBook(load_clean_book(spark, folder), selection).repayments


def selected_buckets(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Return all five delinquency buckets for a dashboard selection, zero-filling empty ones."""
    return portfolio.delinquency_by_bucket(
        SlicedBook(load_clean_book(spark, folder), selection)
    )


def selected_kpis(
    spark: SparkSession, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the four KPIs and their display labels for a dashboard selection."""
    return dashboard.kpis(load_clean_book(spark, folder), selection)


def headline_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display labels of the four portfolio-wide KPIs."""
    kpis = dashboard.kpis(load_clean_book(spark, folder))
    return kpis.select([name for name in kpis.columns if name.endswith("_label")])


def active_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total principal of all active loans."""
    total_principal = total("principal_amount").cast("double")
    return active_loans(spark, folder).agg(total_principal.alias("active_exposure"))


def delinquency_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of active loans that are overdue, or 0 if no loans are active."""
    rate = percent(F.count_if(is_overdue()), F.greatest(F.count("*"), F.lit(1)))
    return active_loans(spark, folder).agg(rate.alias("delinquency_rate_pct"))


def recovery_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the portfolio-wide recovery rate."""
    rates = portfolio.recovery_rate(load_clean_book(spark, folder))
    return rates.filter(F.col("loan_type").isNull()).select("recovery_rate_pct")


def recovery_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recovery rate per loan type, sorted by loan type."""
    rates = portfolio.recovery_rate(load_clean_book(spark, folder)).dropna(
        subset="loan_type"
    )
    return rates.select("loan_type", "recovery_rate_pct").orderBy("loan_type")


def avg_dpd_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean days past due across all active loans."""
    return active_loans(spark, folder).agg(F.avg("days_past_due").alias("avg_dpd"))


def avg_dpd_by_loan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean days past due of active loans per loan type, highest first."""
    return (
        portfolio.avg_dpd(load_clean_book(spark, folder))
        .filter(F.col("position") > 0)
        .drop("scope")
    )


def exposure_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, total principal and mean principal of active loans per state."""
    return _group_active_loans(spark, folder, "state").agg(
        *portfolio.exposure_measures()
    )


def exposure_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's percentage of total active exposure."""
    totals = _group_active_loans(spark, folder, "segment").agg(
        total("principal_amount").alias("exposure")
    )
    share = portfolio.percent_of_total("exposure").alias("share_pct")
    return totals.select("segment", as_double("exposure"), share)


def overdue_loans_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count overdue active loans per loan type."""
    overdue_count = F.count_if(is_overdue()).alias("delinquent_loans")
    return _group_active_loans(spark, folder, "loan_type").agg(overdue_count)


def portfolio_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of each segment's active exposure that is over 30 days past due."""
    at_risk_pct = percent(
        total("principal_amount", where=is_overdue(30)), total("principal_amount")
    )
    return _group_active_loans(spark, folder, "segment").agg(
        at_risk_pct.alias("at_risk_pct")
    )


def delinquency_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states by the delinquency rate of their active loans."""
    return portfolio.delinquency_by(load_clean_book(spark, folder), "state")


def statuses_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans per exact status value, sorted by each status's earliest disbursement date."""
    counts = (
        load_clean_book(spark, folder)
        .select(LOANS, "loan_status", "disbursement_date")
        .groupBy("loan_status")
        .agg(F.count("*").alias("loans"), F.min("disbursement_date").alias("oldest"))
    )
    return sort_and_number_summary(counts, "oldest", "loan_status").drop("oldest")


def largest_borrowers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top `k` customers by active exposure."""
    sort_keys = (F.desc("exposure"), "customer_id")
    totals = _group_active_loans(spark, folder, "customer_id").agg(
        total("principal_amount").alias("exposure")
    )
    ranked_df = sort_and_number_summary(totals.orderBy(*sort_keys).limit(k), *sort_keys)
    return ranked_df.select("position", "customer_id", as_double("exposure"))


def lending_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and active loans per disbursement month, in chronological order."""
    counts = (
        load_clean_book(spark, folder)
        .select(LOANS, "disbursement_date", "loan_status")
        .groupBy(to_month_index("disbursement_date").alias("month"))
        .agg(F.count("*").alias("loans"), F.count_if(is_active()).alias("active_loans"))
    )
    return sort_and_number_summary(counts, "month").withColumn(
        "month", format_month_index(F.col("month"))
    )


def repaid_per_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payment count, total repaid and last payment date for each loan with payments."""
    book = load_clean_book(spark, folder)
    totals = portfolio.repaid_per_loan(book.payments_to_match(*REPAYMENTS.columns))
    totals = totals.join(book.select(LOANS, "loan_id"), "loan_id", "left_semi")
    return totals.select(
        "loan_id", "payments", as_double("total_repaid"), "last_payment_date"
    )


def loans_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distinct loan count per payment method."""
    by_method = load_clean_book(spark, folder).repayments.groupBy("payment_method")
    return by_method.agg(F.count_distinct("loan_id").alias("loans"))


def mean_payment_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean amount per payment method, rounded to the paisa (two decimal places)."""
    mean = divide_half_up(F.sum("amount_paid"), F.count("*"), 2).cast("double")
    by_method = load_clean_book(spark, folder).repayments.groupBy("payment_method")
    return by_method.agg(mean.alias("mean_payment"))


def segment_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return delinquency by segment, tagged with its report section."""
    by_segment = portfolio.delinquency_by(load_clean_book(spark, folder), "segment")
    return report.with_section(by_segment, "delinquency_by_segment")


def delinquency_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Union delinquency by segment and by state into one report."""
    state_section = report.with_section(
        delinquency_by_state(spark, folder), "delinquency_by_state"
    )
    return union_by_name([segment_section(spark, folder), state_section])


def export_loans(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the clean loans to CSV and return the data read back from the files."""
    path = f"{output or create_work_folder(spark, 'export')}/{LOANS.name}"
    write_csv(load_clean_book(spark, folder).loans, path)
    return read_csv(spark, path, LOANS.clean_schema)


def publish_loans(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite only the `loans` catalog table, sorted by customer, and return it."""
    publish.publish_tables(
        load_clean_book(spark, folder),
        output or create_work_folder(spark, "publish"),
        tables=[LOANS],
    )
    return spark.table(LOANS.name)


def _group_active_loans(
    spark: SparkSession, folder: str, dimension: str
) -> GroupedData:
    book = load_clean_book(spark, folder)
    return portfolio.active_loans(
        book, dimension, "loan_id", "principal_amount"
    ).groupBy(dimension)
