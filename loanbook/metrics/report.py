"""The stakeholder report, built as a union of four metric tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.metrics import portfolio
from loanbook.operators.groups import union_by_name
from loanbook.operators.ordering import sort_and_number_summary
from loanbook.operators.reshape import OVERALL


def with_section(df: DataFrame, name: str) -> DataFrame:
    """Prepend a `report_section` column containing `name`."""
    return df.select(F.lit(name).alias("report_section"), "*")


def report_sections(book: Book) -> DataFrame:
    """Union the four sections, including overall rows, for `report_lines` and `report_headline`."""
    required_columns = (
        "loan_id",
        "loan_type",
        "segment",
        "principal_amount",
        *portfolio.DELINQUENCY_STATE_COLUMNS,
    )
    book = book.with_loans_at_hand(*required_columns)
    recovery = portfolio.recovery_rate(book).select(
        "scope", "loan_type", "recovery_rate_pct"
    )
    sections = {
        "delinquency_by_bucket": portfolio.delinquency_by_bucket(book),
        "delinquency_by_segment": portfolio.delinquency_by(book, "segment"),
        "recovery_by_loan_type": sort_and_number_summary(recovery, "loan_type"),
        "avg_dpd_by_loan_type": portfolio.avg_dpd(book),
    }
    return union_by_name(
        with_section(df, name).withColumn("section_no", F.lit(section_no))
        for section_no, (name, df) in enumerate(sections.items())
    )


def report_lines(sections: DataFrame) -> DataFrame:
    """Return the detail rows, numbered by `row_no`. Columns outside a row's section are null."""
    detail_rows = sections.filter(~F.col("scope").eqNullSafe(OVERALL))
    numbered_rows = sort_and_number_summary(
        detail_rows, "section_no", "position", name="row_no"
    )
    return numbered_rows.drop("section_no", "position", "scope")


def report_headline(sections: DataFrame) -> DataFrame:
    """Return one row with the portfolio-wide recovery rate and mean days past due."""
    metrics = (F.max(name).alias(name) for name in ("recovery_rate_pct", "avg_dpd"))
    return sections.filter(F.col("scope") == OVERALL).agg(*metrics)
