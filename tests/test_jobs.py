"""Tests for batch job outputs and rerun behavior."""

import csv
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from loanbook import sql
from loanbook.errors import (
    UnexpectedFilesError,
    MissingColumnsError,
    StageNotReadyError,
)
from loanbook.jobs import clean, exports, publish
from loanbook.jobs.refresh import STAGES, RefreshJob
from loanbook.plans import (
    cleaning,
    cleaning_sql,
    load_audited_book,
    reporting,
    reporting_sql,
    views,
)
from loanbook.quality.cleaning import CleanedBook
from loanbook.schemas import REPAYMENTS, TABLES
from loanbook.sources.csv_files import read_csv_book, write_csv
from loanbook.sources.raw_files import RawFiles
from loanbook.sources.tables import read_book, write_book
from tests import books
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

SMALL_BOOK_SUMMARY = (5, 9, 4, 18, 13, 5.25, pytest.approx(212 / 6))


@pytest.fixture(scope="module")
def csv_book(tmp_path_factory) -> str:
    """Write the small book's extracts as CSV files, where row order replaces `ingest_seq`."""
    folder = tmp_path_factory.mktemp("csv")
    for table in TABLES:
        with (folder / f"{table.name}_raw.csv").open("w", newline="") as file:
            rows = (row[1:] for row in books.build_small_book()[f"{table.name}_raw"])
            csv.writer(file).writerows([table.fields, *rows])
    return str(folder)


def read_single_csv(folder: Path) -> list[list[str]]:
    (csv_path,) = folder.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_csv_round_trip_is_lossless_and_cleaning_is_idempotent(
    spark, awkward_book, tmp_path
):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    cleaning.clean_portfolio(spark, awkward_book, first_output)
    counts_df = clean.clean_portfolio(
        RawFiles(spark, first_output, "csv", keep_text=True).read(), second_output
    )
    assert [row[-1] for row in collect_rows(counts_df)] == [0, 0, 0]
    for table in TABLES:
        expected_sql = getattr(cleaning_sql, f"CLEAN_{table.name.upper()}")
        assert_matches_sql(
            read_csv_book(spark, second_output).select(table),
            awkward_book,
            expected_sql,
        )


def test_quality_counts_collected_during_write_match_standalone_query(
    spark, awkward_book, as_if_large, tmp_path
):
    cleaning.clean_portfolio(spark, awkward_book, str(tmp_path))
    report_df = clean.read_quality_report(spark, str(tmp_path))
    assert_matches_sql(report_df, awkward_book, cleaning_sql.QUALITY_REPORT)


def test_retried_write_tasks_are_not_double_counted(
    spark, awkward_book, tmp_path, monkeypatch
):
    failures_dir = tmp_path / "losses"
    failures_dir.mkdir()

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failures_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("lost")

    def write_with_task_failures(df, path):
        write_csv(df.mapInArrow(fail_first_attempt, df.schema), path)

    monkeypatch.setattr(clean, "write_csv", write_with_task_failures)
    counts_df = cleaning.clean_portfolio(spark, awkward_book, str(tmp_path))
    assert len(list(failures_dir.iterdir())) >= len(TABLES)
    assert_matches_sql(counts_df, awkward_book, cleaning_sql.CLEAN_PORTFOLIO)
    report_df = clean.read_quality_report(spark, str(tmp_path))
    assert_matches_sql(report_df, awkward_book, cleaning_sql.QUALITY_REPORT)


def test_rejects_output_path_that_would_overwrite_input(spark, tmp_path):
    folder = books.write_inputs(tmp_path / "loans", books.build_small_book())
    original_files = sorted(Path(folder).rglob("*"))
    with pytest.raises(UnexpectedFilesError, match="loans"):
        cleaning.clean_portfolio(spark, folder, str(tmp_path))
    assert sorted(Path(folder).rglob("*")) == original_files


def test_plans_accept_csv_extracts(spark, hand_book, csv_book):
    rates_df = reporting.recovery_rate(spark, csv_book)
    assert_matches_sql(rates_df, hand_book, reporting_sql.RECOVERY_RATE)


def test_csv_cleaning_matches_parquet_and_rerun_overwrites_outputs(
    spark, hand_book, csv_book, small_book, tmp_path
):
    output_dir = tmp_path / "out"
    cleaning.clean_portfolio(spark, small_book, str(output_dir))
    counts_df = cleaning.clean_portfolio(spark, csv_book, str(output_dir))

    assert collect_rows(counts_df) == [
        ("customers", 6, 5, 1),
        ("loans", 12, 9, 3),
        ("repayments", 7, 4, 3),
    ]
    loans_df = read_csv_book(spark, str(output_dir)).loans
    assert_matches_sql(loans_df, hand_book, cleaning_sql.CLEAN_LOANS)
    header, *csv_rows = read_single_csv(output_dir / clean.QUALITY_REPORT)
    assert header == ["table", "rule", "rows_affected", "detail"]
    assert [int(row[2]) for row in csv_rows] == [1, 1, 2, 2, *[1] * 12]


def test_removed_rows_are_quarantined_with_their_original_values(
    spark, hand_book, tmp_path
):
    cleaning.row_audit_log(spark, hand_book, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "loans"))
    assert sorted(
        collect_rows(quarantined_df.select("loan_id", "interest_rate", "rule"))
    ) == [
        ("L1", 10, "duplicate_loan_id_removed"),
        ("L10", 10, "orphan_loans_no_matching_customer_removed"),
        ("L11", -10, "null_principal_amount_removed"),
    ]


def test_csv_ingestion_summary_reconciles_with_outputs(spark, awkward_book, tmp_path):
    summary = cleaning.clean_csv_book(spark, awkward_book, str(tmp_path)).collect()
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines")).dropna()
    written_book = read_csv_book(spark, str(tmp_path))
    assert {"file_name", "line_no", "line", "reject_reason"} < set(rejected_df.columns)
    assert rejected_df.count() == sum(row.rejected_lines for row in summary) > 0
    assert [written_book.select(table).count() for table in TABLES] == [
        row.clean_rows for row in summary
    ]
    assert len(read_single_csv(tmp_path / clean.QUALITY_REPORT)) == 17


def test_publishing_overwrites_tables_and_supports_sql_reports(
    spark, hand_book, small_book, as_if_large, tmp_path
):
    publish.publish_tables(load_audited_book(spark, hand_book), str(tmp_path), files=3)
    publish.publish_tables(load_audited_book(spark, small_book), str(tmp_path))
    assert_matches_sql(
        spark.table("repayments"), small_book, cleaning_sql.CLEAN_REPAYMENTS
    )
    states_df = spark.sql(sql.read_report_sql("top_risk_states"))
    assert_matches_sql(states_df, small_book, reporting_sql.SQL_TOP_RISK_STATES)


def test_publishing_splits_hot_key_across_files_and_clusters_other_keys(
    spark, medium_book, tmp_path
):
    publish.publish_tables(
        load_audited_book(spark, medium_book), str(tmp_path), 64, [REPAYMENTS]
    )
    location_cols = {"file": F.input_file_name(), "task": F.spark_partition_id()}
    by_loan = spark.table("repayments").withColumns(location_cols).groupBy("loan_id")
    hot_key_stats, *other_key_stats = (
        by_loan.agg(F.count("*"), *map(F.count_distinct, location_cols))
        .orderBy(-2)
        .collect()
    )
    assert hot_key_stats[2] >= 5 and hot_key_stats[3] > 1
    assert max(file_count for _, _, file_count, _ in other_key_stats) <= 2


def test_relative_location_resolves_consistently_for_tables_and_files(
    spark, hand_book, tmp_path
):
    location = os.path.relpath(tmp_path / "month end")
    publish.publish_tables(load_audited_book(spark, hand_book), location)
    assert read_book(spark, location).loans.count() == 9
    spark.sql("DROP TABLE loans")
    publish.register_tables(spark, location)
    assert spark.table("loans").count() == 9


def test_report_writes_single_ordered_csv_and_separate_headline(
    spark, hand_book, tmp_path
):
    report_df = reporting.stakeholder_report(spark, hand_book, str(tmp_path))
    header, *csv_rows = read_single_csv(tmp_path / exports.REPORT)
    assert header == report_df.columns[1:]
    assert csv_rows == [
        ["" if v is None else str(v) for v in row[1:]]
        for row in collect_rows(report_df)
    ]
    assert collect_rows(exports.read_headline(spark, str(tmp_path))) == [
        SMALL_BOOK_SUMMARY[-2:]
    ]


def test_report_does_not_compute_medians(spark, hand_book, monkeypatch):
    monkeypatch.setattr(
        CleanedBook, "_median", lambda *_: pytest.fail("a median was computed")
    )
    assert reporting.stakeholder_report(spark, hand_book).count() == 13


def test_plans_accept_cleaned_book_in_any_format_without_recleaning(
    spark, hand_book, tmp_path, monkeypatch
):
    stored_book = write_book(
        load_audited_book(spark, hand_book), str(tmp_path / "parquet")
    )
    (tmp_path / "plain").mkdir()
    for table in TABLES:
        write_csv(stored_book.select(table), str(tmp_path / "csv" / table.name))
        pandas_df = stored_book.select(table, *table.fields).toPandas()
        pandas_df.to_csv(tmp_path / "plain" / f"{table.name}_clean.csv", index=False)
    plans = (views.selected_kpis, reporting.monthly_collections)
    expected = [collect_rows(plan(spark, hand_book)) for plan in plans]
    monkeypatch.setattr(CleanedBook, "select", lambda *_: pytest.fail("cleaned again"))
    for input_format in ("parquet", "csv", "plain"):
        assert [
            collect_rows(plan(spark, str(tmp_path / input_format))) for plan in plans
        ] == expected


def test_export_overwrites_previous_output(spark, hand_book, small_book, tmp_path):
    reporting.export_repayments_by_month(spark, small_book, str(tmp_path))
    reporting.export_repayments_by_month(spark, hand_book, str(tmp_path))
    partition_dirs = sorted(tmp_path.glob("*/month=*"))
    assert [folder.name[6:] for folder in partition_dirs] == [
        "2025-02",
        "2025-03",
        "undated",
    ]
    assert read_single_csv(partition_dirs[1])[1:] == [
        ["T3", "L3", "2025-03-01", "300.00", "NACH"]
    ]
    assert read_single_csv(partition_dirs[2])[1:] == [
        ["T4", "L8", "", "600.00", "NEFT"]
    ]


def test_refresh_resumes_after_failure_and_restarts_when_input_changes(
    spark, small_book, tmp_path, monkeypatch
):
    tables = books.build_small_book()
    source = RawFiles(spark, books.write_inputs(tmp_path / "in", tables))
    job = RefreshJob(source, str(tmp_path / "out"))

    def fail_after_partial_write(book, folder):
        Path(folder, exports.REPORT).mkdir(parents=True, exist_ok=True)
        Path(folder, exports.REPORT, "part-0.csv").write_text("report_sec")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(exports, "write_stakeholder_report", fail_after_partial_write)
        job.run()
    with pytest.raises(StageNotReadyError, match="report"):
        job.summary()
    publish.publish_tables(
        load_audited_book(spark, small_book), str(tmp_path / "another book")
    )
    spark.sql("DROP TABLE customers")
    assert job.run() == ["report"]
    assert collect_rows(job.summary()) == [SMALL_BOOK_SUMMARY]
    assert_same_rows(
        collect_rows(spark.table("loans")),
        collect_rows(load_audited_book(spark, source.folder).loans),
    )
    assert job.run() == []
    assert job.run(only="publish") == ["publish"]

    tables["repayments_raw"].append((8, "T8", "L1", "2025-05-01", 950, "UPI"))
    books.write_inputs(tmp_path / "in", tables)
    with pytest.raises(StageNotReadyError):
        job.run(only="report")
    assert job.run() == list(STAGES)
    assert job.summary().first().recovery_rate_pct == 10


def test_refresh_fails_on_missing_columns_before_writing(spark, tmp_path):
    folder = books.write_inputs(tmp_path / "in", books.build_small_book())
    (parquet_path,) = Path(folder, "loans_raw.parquet").iterdir()
    pq.write_table(
        pq.read_table(parquet_path).drop_columns("tenor_months"), parquet_path
    )
    with pytest.raises(MissingColumnsError, match="tenor_months"):
        reporting.full_refresh(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
