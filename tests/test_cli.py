"""End-to-end CLI tests covering arguments, console output and written files."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanbook import cli
from loanbook.plans.catalog import PLANS
from tests import books


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_every_plan_is_listed_with_description(run):
    descriptions = dict(
        line.split(None, 1) for line in run("plans").splitlines() if line[:1] == " "
    )
    assert set(descriptions) == set(PLANS)


def test_clean_then_report_show_and_query(run, hand_book, tmp_path):
    assert "invalid_payment_date" in run("clean", hand_book, tmp_path / "clean")
    input_args = (tmp_path / "clean", "--is-clean", "--format", "csv")
    assert "5.25" in run("report", *input_args, tmp_path / "report")
    assert "₹8,500" in run("show", *input_args, "--loan-types", "Home")
    (tmp_path / "mine.sql").write_text(
        "SELECT 1; SELECT sum(amount_paid) FROM repayments"
    )
    assert "1050.00" in run("query", *input_args, "--file", tmp_path / "mine.sql")


def test_save_option_writes_plan_result(spark, run, hand_book, tmp_path):
    run("run", "delinquency_by_bucket", hand_book, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_plan_parameters_are_exposed_as_cli_options(run, hand_book):
    assert "2025-12-01" in run(
        "run", "derive_loan_status", hand_book, "--as-of", "2026-01"
    )
    assert "₹8,500" in run("run", "selected_kpis", hand_book, "--loan-types", "Home")


@pytest.mark.parametrize("name", PLANS)
def test_plan_help_includes_docstring(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["run", name, "--help"])
    assert inspect.getdoc(PLANS[name]) in capsys.readouterr().out


def test_unused_lists_stale_parts_without_deleting_them(run, hand_book, tmp_path):
    run("run", "stream_bucket_exposure", hand_book, "--output", tmp_path)
    stale_parts = sorted(map(Path, run("unused", tmp_path).splitlines()))
    assert [part.parent for part in stale_parts] == [
        tmp_path / "buckets",
        tmp_path / "totals",
    ]
    assert all(part.is_dir() for part in stale_parts)


def test_plan_requires_only_its_own_inputs_and_rejects_missing_columns(
    run, capsys, tmp_path
):
    for name in ("customers_raw", "loans_raw"):
        books.write_file(
            tmp_path / f"{name}.parquet", name, books.build_small_book()[name]
        )
    assert "13000" in run("run", "active_exposure", tmp_path)

    loans_path = tmp_path / "loans_raw.parquet"
    pq.write_table(pq.read_table(loans_path).drop_columns("ingest_seq"), loans_path)
    with pytest.raises(SystemExit, match="1"):
        run("run", "active_exposure", tmp_path)
    assert "lacks ingest_seq" in capsys.readouterr().err


def test_sql_error_is_reported_on_one_line(run, capsys, hand_book):
    with pytest.raises(SystemExit, match="1"):
        run("query", hand_book, "--sql", "SELECT paid FROM repayments")
    assert "`amount_paid`" in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    ("command", "option", "message"),
    [
        ("clean", "--strict-dates", "'2024-02-30'"),
        ("refresh", "--stage=report", "the clean stage must finish"),
    ],
)
def test_validation_failure_reports_error_and_writes_nothing(
    run, capsys, hand_book, tmp_path, command, option, message
):
    with pytest.raises(SystemExit, match="1"):
        run(command, hand_book, tmp_path / "out", option)
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
