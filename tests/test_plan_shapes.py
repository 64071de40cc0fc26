"""Tests for physical plan properties that affect scalability but are not visible in results."""

import inspect
import re

import pytest

from loanbook.metrics import portfolio
from loanbook.plans import analysis, cleaning, models, load_audited_book, reporting
from loanbook.plans.catalog import PLANS
from loanbook.sources.tables import read_book, write_book

READ_ONLY_PLANS = [
    name
    for name, plan in PLANS.items()
    if "output" not in inspect.signature(plan).parameters
    and plan.__module__ != models.__name__
]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize("name", READ_ONLY_PLANS)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, small_book, explain, name):
    plan = explain(PLANS[name](spark, small_book))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_scan_is_pruned_to_metric_and_validation_columns(spark, small_book, explain):
    assert columns_read(explain(reporting.recovery_rate(spark, small_book))) == {
        *("ingest_seq", "customer_id", "loan_id", "transaction_id"),
        *("loan_type", "principal_amount", "amount_paid"),
    }


def test_stored_book_pushes_down_filters_and_skips_unneeded_joins(
    spark, hand_book, explain, tmp_path
):
    write_book(load_audited_book(spark, hand_book), str(tmp_path))
    plan = explain(portfolio.avg_dpd(read_book(spark, str(tmp_path))))
    assert "EqualTo(loan_status,Active)" in plan
    assert columns_read(plan) == {"loan_type", "loan_status", "days_past_due"}


def test_partial_deduplication_runs_before_shuffle(spark, small_book, explain):
    plan = explain(cleaning.clean_repayments(spark, small_book))
    assert re.search(
        r"Arguments: \[transaction_id#\d+\].*row_number\(\), 1, Partial", plan
    )


def test_worklist_limit_is_applied_before_shuffle_by_state(spark, small_book, explain):
    assert "row_number(), 50, Partial" in explain(
        analysis.collections_worklist(spark, small_book)
    )


def test_large_parent_tables_are_not_broadcast(
    spark, awkward_book, as_if_large, explain
):
    plan = explain(cleaning.clean_repayments(spark, awkward_book))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(loan_id#\d+, _salt", plan)
