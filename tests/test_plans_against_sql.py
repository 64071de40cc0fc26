"""Check that each plan with a DuckDB reference query returns that query's columns and rows."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from loanbook.plans import rule_trials, views
from loanbook.plans.catalog import PLAN_MODULES, PLANS, discover_plans
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_TABLE_CONF

MAX_CONCURRENT_CASES = 6


class Case(NamedTuple):
    plan: str
    book: str
    statement: str


def generate_cases() -> Iterator[Case]:
    """Yield cases on skewed edge-case data, plus typical and empty books for the larger plans."""
    for module in PLAN_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            statements = vars(importlib.import_module(f"{module.__name__}_sql"))
            extra_books = (
                [] if module in (rule_trials, views) else ["small_book", "empty_book"]
            )
            for name in discover_plans(module):
                if name.upper() in statements:
                    for book in ["awkward_book", *extra_books]:
                        yield Case(name, book, statements[name.upper()])


def check(spark: SparkSession, case: Case, folder: str) -> None:
    """Compare a plan with its reference SQL, isolating the case in its own session and database."""
    session = spark.newSession()
    database = f"{case.plan}_{case.book}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    if case.book == "awkward_book":
        for name, value in LARGE_TABLE_CONF.items():
            session.conf.set(name, value)
    assert_matches_sql(PLANS[case.plan](session, folder), folder, case.statement)


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict[Case, Future]:
    """Run the selected cases concurrently, as each leaves most cores idle during query planning."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {
            case: pool.submit(check, spark, case, request.getfixturevalue(case.book))
            for case in selected_cases
        }


@pytest.mark.parametrize(
    "case", list(generate_cases()), ids=lambda case: f"{case.plan}-{case.book}"
)
def test_plan_matches_reference_sql(outcomes, case):
    outcomes[case].result()
