"""Tests for running ad hoc SQL against a loan book."""

import pytest
from pyspark.errors import AnalysisException

from loanbook import sql
from loanbook.errors import EmptyScriptError
from loanbook.plans import load_audited_book
from tests.compare import collect_rows


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    first = "-- it's; a remark\nSELECT ';', \"a;b\", `c;d`, 'x\\';y'"
    second = "SELECT /* ; */ 2"
    assert sql.split_statements(f"{first};;\n{second};\n-- the end") == [first, second]


def test_statements_can_query_earlier_views_and_cleaned_data(spark, hand_book):
    *_, result = sql.run_script(
        load_audited_book(spark, hand_book),
        """
        CREATE OR REPLACE TEMPORARY VIEW cars AS SELECT * FROM Loans WHERE loan_type = 'Auto';
        SELECT max(tenor_months), count(*) FROM cars
        """,
    )
    assert collect_rows(result) == [(21, 4)]
    spark.catalog.dropTempView("cars")


def test_temp_views_are_dropped_after_error(spark, hand_book):
    with pytest.raises(AnalysisException):
        sql.run_sql(
            load_audited_book(spark, hand_book), "SELECT no_such_column FROM repayments"
        )
    assert "repayments" not in [
        t.name for t in spark.catalog.listTables() if t.isTemporary
    ]


def test_existing_temp_view_is_shadowed_and_preserved(spark, hand_book):
    session = spark.newSession()
    session.range(3).createTempView("loans")
    assert collect_rows(
        sql.run_sql(load_audited_book(session, hand_book), "SELECT count(*) FROM loans")
    ) == [(9,)]
    assert session.table("loans").count() == 3


def test_comment_only_script_raises(spark, hand_book):
    with pytest.raises(EmptyScriptError):
        sql.run_script(load_audited_book(spark, hand_book), "-- nothing; /* at all */")
