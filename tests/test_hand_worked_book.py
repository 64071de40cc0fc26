"""Check results for `books.build_small_book` against hand-calculated values."""

from datetime import date

import pytest
from pytest import approx

from loanbook import CleanedBook, Selection, SlicedBook, sql
from loanbook.errors import DateParseError
from loanbook.metrics import dashboard, exposure, portfolio, report, schedule
from loanbook.plans import load_audited_book
from loanbook.quality import audit
from loanbook.quality.profile import parse_dates_strict
from loanbook.schemas import CUSTOMERS, LOANS
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def book(spark, hand_book):
    return load_audited_book(spark, hand_book)


def test_rules_skip_rows_removed_by_earlier_rules(book):
    rule_counts = collect_rows(
        audit.quality_report(book).select("rule_no", "rows_affected")
    )
    assert rule_counts == list(enumerate([1, 1, 2, 2, *[1] * 12], 1))


def test_scores_are_imputed_before_they_are_clipped(book):
    scores = dict(collect_rows(book.select(CUSTOMERS, "customer_id", "credit_score")))
    assert scores == {"C1": 700, "C2": 650.5, "C3": 900, "C4": 300, "C5": 601}


def test_loans_are_repaired_and_null_dpd_is_preserved(book):
    columns = ("loan_id", "interest_rate", "tenor_months", "days_past_due")
    loans = {
        loan_id: values
        for loan_id, *values in collect_rows(book.select(LOANS, *columns))
    }
    assert len(loans) == 9
    assert loans["L1"] == [10, 12, 0]
    assert loans["L2"] == [9.5, 21, 30]
    assert loans["L5"] == [13, 6, 0]
    assert loans["L6"] == [14, 18, None]


def test_approximate_medians_are_opt_in(book):
    approx_book = CleanedBook(book.source, approximate=True)
    assert dict(collect_rows(approx_book.select(LOANS, "loan_id", "tenor_months")))[
        "L2"
    ] in (18, 24)


def test_empty_bucket_is_zero_filled_in_metric_and_omitted_from_sql_report(book):
    assert collect_rows(portfolio.delinquency_by_bucket(book)) == [
        (1, "0 - Current", 2, 1500, 750, approx(200 / 7)),
        (2, "1-30 DPD", 1, 2000, 2000, approx(100 / 7)),
        (3, "31-60 DPD", 2, 4000, 2000, approx(200 / 7)),
        (4, "61-90 DPD", 0, 0, 0, 0),
        (5, "90+ DPD", 2, 5500, 2750, approx(200 / 7)),
    ]
    sql_buckets = [
        row[1] for row in collect_rows(sql.run_report(book, "delinquency_by_bucket"))
    ]
    assert sql_buckets == ["0 - Current", "1-30 DPD", "31-60 DPD", "90+ DPD"]


def test_only_sql_report_includes_null_segment(book):
    non_null_segments = [("SME", 2, 2, 100), ("Retail", 2, 1, 50), ("Agri", 2, 0, 0)]
    assert [
        row[1:] for row in collect_rows(portfolio.delinquency_by(book))
    ] == non_null_segments
    sql_rows = collect_rows(sql.run_report(book, "delinquency_by_segment"))
    assert [row[1:] for row in sql_rows] == [(None, 1, 1, 100), *non_null_segments]


def test_recovery_counts_each_principal_once(book):
    rates = dict(
        collect_rows(
            portfolio.recovery_rate(book).select("loan_type", "recovery_rate_pct")
        )
    )
    assert rates == approx({None: 5.25, "Auto": 10 / 3, "Home": 20 / 3, "Personal": 0})


def test_recovery_without_payments_is_zero_in_metric_and_null_in_sql_report(book):
    unpaid_book = SlicedBook(book, Selection(loan_types=["Personal"]))
    assert {row[-1] for row in collect_rows(portfolio.recovery_rate(unpaid_book))} == {
        0
    }
    assert collect_rows(sql.run_report(unpaid_book, "portfolio_recovery")) == [(None,)]


def test_avg_dpd_ignores_nulls(book):
    assert collect_rows(portfolio.avg_dpd(book)) == [
        (0, "overall", None, approx(212 / 6)),
        (1, "loan_type", "Home", 61),
        (2, "loan_type", "Auto", 22.5),
    ]


def test_undated_payments_sort_first_as_null_month(book):
    expected = [(1, None, 600), (2, "2025-02", 150), (3, "2025-03", 300)]
    assert collect_rows(portfolio.monthly_collections(book)) == expected
    assert collect_rows(sql.run_report(book, "monthly_collections")) == [
        (*row, 1) for row in expected
    ]


def test_top_risk_states_excludes_null_dpd(book):
    assert collect_rows(sql.run_report(book, "top_risk_states")) == [
        (1, "Delhi", 1, 4000)
    ]


def test_kpi_labels(book):
    assert collect_rows(dashboard.kpis(book))[0][4:] == (
        "₹13,000",
        "57.1%",
        "5.2%",
        "35.3 days",
    )


def test_empty_filter_list_matches_no_rows(book):
    kpis_df = dashboard.kpis(book, Selection(states=[]))
    assert collect_rows(kpis_df) == [(0, 0, None, None, "₹0", "0.0%", None, None)]


def test_filters_cascade_only_from_parent_to_child_tables(book):
    sliced_book = SlicedBook(book, Selection(states=["Gujarat"], loan_types=["Auto"]))
    assert sorted(row[1] for row in collect_rows(sliced_book.customers)) == ["C2", "C4"]
    assert [row[1] for row in collect_rows(sliced_book.loans)] == ["L5"]
    assert sliced_book.repayments.isEmpty()


def test_selection_matches_equivalent_saved_filter(spark, book):
    selection = Selection(segments=["SME", "Retail", "SME", None], loan_types=["Home"])
    filter_df = dashboard.selection_to_filter_df(spark, selection)
    for selection_fn, by_filter_fn in (
        (dashboard.kpis, dashboard.kpis_by_filter),
        (dashboard.charts, dashboard.charts_by_filter),
    ):
        expected = collect_rows(by_filter_fn(book, filter_df).drop("filter_id"))
        assert_same_rows(collect_rows(selection_fn(book, selection)), expected)


def test_report_concatenates_sections_in_order(book):
    report_df = report.report_lines(report.report_sections(book))
    labels = collect_rows(
        report_df.selectExpr("coalesce(dpd_bucket, segment, loan_type)")
    )
    assert [label for (label,) in labels][4:] == [
        *("90+ DPD", "SME", "Retail", "Agri"),
        *("Auto", "Home", "Personal", "Home", "Auto"),
    ]


def test_payments_settle_oldest_instalment_first(book):
    arrears_df = schedule.arrears_from_payments(book, as_of=date(2025, 4, 2))
    assert collect_rows(arrears_df.filter("loan_id = 'L1'")) == [
        ("L1", 3, 1, 150, 99.99, 32, 0)
    ]


def test_monthly_interest_accrues_before_payments_are_applied(book):
    balances_df = schedule.outstanding_balance(book, through=date(2025, 3, 1))
    feb_closing_balance = 1000 + 1000 / 120 - 150
    assert collect_rows(balances_df.filter("loan_id = 'L1'")) == [
        (
            "L1",
            approx(feb_closing_balance * 121 / 120),
            approx((1000 + feb_closing_balance) / 120),
            None,
        )
    ]


def test_default_adds_borrowers_other_loans_to_watchlist(book):
    watchlist_df = exposure.cross_default_watchlist(book)
    assert collect_rows(watchlist_df) == [(3, "L3", "C2", 3000, 31, 1, 5000)]


def test_first_payment_default_counts_only_after_grace_period(book):
    def collect_defaults(as_of: date) -> list[tuple]:
        return collect_rows(schedule.first_payment_defaults(book, as_of, grace_days=10))

    assert collect_defaults(date(2025, 2, 25)) == [("2025-01", "Auto", 1, 0, 0, 0)]
    assert collect_defaults(date(2025, 2, 26)) == [("2025-01", "Auto", 2, 1, 2000, 50)]


def test_strict_load_rejects_invalid_dates_but_allows_nulls(book):
    customers_df = book.source[CUSTOMERS]
    with pytest.raises(DateParseError, match="ingest_seq 2: '2024-02-30'"):
        parse_dates_strict(customers_df, CUSTOMERS)
    parsed_df = parse_dates_strict(
        customers_df.filter("ingest_seq IN (3, 4)"), CUSTOMERS
    )
    assert {row[-1] for row in collect_rows(parsed_df)} == {date(2024, 3, 1), None}
