"""Check lifetime write-off probabilities by solving the Markov chain's absorption equations."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from loanbook.functions.dates import date_to_month_index
from loanbook.functions.risk import BUCKETS, REPORTING_MONTH, LOAN_STATES, WRITTEN_OFF
from loanbook.plans.analysis import expected_credit_loss, lifetime_write_off_risk
from loanbook.plans.book_sql import SNAPSHOT_CTES, with_book_ctes
from tests import books
from tests.compare import assert_same_rows, collect_rows, run_duckdb


def solve_absorption_probabilities(
    transitions: list[tuple[str, str]],
) -> dict[str, float]:
    counts = np.zeros((len(BUCKETS), len(LOAN_STATES)))
    for from_state, to_state in transitions:
        if from_state in BUCKETS:
            counts[LOAN_STATES.index(from_state), LOAN_STATES.index(to_state)] += 1
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    to_bucket = probabilities[:, : len(BUCKETS)]
    to_write_off = probabilities[:, LOAN_STATES.index(WRITTEN_OFF)]
    can_reach_write_off = (
        np.linalg.matrix_power(np.eye(len(BUCKETS)) + to_bucket, len(BUCKETS))
        @ to_write_off
        > 0
    )
    coefficients = np.eye(len(BUCKETS)) - to_bucket * np.outer(
        can_reach_write_off, can_reach_write_off
    )
    return dict(zip(BUCKETS, np.linalg.solve(coefficients, to_write_off).tolist()))


def compute_outstanding_balance(
    payments: list, balance: float, rate: float | None, disbursement_date: date | None
) -> float:
    last_month = date_to_month_index(REPORTING_MONTH)
    first_month = (
        date_to_month_index(disbursement_date) if disbursement_date else last_month
    ) + 1
    for month in range(first_month, last_month + 1):
        balance *= 1 + (rate or 0) / 1200
        balance -= sum(
            amount
            for payment_month, amount in payments
            if max(payment_month, first_month) == month
        )
        if balance < 0.005:
            return 0.0
    return max(balance, 0.0)


@pytest.mark.parametrize("book", ["medium_book", "awkward_book", "empty_book"])
def test_lifetime_write_off_risk_matches_absorption_probabilities(spark, request, book):
    folder = request.getfixturevalue(book)
    query = """
        SELECT loan_type, dpd_bucket, count(*), sum(principal_amount)::DOUBLE, (
            SELECT list([from_standing, to_standing]) FROM moves JOIN loans l USING (loan_id)
            WHERE l.loan_type = active.loan_type
        )
        FROM active WHERE loan_type IS NOT NULL GROUP BY loan_type, dpd_bucket
    """
    expected = []
    for *row, transitions in run_duckdb(folder, with_book_ctes(query, SNAPSHOT_CTES))[
        1
    ]:
        probability = solve_absorption_probabilities(transitions or [])[row[1]]
        expected.append((*row, probability, row[3] * probability))
    assert_same_rows(collect_rows(lifetime_write_off_risk(spark, folder)), expected)


@pytest.mark.parametrize("book", ["small_book", "awkward_book", "empty_book"])
def test_expected_credit_loss_includes_all_active_loan_balances(spark, request, book):
    folder = request.getfixturevalue(book)
    payments_by_loan = defaultdict(list)
    payments_sql = "SELECT loan_id, payment_date, amount_paid FROM repayments WHERE payment_date NOT NULL"
    for loan_id, payment_date, amount in run_duckdb(
        folder, with_book_ctes(payments_sql)
    )[1]:
        payments_by_loan[loan_id].append(
            (date_to_month_index(payment_date), float(amount))
        )
    query = """
        SELECT loan_type, dpd_bucket,
            list((loan_id, principal_amount::DOUBLE, interest_rate, disbursement_date)),
            (
                SELECT list([from_standing, to_standing]) FROM moves JOIN loans l USING (loan_id)
                WHERE l.loan_type IS NOT DISTINCT FROM active.loan_type
            )
        FROM active GROUP BY loan_type, dpd_bucket
    """
    expected = []
    for loan_type, bucket, loans, transitions in run_duckdb(
        folder, with_book_ctes(query, SNAPSHOT_CTES)
    )[1]:
        exposure = sum(
            compute_outstanding_balance(payments_by_loan[loan_id], *terms)
            for loan_id, *terms in loans
        )
        probability = solve_absorption_probabilities(transitions or [])[bucket]
        expected.append(
            (
                loan_type,
                bucket,
                len(loans),
                exposure,
                probability,
                exposure * probability * 0.6,
            )
        )
    assert_same_rows(
        collect_rows(expected_credit_loss(spark, folder, loss_share=0.6)), expected
    )


def test_closed_cycle_has_zero_write_off_probability(spark, tmp_path):
    histories = {
        "L1": [(0, "Active"), (5, "Active"), (0, "Active")],
        "L2": [(40, "Active"), (0, "Active")],
        "L7": [(40, "Active"), (200, "Written Off"), (0, "Active")],
    }
    snapshots = [
        (date(2026, month, 28), loan_id, *state)
        for loan_id, history in histories.items()
        for month, state in enumerate(history, 1)
    ]
    tables = {
        **books.build_small_book(),
        "loan_snapshots": books.add_row_numbers(snapshots),
    }
    risk_df = lifetime_write_off_risk(spark, books.write_inputs(tmp_path, tables))
    result = risk_df.filter("loan_type = 'Auto'").select(
        "dpd_bucket", "write_off_probability"
    )
    assert dict(collect_rows(result)) == {
        "0 - Current": 0,
        "1-30 DPD": 0,
        "31-60 DPD": 0.5,
    }
