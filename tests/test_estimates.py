"""Sketch and sample estimates stay within their stated error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from loanbook.metrics.estimates import QUANTILES
from loanbook.plans import estimates
from loanbook.plans.book_sql import known, month, with_book_ctes
from tests import books
from tests.compare import collect_rows, run_duckdb


@pytest.fixture(params=["medium_book", "awkward_book", "empty_book"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_expected_rows(folder: str, query: str) -> list[tuple]:
    return run_duckdb(folder, with_book_ctes(query))[1]


def test_imputed_values_approximate_the_median(spark, folder):
    source_tables = {"credit_score": "first_customers", "tenor_months": "kept_loans"}
    actual = collect_rows(estimates.approx_median_imputation(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(source_tables)
    for column, non_null_count, null_count, fill_value in actual:
        values = [
            value
            for (value,) in query_expected_rows(
                folder, f"SELECT {known(column)} FROM {source_tables[column]}"
            )
        ]
        non_null_values = [value for value in values if value is not None]
        assert (non_null_count, null_count) == (
            len(non_null_values),
            values.count(None),
        )
        assert (fill_value is None) == (not non_null_values)
        assert sum(value <= fill_value for value in non_null_values) >= 0.499 * len(
            non_null_values
        )
        assert sum(value >= fill_value for value in non_null_values) >= 0.499 * len(
            non_null_values
        )


def test_quantiles_are_within_their_rank_error(spark, folder):
    expected = query_expected_rows(
        folder,
        f"""SELECT loan_type, {month("payment_date")}, list_sort(list(amount_paid::DOUBLE))
        FROM paid GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_payment_quantiles(spark, folder))
    }
    assert len(actual) == len(expected)
    for *group_key, amounts in expected:
        row_count, *quantiles = actual[tuple(group_key)]
        assert row_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip(QUANTILES.values(), quantiles):
            assert bisect_left(amounts, value) <= (probability + 0.002) * row_count + 1
            assert bisect_right(amounts, value) >= (probability - 0.002) * row_count - 1


def test_distinct_loan_counts_are_within_five_percent(spark, folder):
    expected = query_expected_rows(
        folder,
        f"""SELECT {month("payment_date")}, year(payment_date) * 12 + month(payment_date),
            count(*), list(DISTINCT loan_id)
        FROM repayments WHERE payment_date IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[0]: row[1:]
        for row in collect_rows(estimates.approx_loans_touched(spark, folder))
    }
    assert len(actual) == len(expected)
    for month_label, end_index, payment_count, _ in expected:
        assert actual[month_label][0] == payment_count
        for window_months, estimate in zip((1, 3, math.inf), actual[month_label][1:]):
            loan_ids = {
                loan_id
                for _, index, _, ids in expected
                if 0 <= end_index - index < window_months
                for loan_id in ids
            }
            assert abs(estimate - len(loan_ids)) <= max(2, 0.05 * len(loan_ids))


def assert_heavy_hitters(
    actual: list[tuple], account_type: str, ids: list[str]
) -> None:
    exact_counts = Counter(account for account in ids if account is not None)
    reported = {
        account: (count, total)
        for label, account, count, total in actual
        if label == account_type
    }
    error_bound = 0.001 * exact_counts.total()
    assert {
        account for account, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(reported)
    for account, (count, total) in reported.items():
        assert total == exact_counts.total()
        assert (
            exact_counts[account] >= error_bound
            and abs(count - exact_counts[account]) <= error_bound
        )


def test_heavy_hitters_are_within_error_bound(spark, folder):
    actual = collect_rows(estimates.approx_heavy_accounts(spark, folder))
    for account_type, id_source in (
        ("loan", "loan_id FROM repayments"),
        ("customer", "customer_id FROM loans"),
    ):
        assert_heavy_hitters(
            actual,
            account_type,
            [
                account
                for (account,) in query_expected_rows(folder, f"SELECT {id_source}_raw")
            ],
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    ids = [f"L{n}" for n in range(90_000)]
    ids += [
        f"H{frequency}" for frequency in range(70, 260, 3) for _ in range(frequency)
    ]
    random.Random(1).shuffle(ids)
    payments = books.add_row_numbers(
        [("T", loan_id, None, None, None) for loan_id in ids]
    )
    folder = books.write_inputs(tmp_path, {"repayments_raw": payments}, files=2)
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_accounts(spark, folder)), "loan", ids
    )


def test_stratified_preview_approximates_segment_delinquency_rates(
    spark, folder, tmp_path
):
    expected = query_expected_rows(
        folder,
        """SELECT segment, count(*), count(*) FILTER (days_past_due > 0) / count(*)
        FROM active WHERE segment IS NOT NULL GROUP BY ALL""",
    )
    preview_df = estimates.approx_delinquency_preview(spark, folder, str(tmp_path))
    actual = {row[0]: row[1:] for row in collect_rows(preview_df)}
    assert len(actual) == len(expected)
    for segment, loan_count, rate in expected:
        n = min(loan_count, max(200, math.ceil(loan_count / 10)))
        tolerance = (
            5 * math.sqrt(rate * (1 - rate) / n) + 2 / n if n < loan_count else 1e-12
        )
        assert actual[segment] == (
            loan_count,
            n,
            pytest.approx(100 * rate, abs=100 * tolerance),
        )
    assert {"segment", "weight"} < set(
        spark.read.parquet(str(tmp_path / "sample")).columns
    )
