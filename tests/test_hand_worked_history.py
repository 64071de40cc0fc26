"""Check history metrics against hand-calculated values for four test loans over four months."""

from datetime import date, datetime

import pytest

from loanbook.operators.groups import keep_first
from loanbook.plans import analysis, feeds, views
from loanbook.plans.catalog import PLANS
from loanbook.schemas import REPAYMENTS, SEQ
from tests import books
from tests.compare import assert_same_rows, collect_rows

MONTH_ENDS = [
    date(2026, 3, 31),
    date(2026, 4, 30),
    date(2026, 5, 31),
    date(2026, 6, 30),
]
_, APRIL, MAY, JUNE = MONTH_ENDS
CURRENT = "0 - Current"
EARLY = "1-30 DPD"
LATE = "31-60 DPD"
WORST = "90+ DPD"

LOANS = [
    ("A", "C1", "Auto", 1200, 10, 12, "2026-03-10", 0, "Active"),
    ("B", "C1", "Auto", 600, 10, 2, "2026-03-20", 40, "Active"),
    ("C", "C1", "Home", 3000, 10, 6, "2026-04-05", 100, "Written Off"),
    ("D", "C1", "Home", 1000, 10, 10, "2026-04-15", 0, "Active"),
]

EXPECTED = {
    "roll_rates": [
        ("2026-04", CURRENT, CURRENT, 1, 50.0),
        ("2026-04", CURRENT, EARLY, 1, 50.0),
        ("2026-05", CURRENT, EARLY, 1, 50.0),
        ("2026-05", CURRENT, WORST, 1, 50.0),
        ("2026-05", EARLY, CURRENT, 1, 100.0),
        ("2026-06", CURRENT, CURRENT, 1, 100.0),
        ("2026-06", EARLY, LATE, 1, 100.0),
        ("2026-06", WORST, "Written Off", 1, 100.0),
    ],
    "vintage_curves": [
        *(("2026-03", months_on_book, 2, 2, 0, 0, 0.0) for months_on_book in range(3)),
        ("2026-03", 3, 2, 2, 1, 0, 0.0),
        ("2026-04", 0, 2, 2, 0, 0, 0.0),
        ("2026-04", 1, 2, 1, 1, 1, 50.0),
        ("2026-04", 2, 2, 2, 1, 1, 50.0),
    ],
    "recovery_curves": [
        ("2026-03", 0, 1800.0, 100.0, 100.0, 100 / 18),
        ("2026-03", 1, 1800.0, 400.0, 500.0, 500 / 18),
        ("2026-03", 2, 1800.0, 100.0, 600.0, 600 / 18),
        ("2026-03", 3, 1800.0, 0.0, 600.0, 600 / 18),
        *(
            ("2026-04", months_on_book, 4000.0, 0.0, 0.0, 0.0)
            for months_on_book in range(2)
        ),
        ("2026-04", 2, 4000.0, 600.0, 600.0, 15.0),
    ],
    "collection_efficiency": [
        ("2026-03", "Auto", 0, 0.0, 100.0, None),
        ("2026-04", "Auto", 2, 400.0, 400.0, 100.0),
        ("2026-05", "Auto", 2, 400.0, 100.0, 25.0),
        ("2026-06", "Auto", 1, 100.0, 0.0, 0.0),
        ("2026-05", "Home", 2, 600.0, 0.0, 0.0),
        ("2026-06", "Home", 2, 600.0, 600.0, 100.0),
    ],
    "collections_by_prior_bucket": [
        ("2026-03", "No snapshot", 1, 1, 100.0),
        ("2026-04", CURRENT, 2, 2, 400.0),
        ("2026-05", EARLY, 1, 1, 100.0),
        ("2026-06", WORST, 1, 1, 200.0),
        ("2026-06", "Closed", 1, 1, 400.0),
        ("2026-07", CURRENT, 1, 1, 100.0),
    ],
    "payment_allocation": [
        (1, "A", date(2026, 3, 15), 1, date(2026, 4, 10), 100, -26, True),
        (2, "A", date(2026, 4, 30), 2, date(2026, 5, 10), 100, -10, True),
        (3, "A", date(2026, 5, 1), 3, date(2026, 6, 10), 100, -40, True),
        (4, "A", date(2026, 7, 2), 4, date(2026, 7, 10), 100, -8, True),
        (5, "B", date(2026, 4, 20), 1, date(2026, 4, 20), 300, 0, True),
        (6, "C", date(2026, 6, 10), 1, date(2026, 5, 5), 200, 36, False),
        (7, "D", date(2026, 6, 15), 1, date(2026, 5, 15), 100, 31, True),
        (7, "D", date(2026, 6, 15), 2, date(2026, 6, 15), 100, 0, True),
        (7, "D", date(2026, 6, 15), 3, date(2026, 7, 15), 100, -30, True),
        (7, "D", date(2026, 6, 15), 4, date(2026, 8, 15), 100, -61, True),
        (8, "D", None, 5, date(2026, 9, 15), 50, None, False),
    ],
    "exposure_bridge": [
        ("2026-04", "Retail", 1800.0, 3000.0, 0.0, 0.0, 0.0, 0.0, 4800.0),
        ("2026-05", "Retail", 4800.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4800.0),
        ("2026-06", "Retail", 4800.0, 0.0, 1000.0, 0.0, 3000.0, 0.0, 2800.0),
    ],
    "cure_rates": [
        (EARLY, 1, 1, 0, 0, 100.0, 1.0),
        (LATE, 1, 0, 0, 0, None, None),
        (WORST, 1, 0, 0, 1, 0.0, None),
    ],
    "snapshot_anomalies": [
        ("C", MAY, "aged_too_fast", APRIL, 0, 95),
        ("D", JUNE, "months_missing", APRIL, 0, 0),
        ("D", JUNE, "reopened", APRIL, 0, 0),
    ],
    "feed_health": [
        ("loan_updates", date(2026, 7, 1), 1, 0, 0, 0),
        ("loan_updates", date(2026, 7, 3), 1, 1, 0, 0),
        ("loan_updates", date(2026, 7, 4), 1, 0, 1, 2),
        ("repayment_feed", date(2026, 7, 1), 2, 0, 1, 3),
    ],
}


def july(day: int) -> datetime:
    return datetime(2026, 7, day, 23)


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    snapshots = [
        *(
            (month_end, "A", dpd, "Active")
            for month_end, dpd in zip(MONTH_ENDS, [0, 10, -1, 0])
        ),
        *(
            (month_end, "B", dpd, "Active")
            for month_end, dpd in zip(MONTH_ENDS, [0, 0, 10, 40])
        ),
        (APRIL, "C", 0, "Active"),
        (MAY, "C", 95, "Active"),
        (JUNE, "C", 100, "Written Off"),
        (APRIL, "D", 0, "Closed"),
        (JUNE, "D", 0, "Active"),
        (APRIL, "A", 70, "Active"),
    ]
    payments = [
        ("T1", "A", "2026-03-15", 100, "UPI"),
        ("T2", "A", "2026-04-30", 100, "UPI"),
        ("T3", "A", "2026-05-01", -100, "UPI"),
        ("T4", "A", "2026-07-02", 100, "UPI"),
        ("T5", "B", "2026-04-20", 300, "UPI"),
        ("T6", "C", "2026-06-10", 200, "UPI"),
        ("T7", "D", "2026-06-15", 400, "UPI"),
        ("T8", "D", None, 50, "UPI"),
    ]
    tables = {
        "customers_raw": [(1, "C1", "Retail", "Delhi", 700, "2024-01-01")],
        "loans_raw": books.add_row_numbers(LOANS),
        "repayments_raw": books.add_row_numbers(payments),
        "loan_snapshots": books.add_row_numbers(snapshots),
        "loan_updates": [
            (1, july(1), july(1), False, "D", "nobody", *LOANS[2][2:]),
            *[(2, july(3), july(3), True, *LOANS[1])] * 2,
            (3, july(4), july(2), None, *LOANS[0][:7], 5, "Active"),
        ],
        "repayment_feed": [
            (7, july(1), "T9", "A", "2026-07-01", 9, "UPI"),
            (5, july(1), "T1", "A", "2026-06-28", 1, "UPI"),
        ],
    }
    return books.write_inputs(tmp_path_factory.mktemp("history"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_hand_calculated_values(spark, history, name):
    assert_same_rows(collect_rows(PLANS[name](spark, history)), EXPECTED[name])


def test_roll_rate_projection_two_months_ahead(spark, history):
    # Of five transitions from current, two stay current, two roll to 1-30 DPD and one to 90+ DPD.
    # Half of the loans in 1-30 DPD cure.
    projected = collect_rows(analysis.roll_rate_projection(spark, history))
    assert_same_rows(
        [row[1:] for row in projected if row[0] == 2 and row[2]],
        [
            (CURRENT, 0.72, 792.0),
            (EARLY, 0.32, 352.0),
            (LATE, 1.4, 1040.0),
            (WORST, 0.16, 176.0),
            ("Written Off", 0.4, 440.0),
        ],
    )


def test_loan_updates_apply_from_effective_date(spark, history):
    assert_same_rows(
        collect_rows(
            feeds.daily_kpi_history(spark, history, last_day=date(2026, 7, 3))
        ),
        [
            (date(2026, 7, 1), 3, 2800.0, 1, 100 / 3, 40 / 3),
            (date(2026, 7, 2), 3, 2800.0, 2, 200 / 3, 15.0),
            (date(2026, 7, 3), 2, 2200.0, 1, 50.0, 2.5),
        ],
    )


def test_feed_rows_are_appended_and_deduplication_prefers_extract(spark, history):
    payments_df = views.all_payment_rows(spark, history)
    assert payments_df.columns == list(REPAYMENTS.columns)
    assert sorted(row[:2] for row in collect_rows(payments_df))[-3:] == [
        (8, "T8"),
        (9, "T1"),
        (10, "T9"),
    ]
    deduplicated_df = keep_first(payments_df, [REPAYMENTS.key], [SEQ])
    assert sorted(row[0] for row in collect_rows(deduplicated_df)) == [*range(1, 9), 10]


def test_recovery_is_sorted_by_loan_type(spark, small_book):
    loan_types = [
        row[0] for row in collect_rows(views.recovery_by_loan_type(spark, small_book))
    ]
    assert len(loan_types) >= 5 and loan_types == sorted(loan_types)


def test_selected_kpis_default_to_unfiltered_book(spark, history):
    assert views.selected_kpis(spark, history).first().active_exposure == 2800
