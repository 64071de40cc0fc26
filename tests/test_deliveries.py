"""Tests that incremental refreshes match a full recompute, regardless of batching or restarts."""

from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from loanbook.incremental.loans import LoanTable, get_upserted_loan_ids
from loanbook.incremental.maintained import apply_deliveries
from loanbook.incremental.months import MonthlyCollections
from loanbook.incremental.orphans import OrphanQuarantine
from loanbook.incremental.payments import PaymentLedger
from loanbook.incremental.timeline import VersionHistory
from loanbook.incremental.whole_book import IncrementalBook
from loanbook.jobs.exports import read_headline
from loanbook.plans import feeds, feeds_sql, load_audited_book
from loanbook.sources.files import Journal
from loanbook.sources.tables import read_input
from tests import books
from tests.compare import assert_matches_sql, recorded_stages, collect_rows


def july(day: int) -> datetime:
    return datetime(2026, 7, day, 12)


def stop(*_):
    raise OSError("stopped")


parametrize_tables = pytest.mark.parametrize(
    ("kind", "feed_name", "statement"),
    [
        pytest.param(LoanTable, "loan_updates", feeds_sql.UPSERT_LOANS, id="loans"),
        pytest.param(
            VersionHistory,
            "loan_updates",
            feeds_sql.LOAN_VERSION_HISTORY,
            id="versions",
        ),
        pytest.param(
            PaymentLedger, "repayment_feed", feeds_sql.APPEND_REPAYMENTS, id="ledger"
        ),
        pytest.param(
            MonthlyCollections,
            "repayment_feed",
            feeds_sql.RESTATE_MONTHLY_COLLECTIONS,
            id="months",
        ),
    ],
)


@parametrize_tables
def test_incremental_runs_recover_from_failure_and_are_idempotent(
    spark, awkward_book, tmp_path, monkeypatch, kind, feed_name, statement
):
    book = load_audited_book(spark, awkward_book)
    feed_df = read_input(spark, awkward_book, feed_name)
    apply_deliveries(kind(book, str(tmp_path)), feed_df, through=date(2026, 7, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Journal, "append", stop)
        apply_deliveries(kind(book, str(tmp_path)), feed_df)
    apply_deliveries(kind(book, str(tmp_path)), feed_df, days_per_batch=3)

    files_before = sorted(tmp_path.rglob("*"))
    assert_matches_sql(
        apply_deliveries(kind(book, str(tmp_path)), feed_df), awkward_book, statement
    )
    assert sorted(tmp_path.rglob("*")) == files_before


@parametrize_tables
def test_deliveries_with_new_rows_are_reapplied_without_reading_extracts(
    spark, awkward_book, tmp_path, kind, feed_name, statement
):
    feed_df = read_input(spark, awkward_book, feed_name)
    apply_deliveries(
        kind(load_audited_book(spark, awkward_book), str(tmp_path)),
        feed_df.filter("message_id > 300000"),
    )
    stub_book = SimpleNamespace(spark=spark)
    result_df = apply_deliveries(kind(stub_book, str(tmp_path)), feed_df)
    assert_matches_sql(result_df, awkward_book, statement)


def test_stale_update_does_not_restore_deleted_loan_and_rejects_are_quarantined(
    spark, tmp_path
):
    terms = (10, None, "2026-07-01", 0, "Active")
    updates = [
        (july(2), july(2), True, "L1", None, None, None, *terms),
        (july(3), july(1), False, "L1", "C1", "Auto", 5, *terms),
        (july(3), july(3), None, "L20", "C1", "Auto", 5, *terms),
        (july(3), july(3), False, "L2", "C9", "Auto", 5, *terms),
        (july(3), july(3), False, "L3", "C1", "Auto", None, *terms),
        (july(3), july(3), True, None, "C1", "Auto", 5, *terms),
    ]
    tables = {
        **books.build_small_book(),
        "loan_updates": books.add_row_numbers(updates) * 2,
    }
    input_dir = books.write_inputs(tmp_path / "in", tables)
    table = LoanTable(load_audited_book(spark, input_dir), str(tmp_path / "out"))
    result_df = apply_deliveries(
        table, read_input(spark, input_dir, "loan_updates"), days_per_batch=1
    )

    loans = {row.loan_id: row for row in result_df.collect()}
    assert "L1" not in loans
    assert (loans["L20"].tenor_months, loans["L20"].last_message_id) == (21, 3)
    assert loans["L2"].last_message_id is None
    assert sorted(collect_rows(table.quarantine().select("message_id", "refusal"))) == [
        (4, "unknown_customer"),
        (5, "null_principal_amount"),
        (6, "null_loan_id"),
    ]


def test_each_run_is_logged_and_rewrites_only_affected_months(spark, tmp_path):
    feed_rows = [
        (5, july(1), "T7", "L2", "2026-06-30", -10, "UPI"),
        (6, july(1), "T5", "L2", "2026-06-30", 99, "UPI"),
        (7, july(1), "T8", "L11", "2026-06-30", 99, "UPI"),
        (2, july(2), "T7", "L2", "2025-02-03", 20, "UPI"),
    ]
    input_dir = books.write_inputs(
        tmp_path / "in", {**books.build_small_book(), "repayment_feed": feed_rows}
    )
    feed_df = read_input(spark, input_dir, "repayment_feed")
    table = MonthlyCollections(
        load_audited_book(spark, input_dir), str(tmp_path / "out")
    )
    first_run_df = apply_deliveries(table, feed_df, through=date(2026, 7, 1))
    assert collect_rows(first_run_df) == [(date(2026, 7, 1), "2026-06", 1, 10, 10, 1)]
    assert [row.rows_affected for row in table.log().collect()] == [1, 1, 0, 1, 0]

    parts_before = set((tmp_path / "out" / "months").iterdir())
    assert collect_rows(apply_deliveries(table, feed_df)) == [
        (date(2026, 7, 2), "2025-02", 1, 20, 170, 2)
    ]
    (new_part,) = set((tmp_path / "out" / "months").iterdir()) - parts_before
    rewritten_df = spark.read.parquet(str(new_part)).select("collection_month")
    assert sorted(collect_rows(rewritten_df)) == [("2025-02",), ("2026-06",)]
    months = set(collect_rows(table.months()))
    assert months == {(None, 600, 1), ("2025-02", 170, 2), ("2025-03", 300, 1)}
    assert table.log().count() == 10


def test_every_orphan_is_released_once_or_remains_quarantined(
    spark, awkward_book, tmp_path
):
    book = load_audited_book(spark, awkward_book)
    loan_ids_df = get_upserted_loan_ids(
        book, read_input(spark, awkward_book, "loan_updates")
    )
    orphans = collect_rows(OrphanQuarantine(book, str(tmp_path)).waiting())
    OrphanQuarantine(book, str(tmp_path)).release(loan_ids_df.filter("loan_id < 'L16'"))
    quarantine = OrphanQuarantine(book, str(tmp_path))
    released_df = quarantine.release(loan_ids_df)

    assert_matches_sql(released_df, awkward_book, feeds_sql.REMATCH_ORPHANS)
    all_rows = collect_rows(released_df) + collect_rows(quarantine.waiting())
    assert Counter(row[0] for row in all_rows) == Counter(row[0] for row in orphans)


def test_released_payment_returns_to_quarantine_when_loan_is_deleted(spark, tmp_path):
    tables = books.build_small_book()
    tables["repayments_raw"].append((8, "T8", "L11", "junk", -5, "UPI"))
    loan = ("L11", "C1", "Auto", 900, 10, 12, "2025-04-02", 0, "Active")
    tables["loan_updates"], output_dir = [], str(tmp_path / "out")
    for day, is_deleted in enumerate([False, True, False], 1):
        tables["loan_updates"].append((day, july(day), july(day), is_deleted, *loan))
        input_dir = books.write_inputs(tmp_path / "in", tables)
        released_df = feeds.rematch_orphans(spark, input_dir, output_dir)
        pending_df = OrphanQuarantine(
            load_audited_book(spark, input_dir), output_dir
        ).waiting()
        amounts = [
            sorted(row.amount_paid for row in df.collect())
            for df in (released_df, pending_df)
        ]
        assert amounts == ([[], [-5, 70]] if is_deleted else [[5, 70], []])


@parametrize_tables
def test_applying_delivery_does_not_shuffle_full_table(
    spark, medium_book, as_if_large, tmp_path, kind, feed_name, statement
):
    table = kind(load_audited_book(spark, medium_book), str(tmp_path / "state"))
    read_input(spark, medium_book, feed_name).limit(10).write.parquet(
        str(tmp_path / "delivery")
    )
    delivery_df = spark.read.parquet(str(tmp_path / "delivery"))
    with recorded_stages(spark) as stages:
        apply_deliveries(table, delivery_df)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 1000


def test_daily_refresh_is_consistent_after_late_messages_and_failure(
    spark, tmp_path, monkeypatch
):
    tables = books.awkward(seed=3)
    output_dir = str(tmp_path / "out")
    partial_feeds = {
        feed: tables[feed][::2] for feed in (feeds.UPDATES, feeds.PAYMENTS)
    }
    input_dir = books.write_inputs(tmp_path / "in", tables | partial_feeds)
    feeds.daily_book_refresh(spark, input_dir, output_dir, through=date(2026, 7, 5))
    books.write_inputs(tmp_path / "in", tables)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(IncrementalBook, "_claim", stop)
        feeds.daily_book_refresh(spark, input_dir, output_dir)
    history_df = feeds.daily_book_refresh(spark, input_dir, output_dir)
    assert_matches_sql(history_df, input_dir, feeds_sql.DAILY_BOOK_REFRESH)

    latest = max(history_df.collect())
    assert spark.table("global_temp.loans").count() == latest.loans
    assert spark.table("global_temp.repayments").count() == latest.repayments
    unbooked_df = IncrementalBook(
        load_audited_book(spark, input_dir), output_dir
    ).unbooked()
    assert (
        unbooked_df.filter("reason = 'waiting_for_loan'").count()
        == latest.waiting_payments
    )
    headline = read_headline(spark, f"{output_dir}/report").first()
    assert headline.recovery_rate_pct == pytest.approx(latest.recovery_rate_pct)
