"""Check that seeding injects exactly the requested defects and that the audit detects them."""

import math

import pytest

from loanbook import Extracts, read_extracts
from loanbook.metrics import dashboard
from loanbook.operators.groups import keep_first
from loanbook.plans import reporting_sql, seeding
from loanbook.quality.audit import AuditedBook, removed_rows
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ
from loanbook.seeding import defects
from loanbook.sources.tables import read_book
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def raw(spark, awkward_book):
    return read_extracts(spark, awkward_book)


def assert_near_rate(observed_count: int, row_count: int, rate: float) -> None:
    assert abs(observed_count - rate * row_count) <= 5 * math.sqrt(rate * row_count) + 1


def pair_originals_with_copies(raw_df, result) -> list[tuple[dict, dict]]:
    """Return (original, copy) pairs, asserting the originals are intact and precede the copies."""
    originals = {row[SEQ]: row.asDict() for row in raw_df.collect()}
    unchanged_df = result.filter("NOT injected AND source_seq IS NULL").select(
        raw_df.columns
    )
    assert_same_rows(collect_rows(unchanged_df), collect_rows(raw_df))
    copies = result.filter("injected").orderBy("source_seq").collect()
    assert [copy[SEQ] - max(originals) for copy in copies] == list(
        range(1, len(copies) + 1)
    )
    assert len({copy.source_seq for copy in copies}) == len(copies)
    return [(originals[copy.source_seq], copy.asDict()) for copy in copies]


def changed_columns(original: dict, copy: dict) -> set[str]:
    return {name for name in original if repr(original[name]) != repr(copy[name])} - {
        SEQ
    }


def test_sample_payments_returns_unchanged_rows(spark, awkward_book, raw):
    sample = collect_rows(seeding.sample_payments(spark, awkward_book))
    assert len(set(sample)) == 1000
    assert set(sample) <= set(collect_rows(raw[REPAYMENTS]))


@pytest.mark.parametrize(
    ("plan", "table", "spoil"),
    [
        (seeding.inject_nulls, CUSTOMERS, lambda value: None),
        (seeding.inject_negatives, REPAYMENTS, lambda value: value and -abs(value)),
    ],
    ids=["nulls", "negatives"],
)
def test_only_sampled_rows_are_corrupted(spark, awkward_book, raw, plan, table, spoil):
    actual = collect_rows(plan(spark, awkward_book, rate=0.3))
    sampled_seqs = {row[0] for row in actual if row[-1]}
    expected = [
        (
            (*row[:4], spoil(row[4]), row[5], True)
            if row[0] in sampled_seqs
            else (*row, False)
        )
        for row in collect_rows(raw[table])
    ]
    assert_same_rows(actual, expected)
    assert_near_rate(len(sampled_seqs), len(actual), 0.3)


def test_injection_is_independent_of_partitioning(raw):
    input_dfs = (raw[LOANS], raw[LOANS].repartition(5, "loan_type"))
    assert_same_rows(
        *(collect_rows(defects.inject_nulls(df, "loan_type", 0.2)) for df in input_dfs)
    )
    assert_same_rows(
        *(collect_rows(defects.inject_duplicates(df, 8)) for df in input_dfs)
    )


def test_conflicting_duplicates_share_one_offset_and_are_deduplicated(
    spark, awkward_book, raw
):
    result = seeding.inject_duplicates(spark, awkward_book)
    pairs = pair_originals_with_copies(raw[LOANS], result)
    dpd = "days_past_due"
    (offset,) = {
        copy[dpd] - source[dpd] for source, copy in pairs if source[dpd] is not None
    }
    assert len(pairs) == 8 and 1 <= offset <= 5
    assert all(changed_columns(*pair) <= {dpd} for pair in pairs)
    tables = (result.select(LOANS.columns), raw[LOANS])
    assert_same_rows(
        *(collect_rows(keep_first(table, ["loan_id"], [SEQ])) for table in tables)
    )


def test_all_rows_are_duplicated_when_count_exceeds_table_size(
    spark, awkward_book, raw
):
    customers = raw[CUSTOMERS]
    result = seeding.inject_duplicates(spark, awkward_book, 1000, table=CUSTOMERS)
    pairs = pair_originals_with_copies(customers, result)
    assert len(pairs) == customers.count()
    assert not any(changed_columns(*pair) for pair in pairs)


def test_cleaning_finds_each_injected_orphan(spark, awkward_book, raw):
    result = seeding.inject_orphans(spark, awkward_book)
    pairs = pair_originals_with_copies(raw[LOANS], result)
    assert [changed_columns(*pair) for pair in pairs] == [
        {"loan_id", "customer_id"}
    ] * 3
    assert len({copy["customer_id"] for _, copy in pairs}) == 1
    book = AuditedBook(
        Extracts.of(raw[CUSTOMERS], result.select(LOANS.columns), raw[REPAYMENTS])
    )
    failed_rules = dict(
        collect_rows(removed_rows(book.verdicts(LOANS)).select(SEQ, "rule"))
    )
    assert all(failed_rules[copy[SEQ]].startswith("orphan") for _, copy in pairs)


def test_audit_counts_match_injected_defects(spark, medium_book, tmp_path):
    report = collect_rows(seeding.defect_drill(spark, medium_book, str(tmp_path)))
    assert len(report) == 10 and all(
        injected == detected > 0 for _, injected, detected in report
    )
    injected_counts = {rule: injected for rule, injected, _ in report}
    appended_counts = [
        count
        for rule, count in injected_counts.items()
        if rule.startswith(("duplicate", "orphan"))
    ]
    assert sorted(appended_counts) == [3, 8, 15, 20]
    loan_count = read_book(spark, str(tmp_path / "original")).loans.count()
    assert_near_rate(
        injected_counts["null_principal_amount_removed"], loan_count, 0.015
    )


def test_audit_counts_match_injected_defects_on_edge_cases(spark, awkward_book):
    report = collect_rows(seeding.defect_drill(spark, awkward_book))
    assert len(report) == 10 and all(
        injected == detected for _, injected, detected in report
    )


def test_renumbering_keys_preserves_metrics(spark, awkward_book, tmp_path):
    seeding.renumber_keys(spark, awkward_book, str(tmp_path))
    renumbered_book = read_book(spark, str(tmp_path))
    assert_matches_sql(
        dashboard.risk_cube(renumbered_book), awkward_book, reporting_sql.RISK_CUBE
    )
