"""Large-table plans return the same rows while bounding shuffle volume and rows per task."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanbook.book import StoredBook
from loanbook.incremental.months import MonthlyCollections
from loanbook.incremental.payments import PaymentLedger
from loanbook.jobs import exports, publish
from loanbook.models.early_warning import build_behavioral_examples
from loanbook.operators import positions, skew
from loanbook.plans import (
    analysis_sql,
    cleaning_sql,
    load_audited_book,
    reporting_sql,
    seeding_sql,
)
from loanbook.plans.catalog import PLANS
from loanbook.schemas import REPAYMENTS, TABLES
from loanbook.seeding.drill import build_dirty_table
from loanbook.sources.csv_files import read_raw_csv
from loanbook.sources.tables import INPUT_SCHEMAS, read_input, write_book
from tests.compare import assert_matches_sql, frame, recorded_stages, collect_rows

PAYMENTS = 4000
ROWS_PER_TASK = 250
TEXT_BYTES = PAYMENTS * 512


@pytest.fixture(autouse=True)
def every_table_is_large(as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "LARGE_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "SAMPLE_BYTES_PER_PARTITION", 2 << 10)


@pytest.fixture(scope="module")
def wide_book(spark, tmp_path_factory) -> str:
    """Write a synthetic book whose size is dominated by hash padding in `payment_method`."""
    folder = tmp_path_factory.mktemp("wide")
    padding_expr = " || ".join(f"sha2(id || '/{part}', 512)" for part in range(4))
    tables = {
        "customers_raw": """'C' || id AS customer_id, 'Retail' AS segment, 'North' AS state,
            700D AS credit_score, '2024-01-01' AS onboarding_date FROM range(0, 50, 1, 1)""",
        "loans_raw": """'L' || id % 198 AS loan_id, 'C' || id % 51 AS customer_id,
            'Auto' AS loan_type, 900::decimal(18,2) AS principal_amount, 9D AS interest_rate,
            12D AS tenor_months, '2024-02-01' AS disbursement_date, 0 AS days_past_due,
            'Active' AS loan_status FROM range(0, 200, 1, 1)""",
        "repayments_raw": f"""if(id % 50 = 1, NULL, 'T' || id % 3980) AS transaction_id,
            'L' || if(id % 10 = 0, 0, id % 199) AS loan_id,
            string(DATE '2024-03-01' + int(id % 600)) AS payment_date,
            id::decimal(18,2) AS amount_paid, {padding_expr} AS payment_method
            FROM range(0, {PAYMENTS}, 1, 2)""",
        "loan_snapshots": f"""last_day(add_months('2024-03-01', int(id % 20))) AS snapshot_date,
            'L' || if(id % 13 = 0, 0, id % 199) AS loan_id, int(id % 120) AS days_past_due,
            'Active' AS loan_status FROM range(0, {PAYMENTS}, 1, 2)""",
    }
    for name, sql_fragment in tables.items():
        spark.sql(f"SELECT id AS ingest_seq, {sql_fragment}").write.parquet(
            f"{folder}/{name}.parquet"
        )
    for name in INPUT_SCHEMAS.keys() - tables.keys():
        spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def verify_plan_and_get_stages(spark, folder, plan_name, expected_sql) -> list:
    with recorded_stages(spark) as stages:
        assert_matches_sql(PLANS[plan_name](spark, folder), folder, expected_sql)
    return stages


def shuffle_write_ratio(stages) -> float:
    return sum(stage.shuffleWriteBytes() for stage in stages) / TEXT_BYTES


@pytest.mark.parametrize("most_pages", [0, 100])
def test_row_id_set_marks_members_via_broadcast_and_shuffle(
    spark, monkeypatch, most_pages
):
    monkeypatch.setattr(positions, "MOST_BROADCAST_PAGES", most_pages)
    members = [-(2**63), -1025, -1, 0, 63, 64, 1023, 1024, 2**63 - 1]
    non_members = [1 - 2**63, -1024, -2, 1, 31, 65, 5000, 2**63 - 2]
    df = frame(spark, "ingest_seq long", [(n,) for n in members + non_members])
    marked_df = positions.RowIdSet(df.filter(F.col("ingest_seq").isin(members))).mark(
        df, "in"
    )
    assert sorted(collect_rows(marked_df)) == sorted(
        (n, n in members) for n in members + non_members
    )


def test_cleaning_does_not_shuffle_full_payment_rows(spark, wide_book):
    stages = verify_plan_and_get_stages(
        spark, wide_book, "clean_portfolio", cleaning_sql.CLEAN_PORTFOLIO
    )
    assert shuffle_write_ratio(stages) < 0.5


def test_quality_report_matches_sql_on_edge_cases(spark, awkward_book):
    verify_plan_and_get_stages(
        spark, awkward_book, "quality_report", cleaning_sql.QUALITY_REPORT
    )


def test_row_id_set_ranks_across_bitmap_words_pages_and_gaps(spark):
    members = [-(2**63), *range(-1100, 1100), *range(2000, 90_000, 63), 2**63 - 1]
    df = frame(spark, "ingest_seq long", [(n,) for n in members])
    ranked_df = positions.RowIdSet(df).number(df, "rank")
    assert sorted(collect_rows(ranked_df)) == [
        (n, rank) for rank, n in enumerate(members, 1)
    ]


def test_renumbering_shuffles_full_payment_rows_at_most_once(spark, wide_book):
    stages = verify_plan_and_get_stages(
        spark, wide_book, "renumber_keys", seeding_sql.RENUMBER_KEYS
    )
    assert shuffle_write_ratio(stages) < 1.5


def test_multiline_csv_record_does_not_trigger_full_shuffle(spark, wide_book, tmp_path):
    methods = pq.read_table(f"{wide_book}/repayments_raw.parquet")[
        "payment_method"
    ].to_pylist()
    methods[7] = "on\nthree\nlines"
    lines = [",".join(REPAYMENTS.fields), *(f'T,L,,1,"{method}"' for method in methods)]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    with recorded_stages(spark) as stages:
        df = read_raw_csv(spark, str(tmp_path), REPAYMENTS).select(
            "ingest_seq", "payment_method"
        )
        assert sorted(collect_rows(df)) == list(enumerate(methods, 1))
    assert shuffle_write_ratio(stages) < 0.5


def test_ledger_initial_load_shuffles_full_payment_rows_at_most_once(
    spark, wide_book, tmp_path
):
    with recorded_stages(spark) as stages:
        ledger = PaymentLedger(load_audited_book(spark, wide_book), str(tmp_path))
    assert shuffle_write_ratio(stages) < 1.5
    expected_sql = (
        f"SELECT {', '.join(REPAYMENTS.fields)} FROM ({cleaning_sql.CLEAN_REPAYMENTS})"
    )
    assert_matches_sql(ledger.result().drop("message_id"), wide_book, expected_sql)


def read_codecs(folder: Path) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_monthly_collections_initial_load_shuffles_once_and_uses_zstd(
    spark, wide_book, tmp_path
):
    with recorded_stages(spark) as stages:
        MonthlyCollections(load_audited_book(spark, wide_book), str(tmp_path))
    assert shuffle_write_ratio(stages) < 1.5
    assert read_codecs(tmp_path) == {"ZSTD"}


def test_write_and_publish_shuffle_full_payment_rows_at_most_once(
    spark, wide_book, tmp_path
):
    with recorded_stages(spark) as stages:
        book = write_book(load_audited_book(spark, wide_book), f"{tmp_path}/book")
        publish.publish_tables(book, f"{tmp_path}/tables", tables=[REPAYMENTS])
    spark.sql("DROP TABLE repayments")
    assert shuffle_write_ratio(stages) < 1.5
    assert read_codecs(tmp_path) == {"ZSTD"}


def max_rows_per_task(stages) -> float:
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def test_vintage_curves_sort_a_bounded_number_of_rows_per_task(spark, wide_book):
    stages = verify_plan_and_get_stages(
        spark, wide_book, "vintage_curves", analysis_sql.VINTAGE_CURVES
    )
    assert max_rows_per_task(stages) < 2 * ROWS_PER_TASK


def test_payment_snapshot_join_has_bounded_task_size(spark, wide_book):
    expected_sql = analysis_sql.COLLECTIONS_BY_PRIOR_BUCKET
    stages = verify_plan_and_get_stages(
        spark, wide_book, "collections_by_prior_bucket", expected_sql
    )
    assert max_rows_per_task(stages) < 2 * ROWS_PER_TASK


def test_behavioral_examples_are_unchanged_with_bounded_task_size(
    spark, wide_book, monkeypatch
):
    def collect_examples() -> list[tuple]:
        snapshots_df = read_input(spark, wide_book, "loan_snapshots")
        return sorted(
            collect_rows(
                build_behavioral_examples(
                    load_audited_book(spark, wide_book), snapshots_df
                )
            )
        )

    with recorded_stages(spark) as stages:
        actual = collect_examples()
    assert max_rows_per_task(stages) < 2 * ROWS_PER_TASK
    monkeypatch.setattr(skew, "LARGE_BYTES", 1 << 40)
    assert actual == collect_examples()


def test_payment_loan_join_has_bounded_task_size(spark, wide_book):
    expected_sql = (
        f"SELECT ingest_seq, 'Retail' AS segment FROM ({cleaning_sql.CLEAN_REPAYMENTS})"
    )
    with recorded_stages(spark) as stages:
        payments_df = load_audited_book(spark, wide_book).select(
            REPAYMENTS, "ingest_seq", "segment"
        )
        assert_matches_sql(payments_df, wide_book, expected_sql)
    assert max_rows_per_task(stages) < 2 * ROWS_PER_TASK


def test_orphan_key_detection_has_bounded_task_size(spark, wide_book):
    stages = verify_plan_and_get_stages(
        spark, wide_book, "orphan_keys", cleaning_sql.ORPHAN_KEYS
    )
    assert max_rows_per_task(stages) < 2 * ROWS_PER_TASK


def test_monthly_export_shuffles_full_payment_rows_at_most_once(spark, wide_book):
    expected_sql = reporting_sql.EXPORT_REPAYMENTS_BY_MONTH
    stages = verify_plan_and_get_stages(
        spark, wide_book, "export_repayments_by_month", expected_sql
    )
    assert shuffle_write_ratio(stages) < 1.5


def test_large_export_avoids_full_shuffle_and_has_bounded_task_size(spark, wide_book):
    expected_sql = reporting_sql.EXPORT_REPAYMENTS_BY_MONTH
    stages = verify_plan_and_get_stages(
        spark, wide_book, "export_repayments_by_month", expected_sql
    )
    assert shuffle_write_ratio(stages) < 0.5
    assert max_rows_per_task(stages) < 2 * ROWS_PER_TASK


def test_export_is_complete_when_partitions_exceed_concurrent_writers(
    spark, awkward_book, monkeypatch
):
    monkeypatch.setitem(
        exports.WRITE_IN_PLACE, "spark.sql.maxConcurrentOutputFileWriters", "2"
    )
    expected_sql = reporting_sql.EXPORT_REPAYMENTS_BY_MONTH
    verify_plan_and_get_stages(
        spark, awkward_book, "export_repayments_by_month", expected_sql
    )


def test_defect_injection_does_not_shuffle_full_payment_rows(spark, wide_book):
    book = StoredBook(
        *(read_input(spark, wide_book, f"{table}_raw") for table in TABLES)
    )
    with recorded_stages(spark) as stages:
        build_dirty_table(book, REPAYMENTS).write.format("noop").mode(
            "overwrite"
        ).save()
    assert shuffle_write_ratio(stages) < 0.5
