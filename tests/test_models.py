"""Tests for model quality on holdout data and robustness to edge-case rows."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from loanbook.models import classifier, clusters, default_risk
from loanbook.plans import models, load_audited_book
from loanbook.plans.book_sql import SNAPSHOT_CTES, month, with_book_ctes
from loanbook.session import settings
from tests import books
from tests.compare import assert_same_rows, collect_rows, run_duckdb

DEFAULTED_CONDITION = "(loan_status = 'Written Off' OR days_past_due > 90) IS TRUE"
OUTCOMES_SQL = (
    f"SELECT ingest_seq, loan_id, ingest_seq % 5 = 0, {DEFAULTED_CONDITION} FROM loans"
)


def query_expected_rows(folder: str, query: str) -> list[tuple]:
    return run_duckdb(folder, with_book_ctes(query, SNAPSHOT_CTES))[1]


def auc(risk: pd.Series, defaulted: pd.Series) -> float:
    """Compute ROC AUC by pairwise comparison of defaulted and non-defaulted loans."""
    diffs = risk[defaulted].to_numpy()[:, None] - risk[~defaulted].to_numpy()
    return float((np.sign(diffs).mean() + 1) / 2)


def read_report(folder) -> pd.DataFrame:
    (file,) = folder.glob("*.csv")
    return pd.read_csv(file, index_col=0)


def assert_beats_the_credit_score(
    scores: pd.DataFrame, folder: str, output_dir
) -> None:
    holdout = scores[scores.holdout]
    credit_scores = holdout.ingest_seq.map(
        dict(query_expected_rows(folder, "SELECT ingest_seq, credit_score FROM facts"))
    )
    aucs = {
        "model": auc(holdout.default_probability, holdout.defaulted),
        "credit_score": auc(-credit_scores, holdout.defaulted),
    }
    assert aucs["model"] > aucs["credit_score"]
    assert read_report(output_dir / "holdout_quality").auc.to_dict() == pytest.approx(
        aucs
    )


def test_logistic_model_is_calibrated_and_outperforms_credit_score(
    spark, medium_book, tmp_path
):
    scores = models.default_risk_logistic(spark, medium_book, str(tmp_path)).toPandas()
    training = scores[~scores.holdout]
    default_rate = training.defaulted.mean()
    assert training.default_probability.mean() == pytest.approx(default_rate, abs=0.005)
    assert_beats_the_credit_score(scores, medium_book, tmp_path)
    assert read_report(tmp_path / "features").coefficient["score"] < 0


def test_boosted_model_assigns_risk_grades_and_outperforms_credit_score(
    spark, medium_book, tmp_path
):
    result = models.default_risk_boosted(spark, medium_book, str(tmp_path))
    scores = result.toPandas().sort_values(["default_probability", "ingest_seq"])
    assert list(scores.risk_grade) == [
        1 + 10 * rank // len(scores) for rank in range(len(scores))
    ]
    default_rates = scores[scores.holdout].groupby("risk_grade").defaulted.mean()
    assert default_rates[10] > default_rates[1]
    assert_beats_the_credit_score(scores, medium_book, tmp_path)
    assert read_report(tmp_path / "features").importance.sum() == pytest.approx(1)

    rescored_df = models.default_risk_boosted(
        spark, medium_book, saved_in=str(tmp_path)
    )
    assert_same_rows(collect_rows(rescored_df), collect_rows(result))


@pytest.mark.parametrize("book", ["awkward_book", "empty_book"])
def test_every_loan_is_scored_despite_missing_values(spark, request, book):
    folder = request.getfixturevalue(book)
    scores = collect_rows(models.default_risk_logistic(spark, folder))
    assert_same_rows(
        [row[:4] for row in scores], query_expected_rows(folder, OUTCOMES_SQL)
    )
    assert all(0 <= row[4] <= 1 for row in scores)


def build_one_loan_per_customer(count: int) -> books.Tables:
    """Build customers with one loan and a distinct state each. Every third loan is in default."""
    customers = [
        (f"C{n}", f"Segment {n % 7}", f"State {n}", 700, None) for n in range(count)
    ]
    loans = [
        (
            f"L{n}",
            f"C{n}",
            "Auto",
            900,
            9 + n % 3,
            12,
            "2025-01-01",
            n % 3 * 50,
            "Active",
        )
        for n in range(count)
    ]
    return {
        "customers_raw": books.add_row_numbers(customers),
        "loans_raw": books.add_row_numbers(loans),
    }


def test_rare_and_high_cardinality_categories_are_encoded(spark, tmp_path):
    book = load_audited_book(
        spark, books.write_inputs(tmp_path, build_one_loan_per_customer(300))
    )
    examples = default_risk.build_loan_examples(book)
    model = default_risk.fit_logistic(examples)
    names = classifier.feature_names(model)
    for (features,) in model.transform(examples).select("features").collect():
        encoded_columns = [
            names[i].partition("#")[0] for i in features.indices if "#" in names[i]
        ]
        assert encoded_columns == ["segment", "state", "loan_type"]


def test_max_depth_is_tuned_with_only_100_loans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(default_risk, "DEPTHS", (0, 1))
    book = load_audited_book(
        spark, books.write_inputs(tmp_path, build_one_loan_per_customer(100))
    )
    assert (
        default_risk.fit_boosted(default_risk.build_loan_examples(book))
        .stages[-1]
        .getMaxDepth()
        == 1
    )


def test_empty_training_set_yields_untrained_model(
    spark, empty_book, hand_book, caplog
):
    model = default_risk.fit_logistic(
        default_risk.build_loan_examples(load_audited_book(spark, empty_book))
    )
    assert not classifier.is_trained(model) and "no known outcome" in caplog.text
    scores = default_risk.score(
        model, default_risk.build_loan_examples(load_audited_book(spark, hand_book))
    )
    assert {row.default_probability for row in scores.collect()} == {0.5}


def test_early_warning_trains_on_two_monthly_snapshots(spark, tmp_path):
    transitions = [(0, 0), (57, 88), (70, 101)] * 10
    snapshots = [
        (day, f"L{n}", dpd, "Active")
        for n, transition in enumerate(transitions)
        for day, dpd in zip([date(2026, 2, 28), date(2026, 3, 31)], transition)
    ]
    tables = {
        **build_one_loan_per_customer(30),
        "loan_snapshots": books.add_row_numbers(snapshots),
    }
    scores = models.early_warning_scores(spark, books.write_inputs(tmp_path, tables))
    risk = scores.toPandas().groupby("days_past_due").risk
    assert risk.min()[88] > risk.max()[0]


def test_saved_model_scores_and_explains_another_book(
    spark, small_book, awkward_book, tmp_path
):
    models.default_risk_logistic(spark, small_book, str(tmp_path))
    scores = models.default_risk_logistic(spark, awkward_book, saved_in=str(tmp_path))
    reasons = models.default_risk_reasons(
        spark, awkward_book, saved_in=str(tmp_path), most=1
    )
    columns = ("ingest_seq", "default_probability")
    assert all(
        0 <= probability <= 1
        for _, probability in collect_rows(scores.select(*columns))
    )
    assert_same_rows(
        collect_rows(reasons.select(*columns)), collect_rows(scores.select(*columns))
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_book):
    examples = default_risk.build_loan_examples(load_audited_book(spark, small_book))
    flipped = examples.withColumn("defaulted", examples.defaulted != examples.holdout)
    first, second = (
        default_risk.fit_logistic(df).stages[-1] for df in (examples, flipped)
    )
    assert first.coefficients.toArray() == pytest.approx(second.coefficients.toArray())


def test_reason_codes_are_ranked_and_cite_credit_score_only_when_low(spark, small_book):
    reasons = (
        models.default_risk_reasons(spark, small_book)
        .toPandas()
        .sort_values("reason_no")
    )
    scores = dict(
        query_expected_rows(small_book, "SELECT ingest_seq, credit_score FROM facts")
    )
    assert set(reasons.ingest_seq) == set(scores)
    for _, loan_reasons in reasons.dropna(subset="reason_no").groupby("ingest_seq"):
        assert list(loan_reasons.reason_no) == [1, 2, 3][: len(loan_reasons)]
        assert (
            loan_reasons.log_odds_added.is_monotonic_decreasing
            and loan_reasons.log_odds_added.min() > 0
        )
    cited_scores = reasons[reasons.feature == "credit_score"].feature_value.astype(
        float
    )
    assert len(cited_scores) and cited_scores.max() < np.mean(list(scores.values()))


def test_early_warning_passes_out_of_time_validation(spark, medium_book, tmp_path):
    result = models.early_warning_scores(spark, medium_book, str(tmp_path))
    outcomes_sql = f"""
        SELECT loan_id, days_past_due, loan_id IN (
            SELECT loan_id FROM snapshots
            WHERE {DEFAULTED_CONDITION} AND period BETWEEN '2026-04-01' AND '2026-06-01'
        )
        FROM snapshots SEMI JOIN loans USING (loan_id)
        WHERE period = '2026-03-01' AND loan_status = 'Active' AND days_past_due <= 90
    """
    assert_same_rows(
        collect_rows(result.drop("risk")),
        query_expected_rows(medium_book, outcomes_sql),
    )
    scores = result.toPandas()
    assert (
        auc(scores.risk, scores.went_bad)
        >= auc(scores.days_past_due, scores.went_bad) - 0.03
    )
    assert 0.5 < scores.risk.mean() / scores.went_bad.mean() < 2
    assert (tmp_path / "model" / "metadata").exists()


def test_data_after_cutoff_does_not_affect_predictions(spark, tmp_path):
    full_tables = books.awkward()
    full_tables["repayments_raw"] = [
        (seq, f"T{seq}", *rest) for seq, _, *rest in full_tables["repayments_raw"]
    ]
    pre_cutoff_tables = {
        **full_tables,
        "repayments_raw": [
            row for row in full_tables["repayments_raw"] if (row[3] or "") < "2026-04"
        ],
        "loan_snapshots": [
            row for row in full_tables["loan_snapshots"] if row[1] < date(2026, 4, 1)
        ],
    }
    folders = [
        books.write_inputs(tmp_path / name, t)
        for name, t in (("a", full_tables), ("b", pre_cutoff_tables))
    ]
    for plan, outcome_column in (
        (models.early_warning_scores, "went_bad"),
        (models.collections_forecast, "actual_collected"),
    ):
        first, second = (
            {
                row[:2]: row[2]
                for row in collect_rows(plan(spark, folder).drop(outcome_column))
            }
            for folder in folders
        )
        assert first and first == pytest.approx(second)


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, medium_book):
    monthly_sql = (
        f"SELECT segment, {month('payment_date')}, sum(amount_paid)::DOUBLE FROM paid"
    )
    collected = {
        row[:2]: row[2]
        for row in query_expected_rows(medium_book, f"{monthly_sql} GROUP BY ALL")
    }
    segments = {
        s for s, period in collected if s is not None and period and period < "2026-04"
    }
    forecast_rows = collect_rows(models.collections_forecast(spark, medium_book))
    expected_keys = [(segment, f"2026-0{n}") for segment in segments for n in (4, 5, 6)]
    assert_same_rows(
        [row[:3] for row in forecast_rows],
        [(*k, collected.get(k, 0.0)) for k in expected_keys],
    )
    forecast_error = sum(
        abs(forecast - actual) for *_, actual, forecast in forecast_rows
    )
    naive_error = sum(
        abs(collected.get((s, "2026-03"), 0) - actual)
        for s, _, actual, _ in forecast_rows
    )
    assert min(row[3] for row in forecast_rows) >= 0
    assert forecast_error <= naive_error + 0.03 * sum(row[2] for row in forecast_rows)


def test_clusters_are_compact_deterministic_and_profiled(spark, medium_book, tmp_path):
    result = models.borrower_clusters(spark, medium_book, str(tmp_path))
    borrowers = result.toPandas()
    features = borrowers[list(clusters.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(borrowers.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == borrowers.cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), borrowers.cluster].sum() <= 0.6 * points.size
    )
    sizes = read_report(tmp_path / "cluster_profiles").customers
    assert sizes.to_dict() == borrowers.cluster.value_counts().to_dict()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            collect_rows(models.borrower_clusters(spark, medium_book)),
            collect_rows(result),
        )


@pytest.mark.parametrize("book", ["awkward_book", "hand_book", "empty_book"])
def test_borrower_features(spark, request, book):
    folder = request.getfixturevalue(book)
    features_sql = """
        SELECT customer_id, credit_score, ln(sum(principal_amount)),
            least(sum(repaid) / sum(principal_amount), 1)::DOUBLE,
            ln(1 + coalesce(max(days_past_due), 0))
        FROM facts WHERE credit_score IS NOT NULL GROUP BY 1, 2 HAVING sum(principal_amount) > 0
    """
    actual = collect_rows(models.borrower_clusters(spark, folder))
    assert_same_rows(
        [row[:-1] for row in actual], query_expected_rows(folder, features_sql)
    )
