import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanbook.llm.batches import TextBuffer
from loanbook.llm.boosting import BoostingParams
from loanbook.llm.documents import read_table
from loanbook.llm.quality import ACCEPT_ALL_MODEL, fit_quality_model, score_quality
from loanbook.llm.text_statistics import text_statistics
from tests.compare import frame, collect_rows
from tests.llm.corpus import edge_case_rows, documents, generate_text, collect_records

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aé# \n\r\x00", max_size=80), max_size=4))
def test_statistics_match_brute_force(texts):
    stats = text_statistics(TextBuffer([text.encode() for text in texts]))
    assert list(zip(*(stats[name] for name in BASE_METRICS))) == list(
        map(counts_by_brute_force, texts)
    )


def test_scores_are_monotonic_only_with_constraints():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 2))
    labels = (
        np.sin(9 * features[:, 0]) + 3 * features[:, 1] - 2 * features[:, 0] > 0.5
    ) * 1.0
    grid = np.mgrid[0:1:40j, 0:1:40j].reshape(2, -1).T
    unconstrained, constrained = (
        BoostingParams().fit(features, labels, signs) for signs in ([0, 0], [-1, 1])
    )
    assert np.mean((unconstrained.probability(features) > 0.5) == labels) > 0.95
    assert np.diff(unconstrained.probability(grid).reshape(40, 40), axis=0).max() > 0.1
    scores = constrained.probability(grid).reshape(40, 40)
    assert (
        np.diff(scores, axis=0).max() <= 1e-12
        and np.diff(scores, axis=1).min() >= -1e-12
    )


def test_model_is_accurate_on_holdout_set(spark, medium_book):
    docs_df, labels_df = (
        read_table(spark, medium_book, name) for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 2 == 0
    model = fit_quality_model(docs_df, labels_df.filter(~is_holdout))
    scored_df = score_quality(docs_df.filter(is_holdout), model).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        collect_rows(scored_df.join(labels_df, "doc_id").select("quality", "kept"))
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_scoring_handles_edge_case_rows_and_labels(spark):
    # Synthetic low-quality documents (odd IDs): every word is followed by symbols.
    rows = [
        (n, generate_text(n, 80).replace(" ", "### " if n % 2 else " "))
        for n in range(40)
    ]
    rows += [
        *edge_case_rows(),
        (50, generate_text(50, 50)),
        (51, generate_text(51, 49)),
        (52, "to and fro " * 30),
    ]
    labels = [(n, 1 - n % 2) for n in range(30)] + [
        (None, 0),
        (2, None),
        (4, 0),
        (777, 0),
    ]
    docs_df = documents(spark, rows, "kept", "quality")
    model = fit_quality_model(
        docs_df, frame(spark, "doc_id long, quality int", labels), 25
    )
    scored_rows = collect_records(score_quality(docs_df, model))
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert tuple(row[name] for name in BASE_METRICS) == counts_by_brute_force(
            row["text"] or ""
        )
        assert row["base_failed"] == (row["n_words"] < 50 or row["doc_id"] == 52)
        assert row["kept"] == (not row["base_failed"] and "#" not in row["text"])


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 60))]], ids=len)
def test_falls_back_to_rules_when_a_label_class_is_missing(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_quality_model(
        docs_df, frame(spark, "doc_id long, quality int", [(1, 0)])
    )
    assert model is ACCEPT_ALL_MODEL
    assert [row["kept"] for row in collect_records(score_quality(docs_df, model))] == [
        True
    ] * len(rows)
