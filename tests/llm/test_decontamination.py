import random

import pytest
from pyspark.sql import functions as F

from loanbook.llm.decontamination import mark_contamination, winnow
from tests.compare import frame
from tests.llm.corpus import (
    alphanumeric_words,
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    collect_records,
)


def hits_by_brute_force(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(min(len(words), max(len(words) - window + 1, 1))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    widths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def assert_matches_brute_force(spark, rows, items, window=10, gram=5):
    benchmark = frame(spark, "item_id long, text string", items).withColumn(
        "id", F.lit(0)
    )
    docs = documents(spark, rows, "contaminated", "words")
    actual = collect_records(mark_contamination(docs, benchmark, window, gram))
    columns = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    assert sort_rows(
        tuple(row[name] for name in columns) for row in actual
    ) == sort_rows(hits_by_brute_force(rows, items, window))
    return {row["doc_id"] for row in actual if row["contaminated"]}


def test_flags_ten_word_overlap_but_not_nine(spark):
    words = generate_text(1, 40).split()
    items = [(10, " ".join(words))] * 2 + [
        (2, "What is 7?"),
        (3, None),
        (4, "?!"),
        (None, "qq zz"),
    ]
    rows = [
        *edge_case_rows(),
        (1, "before " + ",\n".join(words[5:15]).encode().upper().decode()),
        (2, " ".join([*words[:9], "gap", *words[9:18]])),
        (3, "what IS 7"),
        (3, "what IS 7"),
        (3, "what is 77"),
        (None, "a qq_zz b"),
    ]
    assert assert_matches_brute_force(spark, rows, items) == {1, 3, None}


@pytest.mark.parametrize("gram", [1, 3, 9])
def test_finds_all_matching_windows_despite_hash_ties(
    spark, as_if_large, monkeypatch, gram
):
    monkeypatch.setattr("loanbook.llm.documents.MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr("loanbook.llm.decontamination.MOST_BROADCAST_BYTES", 0)
    rng = random.Random(gram)
    texts = [
        (n, " ".join(rng.choices("aabc", k=rng.randint(4, 40)))) for n in range(70)
    ]
    assert_matches_brute_force(spark, texts[6:], texts[:6], window=7, gram=gram)


def test_items_shorter_than_window_require_full_match(spark):
    items = [(length, generate_text(length, length)) for length in range(1, 12)]
    full_rows = [(length, f"before {text} after") for length, text in items]
    truncated_rows = [(-length, text.rpartition(" ")[0]) for length, text in items[:10]]
    assert assert_matches_brute_force(spark, full_rows + truncated_rows, items) == set(
        range(1, 12)
    )


def test_winnowing_density_is_about_two_sevenths(spark):
    df = frame(spark, "text string", [(generate_text(3, 5000),)])
    (n_fingerprints,) = df.select(F.size(winnow(F.split("text", " "), 10, 5))).first()
    assert n_fingerprints == pytest.approx(5000 * 2 / 7, rel=0.1)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    assert not assert_matches_brute_force(spark, rows, items)
