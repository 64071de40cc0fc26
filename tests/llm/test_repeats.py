import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm import repeats
from loanbook.llm.induced_sorting import iter_suffixes_descending
from loanbook.llm.repeats import remove_repeated_substrings
from loanbook.llm.spill import SpillQueue
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    rank_of,
    collect_records,
)


def removed_by_brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank_of(row[0])):
        raw = (text or "").encode()
        mask = bytearray(len(raw))
        for pos in range(len(raw) - length + 1):
            if raw[pos : pos + length] in seen:
                mask[pos : pos + length] = b"\1" * length
            seen.add(raw[pos : pos + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(raw, mask) if not is_removed
        )
        results[doc_id, text] = (doc_id, len(raw), spans, kept_bytes)
    return sort_rows(results[row] for row in rows)


def removed(spark, rows, **options):
    records = collect_records(
        remove_repeated_substrings(documents(spark, rows, "n_bytes"), **options)
    )
    columns = ("doc_id", "n_bytes", "removed_spans", "kept_bytes")
    return sort_rows(tuple(row[column] for column in columns) for row in records)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 4),
    st.sampled_from([1, 6, 100]),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, copies, max_lcp, block_size):
    text = bytes(symbols) * copies
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    pairs = zip([len(text), *suffix_array], suffix_array)
    lcp = [
        min(len(os.path.commonprefix([text[a:], text[b:]])), max_lcp) for a, b in pairs
    ]
    blocks = iter_suffixes_descending(
        np.frombuffer(text, np.uint8), 4, max_lcp, block_size
    )
    assert [pair for block in blocks for pair in zip(*block)] == list(
        zip(suffix_array, lcp)
    )


def test_sort_peak_memory_is_well_below_suffix_array_size():
    text = np.frombuffer(generate_text(1, 20_000).encode() * 2, np.uint8)
    tracemalloc.start()
    count = sum(
        len(positions)
        for positions, _ in iter_suffixes_descending(text, 256, 100, 2048)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(text)
    assert peak_bytes < 16 * len(text) / 4


def test_spill_queue_preserves_fifo_order_across_disk_and_memory():
    with SpillQueue(2, capacity=3) as queue:
        queue.push(np.array([0, 0, 1, 1]), np.array([1, 2, 3, 4]))
        queue.push(np.array([0, 1]), np.array([5, 6]))
        assert queue.pop(0, 1).tolist() == [1]
        assert queue.pop(0, 9).tolist() == [2, 5]
        assert queue.pop(1, 9).tolist() == [3, 4, 6]
        assert queue.sizes == [0, 0]


def test_sample_and_edge_case_documents_match_brute_force(spark, small_book):
    sample = pq.read_table(f"{small_book}/documents.parquet").to_pydict()
    substring = "".join(random.Random(1).choices("abcdefghijklmnop", k=100))
    rows = [
        *zip(sample["doc_id"], sample["text"]),
        *edge_case_rows(),
        (1001, f"1{substring}1"),
        (1002, f"2{substring}2"),
        (1003, f"3{substring[:99]}3"),
        (1004, substring[:50]),
        (1005, substring[50:]),
        (1006, "abc" * 500),
        (1007, generate_text(9007, 60)),
    ]
    actual = removed(spark, rows)
    assert actual == removed_by_brute_force(rows, 100)
    deduped = {doc_id: kept_bytes for doc_id, _, _, kept_bytes in actual}
    assert (deduped[1002], deduped[1006], deduped[1007], len(deduped[1003])) == (
        b"22",
        b"abc",
        b"",
        101,
    )


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_spilling_and_splitting_skewed_anchors_preserve_results(
    spark, as_if_large, crowd
):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("aab é", k=rng.randint(0, 120)))) for n in range(80)
    ]
    assert removed(
        spark, rows, length=7, block=512, crowd=crowd
    ) == removed_by_brute_force(rows, 7)


def test_common_phrase_is_not_exploded_into_windows(spark, monkeypatch):
    fragment_counts = []
    original_windows = repeats._windows

    def windows_spy(fragments, length):
        fragment_counts.append(fragments.count())
        return original_windows(fragments, length)

    monkeypatch.setattr(repeats, "_windows", windows_spy)
    # Synthetic documents: a shared phrase padded with random letters.
    rng = random.Random(3)
    phrase = "the very same seventy bytes of text stand in each of these documents. "
    padding = ["".join(rng.choices("abcdefghijklmnopé", k=70)) for _ in range(61)]
    rows = [(n, padding[n] + phrase + padding[n + 1]) for n in range(60)]
    rows += [(100 + n, rows[n][1][5 * n :][:130]) for n in range(12)]
    assert removed(spark, rows, crowd=10) == removed_by_brute_force(rows, 100)
    assert fragment_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []) == []
