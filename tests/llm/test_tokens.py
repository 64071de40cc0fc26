"""Tests for tokenization and its two output formats: packed sequences and token files."""

import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanbook.llm import rans, tokens
from loanbook.llm.batches import TextBuffer
from loanbook.llm.packing import SequencePacker, Piece, pack_sequences, pack_stream
from loanbook.llm.token_files import read_token_files, write_token_files
from loanbook.llm.tokens import ID, Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    rank_of,
)

ROWS = [
    *edge_case_rows(),
    *((n, generate_text(n, n * 37 % 400)) for n in reversed(range(120))),
]

open_tokenizer = cache(Tokenizer.from_file)
open_encoder = cache(Encoder)


def plain_ids(text, path=None):
    return (
        open_tokenizer(resolve_tokenizer_path(path))
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def encode_texts(encoder, texts):
    return [
        ids.tolist()
        for ids in encoder.encode(TextBuffer([text.encode() for text in texts]))
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text(" \t\n\x0b\x0c\r\x1c\x85 'sdA1.é́Σ"), max_size=5))
def test_cached_encoder_matches_reference_tokenizer(texts):
    assert encode_texts(open_encoder(resolve_tokenizer_path()), texts) == list(
        map(plain_ids, texts)
    )


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "CACHE_IDS", 300)
    encoder = Encoder(resolve_tokenizer_path())
    for text in [generate_text(seed % 3, 20 * seed) for seed in range(9)]:
        assert encode_texts(encoder, [text, text]) == [plain_ids(text)] * 2


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a  b\n c"
    assert encode_texts(Encoder(path), [text]) == [plain_ids(text, path)]


def test_packer_placement_minimizes_sum_of_squares():
    packer, rng = SequencePacker(20), random.Random(1)
    for size in rng.choices(range(1, 21), k=400):
        counts = Counter({level: int(n) for level, n in enumerate(packer.levels) if n})
        costs = {}
        for level in [0, *(level for level in counts if level + size <= 20)]:
            new_counts = counts + Counter([level + size]) - Counter([level])
            costs[level] = sum(new_counts[level] ** 2 for level in range(1, 20))
        assert packer.best_level(size) == min(
            costs, key=lambda level: (costs[level], -level)
        )
        packer.place(Piece(0, size, 0, np.zeros(size, ID)))


def test_documents_over_half_capacity_pack_without_padding():
    windows = list(
        pack_stream([(n, np.zeros(11, ID)) for n in range(100)], 20, most_open=40)
    )
    assert len(windows) == 55


def test_sequences_contain_every_token_once_with_little_padding(spark):
    docs_df = documents(spark, ROWS, "ids", "pieces").repartition(2)
    sequences = pack_sequences(docs_df, capacity=512).collect()
    actual = []
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, ID).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual += [
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            ]
            offset += piece.length
        assert offset == sequence.n_tokens and not any(ids[offset:])
        assert len(ids) == (offset if offset.bit_count() == 1 else 512)
    tokenized = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in ROWS]
    expected = (
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized
        for token in enumerate(ids)
    )
    assert Counter(actual) == Counter(expected)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 512 for sequence in sequences) <= 2


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000)), st.integers(1, 5), st.data()
)
def test_rans_round_trips_any_range(values, lanes, data):
    ids = np.array(values, np.int64)
    table = rans.FrequencyTable.from_counts(np.bincount(ids, minlength=1))
    frame = rans.encode(ids, table, lanes, steps=3)
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert rans.decode(frame, table).tolist() == values
    assert rans.decode(frame, table, start, end).tolist() == values[start:end]


def test_rans_compresses_near_entropy_and_isolates_corrupt_segments():
    ids = np.random.default_rng(1).zipf(1.2, 200_000) % 50_000
    counts = np.bincount(ids)
    table = rans.FrequencyTable.from_counts(counts)
    frame = rans.encode(ids, table, lanes=64)
    assert 8 * len(frame) < 1.04 * -np.log2(counts[ids] / len(ids)).sum()

    # Simulate corruption: a bit flip in the first segment, and a truncated frame.
    flipped = frame[:2000] + bytes([frame[2000] ^ 1]) + frame[2001:]
    assert (rans.decode(flipped, table, start=20_000) == ids[20_000:]).all()
    wrong_table = rans.FrequencyTable.from_counts(counts + 1)
    for payload, freq_table in [
        (flipped, table),
        (frame[:-1], table),
        (b"", table),
        (frame, wrong_table),
    ]:
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(payload, freq_table)


def test_token_files_round_trip_in_doc_id_order_and_support_range_reads(
    spark, as_if_large, tmp_path
):
    folder = str(tmp_path / "tokens")
    write_token_files(documents(spark, ROWS, "start", "ids"), folder, block_tokens=5000)
    actual = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in ROWS), key=rank_of
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, ID).tolist()) for row in actual
    ) == (sort_rows((doc_id, [*plain_ids(text), 1]) for doc_id, text in ROWS))
    range_df = read_token_files(spark, folder, actual[30].start - 1, actual[70].start)
    assert range_df.orderBy("start").collect() == actual[30:70]


def test_empty_input_produces_no_sequences_or_documents(spark, tmp_path):
    assert pack_sequences(documents(spark, [])).collect() == []
    write_token_files(documents(spark, []), str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
