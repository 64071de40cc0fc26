"""Tests for the predefined corpus queries, run against the sample tables."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanbook.llm import cli, plans, plans_sql
from loanbook.llm.tokens import ID, resolve_tokenizer_path
from loanbook.plans.catalog import discover_plans
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def texts(small_book) -> dict[int, str]:
    table = pq.read_table(f"{small_book}/documents.parquet").to_pydict()
    return dict(sorted(zip(table["doc_id"], table["text"])))


@pytest.mark.parametrize(
    "name", ["common_lines", "benchmark_overlap", "near_duplicate_groups"]
)
def test_plan_matches_reference_sql(spark, medium_book, name):
    result_df = getattr(plans, name)(spark, medium_book)
    with duckdb.connect() as db:
        for table in ("documents", "benchmark"):
            db.read_parquet(f"{medium_book}/{table}.parquet").create_view(table)
        expected = db.sql(getattr(plans_sql, name.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_rows(result_df), expected.fetchall())


def test_token_checksums_match_tokenizer_output(spark, small_book, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], ID)
        for doc_id, text in texts.items()
    }
    offsets = np.cumsum([0, *map(len, ids_by_doc.values())]).tolist()
    expected = [
        (n, start, len(ids), zlib.crc32(ids))
        for (n, ids), start in zip(ids_by_doc.items(), offsets)
    ]
    assert_same_rows(collect_rows(plans.token_file_index(spark, small_book)), expected)

    pieces = plans.packed_pieces(spark, small_book).collect()
    assert sum(piece.length for piece in pieces) == offsets[-1]
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids) and piece.offset + piece.length <= 2048


def test_shards_report_document_size_and_checksum(spark, small_book, texts):
    shards = plans.hilbert_shards(spark, small_book).collect()
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert sorted(row[:3] for row in shards) == expected
    assert {row.shard for row in shards} == set(range(24))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("page_texts", "pages"),
        ("repeated_strings", "documents"),
        ("license_labels", "documents"),
        ("quality_verdicts", "documents"),
    ],
)
def test_cli_writes_one_row_per_input_id(spark, small_book, tmp_path, name, table):
    cli.main(discover_plans(plans), [name, small_book, str(tmp_path / "result")])
    result, source = map(
        pq.read_table, [tmp_path / "result", f"{small_book}/{table}.parquet"]
    )
    assert sorted(result[0].to_pylist()) == sorted(source[0].to_pylist())
