"""Tests for reading and writing CSV. The malformed lines are synthetic test data."""

import csv
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from loanbook.errors import UnclosedQuoteError
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS
from loanbook.session import settings
from loanbook.sources.csv_files import read_csv, read_raw_csv, write_csv
from loanbook.sources.csv_lines import parse_lines
from tests.books import EDGE_CASE_STRINGS, add_row_numbers
from tests.compare import frame, recorded_stages, collect_rows

HEADER = ",".join(CUSTOMERS.fields)


def test_edge_case_text_round_trips_and_is_readable_by_stdlib_csv(spark, tmp_path):
    rows = add_row_numbers(
        [
            (text,)
            for text in [None, "\r", "\n", "a\rb", "\\", "\x00", *EDGE_CASE_STRINGS]
        ]
    )
    source_df = frame(spark, "n int, text string", rows).coalesce(1)
    write_csv(source_df, str(tmp_path / "out"))
    assert (
        collect_rows(read_csv(spark, str(tmp_path / "out"), source_df.schema)) == rows
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file))[1:] == [[str(n), text or ""] for n, text in rows]


@pytest.mark.parametrize("multiline", [True, False])
def test_ingest_seq_follows_file_order_across_splits(spark, tmp_path, multiline):
    ids = iter(range(1, 10_000))
    for part, row_count in ((2, 300), (9, 0), (10, 5), (100, 900)):
        lines = (f"{next(ids)},Retail,Delhi,700,2024-01-01" for _ in range(row_count))
        (tmp_path / f"part-{part}.csv").write_text("\n".join([HEADER, *lines]) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        customers_df = read_raw_csv(
            spark, str(tmp_path), CUSTOMERS, multiline=multiline
        )
    actual = collect_rows(customers_df.select("ingest_seq", "customer_id"))
    assert sorted(actual) == [(n, str(n)) for n in range(1, 1206)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_with_quoted_newlines_is_read_in_parallel(
    spark, tmp_path, line_end
):
    states = [*EDGE_CASE_STRINGS[1:], "\n", 'a\n\n"b",\n', f"x\n{HEADER}\n"] * 3
    with (tmp_path / "one.csv").open("w", newline="", encoding="utf-8") as file:
        rows = [
            (f"C{n}", "Retail\nand more" * (n % 2), s, 700, "")
            for n, s in enumerate(states)
        ]
        csv.writer(file, lineterminator=line_end).writerows([CUSTOMERS.fields, *rows])
        file.write(f'{line_end}last,SME,a 5" gap,700,')
    small_splits = settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"})
    with small_splits, recorded_stages(spark) as stages:
        customers_df = read_raw_csv(
            spark, str(tmp_path / "one.csv"), CUSTOMERS, keep_text=True
        )
    expected = add_row_numbers([(state,) for state in [*states, 'a 5" gap']])
    assert sorted(collect_rows(customers_df.select("ingest_seq", "state"))) == expected
    assert max(stage.numTasks() for stage in stages if stage.outputRecords()) > 10


def test_quoted_carriage_return_does_not_end_row(spark, tmp_path):
    (tmp_path / "one.csv").write_text(f'{HEADER}\nC1,"","a\rb",700,"NA"\n', newline="")
    customers_df = read_raw_csv(spark, str(tmp_path), CUSTOMERS)
    assert collect_rows(customers_df) == [(1, "C1", None, "a\rb", 700, None)]


def test_unclosed_quote_raises_error(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        f'{HEADER}\nC1,"SME,Delhi,700,\nC2,SME,Delhi,700,\n'
    )
    with pytest.raises(UnclosedQuoteError):
        read_raw_csv(spark, str(tmp_path), CUSTOMERS)


def test_raw_reader_handles_reordered_columns_and_null_markers(spark, tmp_path):
    path = tmp_path / "loans.csv"
    header = ",".join(reversed(LOANS.fields)).encode()
    path.write_bytes(header + b"\r\nActive,24.0,junk,NaN,null,10.005,NA,,L1\r\n")
    expected = [1, "L1", None, "NA", Decimal("10.01"), None, None, "junk", 24, "Active"]
    assert collect_rows(read_raw_csv(spark, str(path), LOANS, keep_text=True)) == [
        tuple(expected)
    ]
    expected[3] = None
    assert collect_rows(read_raw_csv(spark, str(path), LOANS)) == [tuple(expected)]


def test_malformed_number_raises_error(spark, tmp_path):
    (tmp_path / "c.csv").write_text(f"{HEADER}\nC1,Retail,Delhi,7oo,2024-01-01\n")
    with pytest.raises(SparkRuntimeException, match="credit_score: '7oo'"):
        read_raw_csv(spark, str(tmp_path), CUSTOMERS)


def test_each_line_is_parsed_or_rejected_with_reason(spark):
    shape_error = (*[None] * 5, "shape")
    number_error = (*[None] * 5, "number")
    quoted_row = ("T1", "L,1", " x ", Decimal("-1.01"), 'say "hi"', None)
    cases = {
        'T1,"L,1", x ,-1.005,"say ""hi"""': quoted_row,
        '"NA",null,"",NaN,': (None,) * 6,
        'T1,L1,d,"7",'
        + '"'
        + '""' * 20_000
        + '"': ("T1", "L1", "d", 7, '"' * 20_000, None),
        "T1,L1,d,0." + "4" * 60 + ",na": ("T1", "L1", "d", Decimal("0.44"), "na", None),
        "T1,L1,d,1": shape_error,
        "T1,L1,d,x,m,": shape_error,
        "T1;L1;d;1;m": shape_error,
        'T1,L"1,d,1,m': shape_error,
        'T1,"L1"x,d,1,m': shape_error,
        'T1,L1,d,1,"m': shape_error,
        "T1,L1,d,12.5%,m": number_error,
        "T1,L1,d, 1,m": number_error,
        "T1,L1,d,1234567890,m": number_error,
        ",".join(REPAYMENTS.fields): number_error,
    }
    texts = ["header", "", None, *cases]
    lines_df = frame(
        spark,
        "line_id bigint, table_name string, file_name string, line_no bigint, line string",
        [(n, "repayments", "f.csv", n, text) for n, text in enumerate(texts, 1)],
    )
    parsed_df = parse_lines(lines_df, REPAYMENTS).select(
        "line", *REPAYMENTS.fields, "reject_reason"
    )
    assert {row[0]: row[1:] for row in collect_rows(parsed_df)} == cases
