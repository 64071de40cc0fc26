from loanbook.llm.lines import drop_common_lines
from tests.llm.corpus import edge_case_rows, documents, sort_rows, collect_records

NOTICE = "All rights reserved."


def run_line_deduplication(spark, rows):
    records = collect_records(
        drop_common_lines(documents(spark, rows, "N_LINES", "line"))
    )
    return sort_rows(
        (r["doc_id"], r["n_lines"], r["dropped_lines"], r["text"]) for r in records
    )


def test_keeps_common_line_only_in_document_with_largest_id(spark, as_if_large):
    short_line = NOTICE[:-1]
    rare_line = "in only two documents"
    accented_line = "Été comes but once a year"
    rows = [
        (None, f"{NOTICE}\nnameless"),
        (
            1,
            f"\t {NOTICE.upper()}\r\n{short_line}\n\n{NOTICE}\n{rare_line}\n{accented_line}\n",
        ),
        (2, f"{short_line}\n{rare_line}\n{NOTICE}\n{accented_line}"),
        (2, f"{short_line}\n{rare_line}\n{NOTICE}\n{accented_line}"),
        (2, NOTICE),
        (3, f"{NOTICE}\n{NOTICE}\n{short_line}\n{accented_line.lower()}"),
    ]
    assert run_line_deduplication(spark, rows) == sort_rows(
        [
            (None, 2, [0], "nameless"),
            (1, 7, [0, 3], f"{short_line}\n\n{rare_line}\n{accented_line}\n"),
            (2, 4, [2], f"{short_line}\n{rare_line}\n{accented_line}"),
            (2, 4, [2], f"{short_line}\n{rare_line}\n{accented_line}"),
            (2, 1, [0], ""),
            (3, 4, [], rows[-1][1]),
        ]
    )


def test_edge_case_rows_are_unchanged(spark):
    expected = [
        (n, (text or "").count("\n") + 1, [], text) for n, text in edge_case_rows()
    ]
    assert run_line_deduplication(spark, edge_case_rows()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert run_line_deduplication(spark, []) == []
