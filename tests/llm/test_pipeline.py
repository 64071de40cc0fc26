import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanbook.llm.staging import store
from tests.compare import frame
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    collect_records,
)

SIGNATURE = "Sent from a made-up telephone"
BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        *((n, f"{generate_text(n, 100)}\n{SIGNATURE}") for n in range(12)),
        # Synthetic low-quality documents: every word is followed by symbols.
        *((n, generate_text(n, 100).replace(" ", "$$$ ")) for n in range(20, 32)),
        (40, generate_text(3, 98)),
        (41, f"{generate_text(41, 60)} {BENCHMARK_ITEM}"),
        *edge_case_rows(),
    ]
    docs_df = documents(
        spark, rows, "kept", "contaminated", "n_words", "n_lines"
    ).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    labels = [(n, int(n < 20)) for n in [*range(10), *range(20, 30)]]
    docs_df.write.parquet(f"{folder}/documents.parquet")
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = frame(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_cleans_documents_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, removed_ids = docs_df.dtypes, []
    previous_ids = [row["doc_id"] for row in collect_records(docs_df)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, folder))
        rows = collect_records(docs_df)
        assert docs_df.dtypes == expected_dtypes
        assert all(
            row["kept"] == "mine" and row["n_chars"] == len(row["text"]) for row in rows
        )
        for row in rows:
            previous_ids.remove(row["doc_id"])
        removed_ids.append(sort_rows(previous_ids))
        previous_ids = [row["doc_id"] for row in rows]
    low_quality_ids = sort_rows([*range(20, 32), 9001, 9002, 9003, 9005, 9006, None])
    assert removed_ids == [low_quality_ids, [], [40, 9008], [41]]
    assert [row["doc_id"] for row in rows if SIGNATURE in row["text"]] == [11]

    sequences = corpus_pipeline.run(spark, folder).collect()
    packed_ids = [
        piece.doc_id for row in sequences for piece in row.pieces if piece.start == 0
    ]
    assert sort_rows(packed_ids) == sort_rows(previous_ids)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, " ")]], ids=len)
def test_each_stage_handles_empty_or_blank_input(spark, folder, rows):
    docs_df = documents(spark, rows)
    counts = [
        stage(spark, docs_df, folder).count()
        for _, stage in corpus_pipeline.STAGES[:-1]
    ]
    assert counts == [0, len(rows), len(rows), len(rows)]
    sequences = corpus_pipeline.pack(spark, docs_df, folder).collect()
    assert sum(sequence.n_tokens for sequence in sequences) == len(rows)
