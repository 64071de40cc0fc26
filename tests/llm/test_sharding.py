from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from loanbook.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.compare import frame, collect_rows
from tests.llm.corpus import edge_case_rows, documents, sort_rows, collect_records


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = [(list(cell),) for cell in product(range(1 << bits), repeat=axes)]
    index = hilbert_index([F.col("cell")[axis] for axis in range(axes)], bits)
    path = sorted(
        collect_rows(frame(spark, "cell array<int>", cells).select(index, "cell"))
    )
    assert [position for position, _ in path] == list(range(len(cells)))
    for (_, current_cell), (_, next_cell) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(current_cell, next_cell)) == 1


def test_filter_on_either_dimension_prunes_most_shards(spark, as_if_large, tmp_path):
    grid = [(16 * x + y, "", 3**x, f"s{y:02}") for x, y in product(range(16), repeat=2)]
    docs_df = frame(spark, "doc_id long, text string, size long, source string", grid)
    shards_df = write_shards(
        assign_shards(docs_df, ["size", "source"], 16), str(tmp_path / "shards")
    )
    bounds = compute_shard_bounds(shards_df, ["size", "source"]).collect()
    assert [shard.rows for shard in bounds] == [16] * 16
    assert sum(shard.min_size <= 27 <= shard.max_size for shard in bounds) == 4
    assert sum(shard.min_source <= "s09" <= shard.max_source for shard in bounds) == 4


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "one")], [*edge_case_rows(), *((n, "same") for n in range(90))]],
    ids=len,
)
def test_shards_are_balanced_and_slots_are_contiguous(spark, rows):
    docs_df = documents(spark, rows, "Shard", "curve").withColumn(
        "lang", F.lit(None).cast("string")
    )
    actual = collect_records(assign_shards(docs_df, ["lang", F.length("text")], 7))
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(rows)
    actual.sort(key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in actual)
    assert {counts[shard] for shard in range(7)} <= {len(rows) // 7, len(rows) // 7 + 1}
    expected_slots = [
        (shard, slot) for shard in range(7) for slot in range(counts[shard])
    ]
    assert [(row["shard"], row["slot"]) for row in actual] == expected_slots
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(actual))


def test_long_texts_in_one_cell_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("loanbook.llm.sharding.partitions_for", lambda size, cores: 8)
    text = F.repeat(F.lit("x"), F.when(F.col("id") < 800, 20_000).otherwise(5))
    docs_df = spark.range(8000).select(F.col("id").alias("doc_id"), text.alias("text"))
    sharded_df = assign_shards(docs_df, [F.length("text")], 3)
    partition_sizes = Counter()
    for partition_id, length in collect_rows(
        sharded_df.select(F.spark_partition_id(), F.length("text"))
    ):
        partition_sizes[partition_id] += length
    assert max(partition_sizes.values()) < 1.4 * partition_sizes.total() / 8


def test_shard_assignment_is_independent_of_partitioning_and_broadcasts(
    spark, monkeypatch
):
    def collect_assignments(df):
        sharded_df = assign_shards(df, [F.col("doc_id") % 5, F.length("text")], 4)
        return sorted(collect_rows(sharded_df.select("doc_id", "shard", "slot")))

    docs_df = documents(spark, [(n, "x" * (n % 7)) for n in range(200)])
    expected = collect_assignments(docs_df)
    monkeypatch.setattr("loanbook.llm.documents.MOST_BROADCAST_ROWS", 0)
    assert collect_assignments(docs_df.repartition(5, "text")) == expected
