"""Tests for staging tables in the shared folder, skew joins and determinism under task retries."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from loanbook.llm.documents import aggregate_for_skew_join, disable_broadcast
from loanbook.llm.packing import pack_sequences
from loanbook.llm.staging import store, workbench
from loanbook.llm.token_files import read_token_files, write_token_files
from loanbook.session import settings
from loanbook.sources.scratch import get_shared_folder
from tests.llm.corpus import documents, generate_text

AGGRESSIVE_SKEW_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_workbench_cleans_up_only_its_own_tables(spark):
    with workbench(spark) as materialize:
        temp_df = materialize(spark.range(3))
        stored_df = store(temp_df)
    path = Path(urlparse(temp_df.inputFiles()[0]).path)
    assert (
        path.is_relative_to(urlparse(get_shared_folder(spark)).path)
        and not path.exists()
    )
    assert stored_df.count() == 3


def test_aqe_splits_skewed_partition_when_joining_aggregate(spark):
    join_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select("id", join_key)
    joined_df = df.join(
        disable_broadcast(aggregate_for_skew_join(df, "key", F.count("*"))), "key"
    )
    with settings(spark, AGGRESSIVE_SKEW_CONF):
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_task_retries_with_reordered_rows_produce_same_results(spark, tmp_path):
    def fail_once_then_reorder(batches):
        table = pa.Table.from_batches(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return table.sort_by("text").to_batches()

    rows = [(n, generate_text(n, 9 * n)) for n in range(40)]
    docs_df = store(documents(spark, rows).select("doc_id", "text"))
    results = []
    for name, df in {
        "steady": docs_df,
        "shaky": docs_df.mapInArrow(fail_once_then_reorder, docs_df.schema),
    }.items():
        write_token_files(df, str(tmp_path / name))
        tokens_df = read_token_files(spark, str(tmp_path / name))
        results.append(
            (sorted(tokens_df.collect()), sorted(pack_sequences(df, 256).collect()))
        )
    assert results[0] == results[1]
