"""Write and read a corpus as compressed token ids, in parallel.

A token folder holds two Parquet tables, so Spark's commit protocol protects writes on any storage:

    frequencies   one row: the frequency table shared by all blocks
    blocks        rANS frames of whole documents, with their `doc_ids` and `lengths`, and each
                  frame's global token offset in `start`
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm import rans
from loanbook.llm.arrays import offsets
from loanbook.llm.documents import text_or_empty
from loanbook.llm.staging import distribute_library, workbench
from loanbook.llm.tokens import END_ID, encode_documents, resolve_tokenizer_path

BLOCK_METADATA_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
}
UNCOMPRESSED_BLOCK_SCHEMA = pa.schema(
    {
        **BLOCK_METADATA_FIELDS,
        "part": pa.int32(),
        "dtype": pa.string(),
        "ids": pa.binary(),
    }
)
COMPRESSED_BLOCK_SCHEMA = pa.schema({**BLOCK_METADATA_FIELDS, "frame": pa.binary()})
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    block_tokens: int = 1 << 19,
) -> None:
    """Encode all texts, each followed by `end_id`, in ascending `doc_id` order into a new `folder`.

    Texts are tokenized once. Only token counts per id and per partition are collected to the driver.

    Null or empty text is encoded as just `end_id`, and a long text simply produces a larger block.
    Null ids sort first, and texts with the same id are ordered by hash. Duplicate rows are all
    written. Other columns are ignored. Empty input produces a folder with no blocks.
    """
    spark = docs.sparkSession
    path = resolve_tokenizer_path(tokenizer)
    distribute_library(spark)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with workbench(spark) as materialize:
        tokenize = partial(_build_uncompressed_blocks, path, end_id, block_tokens)
        uncompressed = materialize(
            sorted_texts.mapInArrow(
                tokenize, from_arrow_schema(UNCOMPRESSED_BLOCK_SCHEMA)
            )
        )
        table = rans.FrequencyTable.from_counts(_count_token_ids(uncompressed))
        partition_sizes = dict(
            sorted(uncompressed.groupBy("part").agg(F.max("end")).collect())
        )
        partition_offsets = dict(
            zip(partition_sizes, offsets(list(partition_sizes.values())).tolist())
        )
        blocks = uncompressed.mapInArrow(
            partial(_compress_blocks, table, partition_offsets),
            from_arrow_schema(COMPRESSED_BLOCK_SCHEMA),
        )
        blocks.write.parquet(f"{folder}/blocks", compression="none")
    # Write the frequencies last, so that the partial output of a failed job cannot be read.
    frequencies = pa.table({"frequencies": [table.frequencies.astype(np.int32)]})
    spark.createDataFrame(frequencies).write.parquet(f"{folder}/frequencies")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, end: int = (1 << 63) - 1
) -> DataFrame:
    """Return a `DOCUMENT_SCHEMA` row for each document starting in the token range [`start`, `end`).

    `ids` holds little-endian 32-bit integers. Blocks and segments outside the range are not
    decoded, so a training job can resume from any offset. Corrupt data fails the read with
    `rans.CorruptBlockError`.
    """
    distribute_library(spark)
    table = rans.FrequencyTable(
        spark.read.parquet(f"{folder}/frequencies").first().frequencies
    )
    blocks = spark.read.schema(from_arrow_schema(COMPRESSED_BLOCK_SCHEMA)).parquet(
        f"{folder}/blocks"
    )
    overlapping_blocks = blocks.filter((F.col("end") > start) & (F.col("start") < end))
    return overlapping_blocks.mapInArrow(
        partial(_decompress_blocks, table, start, end),
        from_arrow_schema(DOCUMENT_SCHEMA),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because they are large."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _batch_documents(
    documents: Iterable[tuple], max_tokens: int
) -> Iterator[list[tuple]]:
    group, num_tokens = [], 0
    for doc_id, ids in documents:
        if group and num_tokens + len(ids) > max_tokens:
            yield group
            group, num_tokens = [], 0
        group.append((doc_id, ids))
        num_tokens += len(ids)
    if group:
        yield group


def _build_uncompressed_blocks(
    path: str, end_id: int, block_tokens: int, batches: Batches
) -> Batches:
    """Tokenize documents into blocks with partition-relative `start` and `end` offsets."""
    start = 0
    for group in _batch_documents(
        encode_documents(batches, path, end_id), block_tokens
    ):
        doc_ids, tokens_by_doc = zip(*group)
        ids = np.concatenate(tokens_by_doc)
        ids = ids.astype(np.min_scalar_type(ids.max()))
        block = {
            "start": start,
            "end": start + len(ids),
            "doc_ids": doc_ids,
            "lengths": list(map(len, tokens_by_doc)),
            "part": TaskContext.get().partitionId(),
            "dtype": ids.dtype.str,
            "ids": ids.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([block], UNCOMPRESSED_BLOCK_SCHEMA)
        start += len(ids)


def _count_token_ids(uncompressed: DataFrame) -> np.ndarray:
    def count_partition_tokens(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for block in _rows(batches):
            new_counts = np.bincount(
                np.frombuffer(block["ids"], block["dtype"]), minlength=len(counts)
            )
            new_counts[: len(counts)] += counts
            counts = new_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partition_counts = uncompressed.select("dtype", "ids").mapInArrow(
        count_partition_tokens, "id long, count long"
    )
    totals = dict(partition_counts.groupBy("id").sum("count").collect())
    return np.array(
        [totals.get(token_id, 0) for token_id in range(max(totals, default=0) + 1)]
    )


def _compress_blocks(
    table: rans.FrequencyTable, before: dict[int, int], batches: Batches
) -> Batches:
    for block in _rows(batches):
        block["start"] += before[block["part"]]
        block["end"] += before[block["part"]]
        block["frame"] = rans.encode(np.frombuffer(block["ids"], block["dtype"]), table)
        yield pa.RecordBatch.from_pylist([block], COMPRESSED_BLOCK_SCHEMA)


def _decompress_blocks(
    table: rans.FrequencyTable, start: int, end: int, batches: Batches
) -> Batches:
    for block in _rows(batches):
        bounds = offsets(block["lengths"])
        start_doc, end_doc = np.searchsorted(bounds[:-1] + block["start"], [start, end])
        if start_doc < end_doc:
            ids = rans.decode(block["frame"], table, bounds[start_doc], bounds[end_doc])
            tokens_by_doc = np.split(
                ids, bounds[start_doc + 1 : end_doc] - bounds[start_doc]
            )
            columns = {
                "doc_id": block["doc_ids"][start_doc:end_doc],
                "start": bounds[start_doc:end_doc] + block["start"],
                "n_tokens": block["lengths"][start_doc:end_doc],
                "ids": [doc_tokens.tobytes() for doc_tokens in tokens_by_doc],
            }
            yield pa.record_batch(columns, DOCUMENT_SCHEMA)
