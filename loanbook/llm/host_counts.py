"""Count the distinct pages of a host that contain each n-gram, regardless of page grouping.

Each group first emits a short hash prefix per n-gram, which rules out most n-grams as unique to
that group. Full hashes are emitted only for the rest. The partial counts are summed per hash
bucket, and each group receives the totals for its n-grams that also occur on other pages.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.arrays import mark_run_starts, lookup_hashes
from loanbook.llm.boilerplate import Boilerplate, HostStats
from loanbook.llm.documents import (
    MOST_BROADCAST_ROWS,
    aggregate_for_skew_join,
    disable_broadcast,
)
from loanbook.llm.page_groups import GROUP, unpack_pages
from loanbook.llm.staging import Materializer, store, workbench

MAX_PASSES = 3
"""Hashes that take more space than the pages are processed in several passes to limit disk use."""

HASH_BYTES = 8

PREFIX_BITS = 23
"""Prefix bits on top of the bit length of the host's group count. Using fewer only costs space."""

MOST_BROADCAST_BYTES = 16 << 20

GROUPS_PER_BUCKET = 8

INT64_LIST = pa.list_(pa.int64())
COUNT_FIELDS = {"group": pa.int64(), "runs": INT64_LIST, "counts": INT64_LIST}
PARTIAL_COUNTS_SCHEMA = pa.schema(
    {"host": pa.string(), "bucket": pa.int64(), **COUNT_FIELDS}
)
PACKED_COUNTS_SCHEMA = pa.schema(
    [*list(PARTIAL_COUNTS_SCHEMA)[:3], ("tally", pa.binary())]
)
TOTAL_COUNTS_SCHEMA = pa.schema({"host": pa.string(), **COUNT_FIELDS})
SHARED_PREFIXES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "group": pa.int64(),
        "prefixes": pa.int32(),
        "tally": pa.binary(),
    }
)
DUPLICATE_NGRAMS_SCHEMA = pa.schema(
    {"host": pa.string(), "buckets": pa.int64(), "copy": pa.int64(), "runs": INT64_LIST}
)

Batches = Iterator[pa.RecordBatch]


def compute_host_counts(groups_df: DataFrame, method: Boilerplate) -> DataFrame:
    """Materialize host-wide counts for each group of a split host, for `build_host_stats`."""
    split_df = groups_df.filter(F.col("groups") > 1)
    split_df = split_df.withColumn(
        "buckets", F.ceil(F.col("groups") / GROUPS_PER_BUCKET)
    )
    identities_df = split_df.select(
        *GROUP, F.explode(F.array_distinct("identity")).alias("identity")
    )
    page_counts_df = aggregate_for_skew_join(
        identities_df, "host", F.count_distinct("identity").alias("pages")
    )
    result_dfs = [
        split_df.select(*GROUP).join(disable_broadcast(page_counts_df), "host")
    ]
    with workbench(groups_df.sparkSession) as materialize:
        shared_prefixes_df, passes = _find_shared_prefixes(
            split_df, method, materialize
        )
        split_df = split_df.join(
            _find_cross_group_duplicates(identities_df, materialize), GROUP, "left"
        )
        duplicate_counts_df = materialize(
            _count_duplicate_ngrams(
                split_df.filter(F.col("copied").isNotNull()), method, passes
            )
        )
        split_df = split_df.join(shared_prefixes_df, GROUP)
        for turn in range(passes):
            emit_counts = partial(_emit_partial_counts, method, turn, passes)
            partial_counts_df = split_df.mapInArrow(
                emit_counts, from_arrow_schema(PACKED_COUNTS_SCHEMA)
            )
            pass_duplicates_df = duplicate_counts_df.filter(
                F.col("turn") == turn
            ).sortWithinPartitions("host", "bucket", "run")
            partial_counts_df = partial_counts_df.union(
                pass_duplicates_df.mapInArrow(
                    _emit_duplicate_counts, from_arrow_schema(PACKED_COUNTS_SCHEMA)
                )
            )
            by_bucket = partial_counts_df.groupBy("host", "bucket")
            result_dfs.append(
                materialize(
                    by_bucket.applyInArrow(
                        _merge_partial_counts, from_arrow_schema(TOTAL_COUNTS_SCHEMA)
                    )
                )
            )
        return store(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                result_dfs,
            )
        )


def build_host_stats(rows: pa.Table) -> HostStats | None:
    """Combine one group's `compute_host_counts` rows. Return None if the host has just one group."""
    if not len(rows):
        return None
    ngrams = _flatten_column(rows, "runs")
    counts = _flatten_column(rows, "counts")
    order = np.argsort(ngrams)
    return HostStats(pc.max(rows["pages"]).as_py(), ngrams[order], counts[order])


def _find_shared_prefixes(
    groups_df: DataFrame, method: Boilerplate, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return each group's `shared` prefixes and the number of passes their full hashes need."""
    prefixes_df = groups_df.mapInArrow(
        partial(_emit_group_prefixes, method), from_arrow_schema(PACKED_COUNTS_SCHEMA)
    )
    by_bucket = prefixes_df.groupBy("host", "bucket")
    shared_df = materialize(
        by_bucket.applyInArrow(
            _reduce_shared_prefixes, from_arrow_schema(SHARED_PREFIXES_SCHEMA)
        )
    )
    num_prefixes, packed_bytes = shared_df.agg(
        F.sum("prefixes"), F.sum(F.octet_length("tally"))
    ).first()
    (page_bytes,) = groups_df.agg(F.sum(F.octet_length("outlines"))).first()
    passes = (
        min(math.ceil(num_prefixes * HASH_BYTES / page_bytes), MAX_PASSES)
        if num_prefixes
        else 1
    )
    per_group_df = shared_df.groupBy(*GROUP).agg(
        F.collect_list("tally").alias("shared")
    )
    return (
        F.broadcast(per_group_df)
        if (packed_bytes or 0) <= MOST_BROADCAST_BYTES
        else disable_broadcast(per_group_df)
    ), passes


def _prefix_bits(row: dict) -> int:
    return PREFIX_BITS + row["groups"].as_py().bit_length()


def _hash_prefixes(row: dict, ngrams: np.ndarray) -> np.ndarray:
    return (ngrams.view(np.uint64) >> (64 - _prefix_bits(row))).view(np.int64)


def _emit_group_prefixes(method: Boilerplate, batches: Batches) -> Batches:
    """Emit each group's distinct prefixes, range-partitioned into buckets to keep deltas small."""
    for row in _rows(batches):
        _, ngrams = method.runs(unpack_pages(row["outlines"]))
        prefixes = np.sort(_hash_prefixes(row, ngrams))
        prefixes = prefixes[mark_run_starts(prefixes)]
        buckets = prefixes // math.ceil(
            (1 << _prefix_bits(row)) / row["buckets"].as_py()
        )
        yield _pack_bucket_counts(row, buckets, prefixes, np.ones_like(prefixes))


def _reduce_shared_prefixes(reports: pa.Table) -> pa.Table:
    """Return each group's prefixes that also occur in another group."""
    totals = _merge_partial_counts(reports)
    columns = {name: totals[name] for name in GROUP}
    columns["prefixes"] = pc.list_value_length(totals["runs"])
    return pa.table(
        columns | {"tally": _encode_counts(totals["runs"], totals["counts"])},
        SHARED_PREFIXES_SCHEMA,
    )


def _find_cross_group_duplicates(
    identities_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """List each group's page identities `copied` in another group, to avoid double counting."""
    identities_df = identities_df.withColumn("content", F.xxhash64("host", "identity"))
    duplicate_keys_df = aggregate_for_skew_join(
        identities_df, "content", F.count("*").alias("places")
    ).filter("places > 1")
    duplicates_df = materialize(
        identities_df.join(
            disable_broadcast(duplicate_keys_df), "content", "left_semi"
        ).drop("content")
    )
    per_group_df = duplicates_df.groupBy(*GROUP).agg(
        F.collect_list("identity").alias("copied")
    )
    return (
        F.broadcast(per_group_df)
        if duplicates_df.count() <= MOST_BROADCAST_ROWS
        else disable_broadcast(per_group_df)
    )


def _count_duplicate_ngrams(
    groups_df: DataFrame, method: Boilerplate, passes: int
) -> DataFrame:
    """Count the cross-group duplicate pages containing each n-gram, once per page identity."""
    ngrams_df = groups_df.mapInArrow(
        partial(_emit_duplicate_ngrams, method),
        from_arrow_schema(DUPLICATE_NGRAMS_SCHEMA),
    )
    occurrences_df = ngrams_df.select(
        "host", "buckets", "copy", F.explode("runs").alias("run")
    ).distinct()
    counts_df = occurrences_df.groupBy("host", "buckets", "run").count()
    pass_index = F.pmod(F.shiftright("run", 32), F.lit(passes)).alias("turn")
    return counts_df.select(
        "host", F.pmod("run", "buckets").alias("bucket"), pass_index, "run", "count"
    )


def _emit_duplicate_counts(batches: Batches) -> Batches:
    """Emit `_count_duplicate_ngrams` rows as partial counts under the sentinel group -1."""
    for batch in batches:
        by_bucket = pa.table(batch).group_by(["host", "bucket"], use_threads=False)
        collected = by_bucket.aggregate([("run", "list"), ("count", "list")])
        columns = {
            "host": collected["host"],
            "bucket": collected["bucket"],
            "group": [-1] * len(collected),
        }
        packed = _encode_counts(collected["run_list"], collected["count_list"])
        yield from pa.table(
            columns | {"tally": packed}, PACKED_COUNTS_SCHEMA
        ).to_batches()


def _emit_duplicate_ngrams(method: Boilerplate, batches: Batches) -> Batches:
    for row, identities, is_duplicate in _iter_groups(batches):
        page_indices, ngrams = method.runs(unpack_pages(row["outlines"], is_duplicate))
        duplicate_ids = identities[is_duplicate][page_indices]
        distinct = _distinct_pair_indices(ngrams, duplicate_ids)
        yield _collect_lists_by_key(
            DUPLICATE_NGRAMS_SCHEMA,
            row,
            "copy",
            duplicate_ids[distinct],
            runs=ngrams[distinct],
        )


def _emit_partial_counts(
    method: Boilerplate, turn: int, passes: int, batches: Batches
) -> Batches:
    """Emit the shared n-grams of pass `turn`, counting only the pages unique to each group."""
    for row, identities, is_duplicate in _iter_groups(batches):
        page_indices, ngrams = method.runs(unpack_pages(row["outlines"]))
        shared_prefixes = np.concatenate(
            [_decode_counts(packed)[0] for packed in row["shared"].values]
        )
        selected, _ = lookup_hashes(
            _hash_prefixes(row, ngrams), np.sort(shared_prefixes)
        )
        selected = selected[(ngrams[selected] >> 32) % passes == turn]
        selected = selected[
            _distinct_pair_indices(ngrams[selected], identities[page_indices[selected]])
        ]
        starts = np.flatnonzero(mark_run_starts(ngrams[selected]))
        ngrams = ngrams[selected[starts]]
        counts = np.add.reduceat(
            ~is_duplicate[page_indices[selected]], starts, dtype=int
        )
        yield _pack_bucket_counts(row, ngrams % row["buckets"].as_py(), ngrams, counts)


def _pack_bucket_counts(
    row: dict, buckets: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack a group's partial counts into one row per bucket."""
    batch = _collect_lists_by_key(
        PARTIAL_COUNTS_SCHEMA, row, "bucket", buckets, runs=hashes, counts=counts
    )
    packed = _encode_counts(batch["runs"], batch["counts"])
    return batch.drop_columns(["runs", "counts"]).append_column("tally", packed)


def _encode_counts(hash_lists: pa.Array, count_lists: pa.Array) -> pa.Array:
    """Losslessly pack sorted hashes and their counts with delta encoding, byte shuffle and zstd."""
    packed = []
    for hashes, counts in zip(hash_lists, count_lists):
        values = np.stack(
            [np.diff(hashes.values.to_numpy(), prepend=0), counts.values.to_numpy()]
        )
        byte_planes = values.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).copy()
        packed.append(pa.compress(byte_planes.tobytes(), "zstd", asbytes=True))
    return pa.array(packed, pa.binary())


def _decode_counts(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode one `_encode_counts` value into hashes and counts."""
    byte_planes = np.frombuffer(
        pa.input_stream(packed.as_buffer(), compression="zstd").read(), np.uint8
    )
    deltas, counts = (
        byte_planes.reshape(2, 8, -1).transpose(0, 2, 1).copy().view(np.int64)[..., 0]
    )
    return np.cumsum(deltas), counts


def _merge_partial_counts(reports: pa.Table) -> pa.Table:
    """Sum counts by hash and return, per group, the totals above both 1 and its partial count."""
    hashes, counts = zip(*map(_decode_counts, reports["tally"]))
    groups = np.repeat(reports["group"].to_numpy(), list(map(len, hashes)))
    hashes = np.concatenate(hashes)
    counts = np.concatenate(counts)
    _, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
    needs_update = (totals > np.maximum(counts, 1)) & (groups >= 0)
    row = {"host": reports["host"][0]}
    return pa.table(
        _collect_lists_by_key(
            TOTAL_COUNTS_SCHEMA,
            row,
            "group",
            groups[needs_update],
            runs=hashes[needs_update],
            counts=totals[needs_update],
        )
    )


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from (
            dict(zip(batch.schema.names, values)) for values in zip(*batch.columns)
        )


def _iter_groups(batches: Batches) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each group's row, its page identities and a mask of cross-group duplicates."""
    for row in _rows(batches):
        identities = row["identity"].values.to_numpy()
        duplicate_ids = np.array(row["copied"].as_py() or [], np.int64)
        yield row, identities, np.isin(identities, duplicate_ids)


def _distinct_pair_indices(ngrams: np.ndarray, identities: np.ndarray) -> np.ndarray:
    """Return one index per distinct (n-gram, identity) pair, ordered by n-gram hash."""
    order = np.lexsort((identities, ngrams))
    return order[mark_run_starts(ngrams[order], identities[order])]


def _flatten_column(rows: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy()


def _collect_lists_by_key(
    schema: pa.Schema,
    row: dict,
    key_column: str,
    keys: np.ndarray,
    **values: np.ndarray
) -> pa.RecordBatch:
    """Collect `values` into lists per key, with keys in `key_column` and the rest from `row`."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(mark_run_starts(keys[order]))
    columns = {key_column: keys[order[starts]]}
    for name, items in values.items():
        columns[name] = pa.ListArray.from_arrays(
            np.append(starts, len(keys)), items[order]
        )
    constant_columns = {
        name: pa.repeat(row[name], len(starts))
        for name in schema.names
        if name not in columns
    }
    return pa.record_batch(columns | constant_columns, schema)
