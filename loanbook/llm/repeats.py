"""Exact substring deduplication using sharded suffix arrays.

Each window of `length` bytes selects a content-defined *anchor* (a minimizer), so identical windows
have identical anchors. Consecutive windows with the same anchor form a *fragment*. Partitioning
fragments by anchor therefore colocates all occurrences of a window across the corpus, and a suffix
array built for each shard then finds the duplicates.

Most anchors occur only once, and for those only hashes are shuffled. Identical fragments are
combined before the shuffle, so a text with a million copies is sorted once.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loanbook.llm.arrays import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    mark_run_starts,
    hash_spans,
    sliding_uint64,
    offsets,
    concat_ranges,
)
from loanbook.llm.batches import TextBuffer, make_text_udf
from loanbook.llm.documents import (
    KEY_COLUMNS,
    select_key_and_text,
    broadcast_if_small,
    aggregate_for_skew_join,
    text_or_empty,
    disable_broadcast,
    join_document_results,
)
from loanbook.llm.expressions import bind_once
from loanbook.llm.induced_sorting import UNKNOWN_LCP, iter_suffixes_descending
from loanbook.llm.spill import create_spill_array, create_spill_file
from loanbook.llm.staging import Materializer, store, workbench

PLACE = [*KEY_COLUMNS, "start"]
SPAN = {"start": pa.int32(), "end": pa.int32()}
FRAGMENT = pa.struct({"anchor": pa.int64(), **SPAN, "periodic": pa.bool_()})
PARTS = pa.struct({"parts": pa.list_(FRAGMENT)})
EXCISION = pa.struct({"spans": pa.list_(pa.struct(SPAN)), "rest": pa.binary()})

Batches = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, block: int = 1 << 20, crowd: int = 1000
) -> DataFrame:
    """Add `n_bytes`, `removed_spans` (maximal, half-open, 0-based) and the remaining `kept_bytes`.

    A byte of the UTF-8 text is removed if a `length`-byte substring containing it also starts
    earlier, either in a document with a smaller id or in the same text. Matches are found on the
    original input and may overlap. A span can split a character, so the result is binary.

    Each sort holds `block` suffixes in memory and spills the rest to disk. An anchor with more than
    `crowd` distinct fragments is a hot key. Its fragments are split again using much longer
    anchors, and only those still on hot keys are split into individual windows. Neither setting
    affects the result.

    Null text is treated as empty, and long texts are not truncated. Null ids sort first, and texts
    with the same id are ordered by hash. Duplicate rows count as one document and get the same
    result. Other columns pass through unless they collide with an output column. Empty input
    produces empty output.
    """
    if not 0 < length < UNKNOWN_LCP:
        raise ValueError(f"length must be from 1 to {UNKNOWN_LCP - 1} bytes")
    spark = docs.sparkSession
    texts = select_key_and_text(docs)
    split_udf = make_text_udf(
        spark, partial(_split_into_fragments, length, max(length // 3, 1)), PARTS
    )
    with workbench(spark) as materialize:
        fragment_metadata = materialize(
            texts.select(*KEY_COLUMNS, F.inline(split_udf("text").parts))
        )
        fragments = materialize(
            _extract_fragment_content(
                texts, materialize(_find_repeated_anchors(fragment_metadata))
            )
        )
        duplicate_spans, regular, hot = _classify_fragments(
            fragments, crowd, materialize
        )
        resplit_duplicate_spans, resplit, hot = _classify_fragments(
            materialize(_split_with_longer_anchors(hot, length)), crowd, materialize
        )
        windows = _windows(hot, length)
        suffix_array_spans = (
            regular.unionByName(resplit)
            .repartition(F.xxhash64("anchor"))
            .sortWithinPartitions("anchor", *PLACE)
            .mapInArrow(
                partial(_find_repeated_spans, length, block),
                fragment_metadata.select(*PLACE, "end").schema,
            )
        )
        spans = suffix_array_spans.union(duplicate_spans).union(resplit_duplicate_spans)
        spans = spans.union(_copies(windows, _deduplicate_fragments(windows)))
        spans_by_doc = store(
            spans.groupBy(*KEY_COLUMNS).agg(
                F.collect_set(F.struct(*SPAN)).alias("spans")
            )
        )

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        text_bytes = text_or_empty().cast("binary")
        remove_spans_udf = F.arrow_udf(_remove_spans, from_arrow_type(EXCISION))
        cleaned = remove_spans_udf(
            F.when(doc_result.isNotNull(), text_bytes), F.sort_array(doc_result.spans)
        )
        return {
            "n_bytes": F.octet_length(text_bytes).cast("long"),
            "removed_spans": F.coalesce(cleaned.spans, F.array()),
            "kept_bytes": F.coalesce(cleaned.rest, text_bytes),
        }

    return join_document_results(docs, spans_by_doc, build_output_columns)


def _split_into_fragments(length: int, anchor_bytes: int, texts: TextBuffer) -> dict:
    """Split each text into fragments. A fragment is `periodic` if its anchor repeats within it."""
    num_candidates = length - anchor_bytes + 1
    span = 1
    # Pack the hash into the high 32 bits and the position into the low 32 to break ties leftmost.
    minimizers = (
        sliding_uint64(texts.raw) & LOW_BYTE_MASKS[min(anchor_bytes, 8)]
    ) * HASH_MULTIPLIER & ~LOW_BYTE_MASKS[4]
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    windows = concat_ranges(texts.bounds[:-1], (np.diff(texts.bounds) - length).clip(0))
    run_starts = np.flatnonzero(mark_run_starts(minimizers[windows]))
    anchor_starts = (minimizers[windows[run_starts]] & LOW_BYTE_MASKS[4]).astype(
        np.int64
    )
    anchors = hash_spans(texts.raw, anchor_starts, anchor_starts + anchor_bytes).view(
        np.int64
    )
    text_indices = np.searchsorted(texts.bounds, anchor_starts, "right") - 1
    first_runs = np.flatnonzero(mark_run_starts(anchors, text_indices))
    window_bounds = np.append(run_starts[first_runs], len(windows))
    text_offsets = texts.bounds[text_indices[first_runs]]
    columns = {
        "anchor": anchors[first_runs],
        "start": windows[window_bounds[:-1]] - text_offsets,
        "end": windows[window_bounds[1:] - 1] + length - text_offsets,
        "periodic": np.diff(first_runs, append=len(run_starts)) > 1,
    }
    parts = pa.record_batch(columns, pa.schema(FRAGMENT)).to_struct_array()
    bounds = np.searchsorted(text_indices[first_runs], np.arange(len(texts) + 1))
    return {"parts": pa.ListArray.from_arrays(bounds, parts)}


def _find_repeated_anchors(fragment_metadata: DataFrame) -> DataFrame:
    """Return each document's `parts` whose anchor occurs more than once in the corpus."""
    is_repeated = (F.count("*") > 1) | F.bool_or("periodic")
    anchors = disable_broadcast(
        aggregate_for_skew_join(
            fragment_metadata, "anchor", is_repeated.alias("recurs")
        ).filter("recurs")
    )
    parts = F.collect_set(F.struct(*FRAGMENT.names)).alias("parts")
    return (
        fragment_metadata.join(anchors, "anchor", "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(parts)
    )


def _extract_fragment_content(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate fragment, with its bytes in `content`."""

    def add_content(text_bytes: Column) -> Column:
        return F.transform(
            "parts",
            lambda p: p.withField(
                "content", F.substring(text_bytes, p.start + 1, p.end - p.start)
            ),
        )

    parts = bind_once(text_or_empty().cast("binary"), add_content)
    return texts.join(disable_broadcast(candidates), KEY_COLUMNS).select(
        *KEY_COLUMNS, F.inline(parts)
    )


def _classify_fragments(
    fragments: DataFrame, crowd: int, materialize: Materializer
) -> tuple[DataFrame, ...]:
    """Return the duplicate spans, then the distinct fragments of regular and of hot anchors."""
    distinct = materialize(_deduplicate_fragments(fragments))
    anchor_counts = distinct.groupBy("anchor").count()
    hot_anchors = broadcast_if_small(
        materialize(anchor_counts.filter(F.col("count") > crowd))
    )
    regular, hot = (
        distinct.join(hot_anchors, "anchor", how) for how in ("left_anti", "left_semi")
    )
    return _copies(fragments, distinct), regular, hot


def _split_with_longer_anchors(fragments: DataFrame, length: int) -> DataFrame:
    """Split fragments again using anchors that span most of a window, not just a common phrase."""
    split_udf = make_text_udf(
        fragments.sparkSession,
        partial(_split_into_fragments, length, length - length // 8),
        PARTS,
    )
    start = F.col("start")
    end = F.col("end")
    base = F.col("base")
    parts = fragments.select(
        *KEY_COLUMNS, "content", start.alias("base"), split_udf("content").alias("cut")
    )
    content = F.substring("content", start + 1, end - start)
    return parts.select(
        *KEY_COLUMNS, "content", base, F.inline("cut.parts")
    ).withColumns({"start": base + start, "end": base + end, "content": content})


def _windows(fragments: DataFrame, length: int) -> DataFrame:
    """Explode fragments into one row per window."""
    shifts = F.sequence(F.lit(0), F.col("end") - F.col("start") - length)
    start = F.col("start") + F.col("shift")
    content = F.substring("content", F.col("shift") + 1, length)
    return fragments.withColumn("shift", F.explode(shifts)).withColumns(
        {
            "start": start,
            "end": start + length,
            "content": content,
            "periodic": F.lit(False),
        }
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments by content, keeping the first occurrence in the corpus."""
    dedup_keys = ["anchor", "periodic", "content"]
    first = F.min(F.struct(*PLACE, "end")).alias("first")
    return fragments.groupBy(*dedup_keys).agg(first).select(*dedup_keys, "first.*")


def _copies(fragments: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    return fragments.join(first_occurrences, PLACE, "left_anti").select(*PLACE, "end")


def _find_repeated_spans(length: int, block: int, batches: Batches) -> Batches:
    """Yield repeated spans. Input fragments must be sorted by anchor, then by corpus position."""
    for text, fragments in _iter_shards(batches, block):
        starts = fragments["start"].to_numpy()
        bounds = offsets(fragments["end"].to_numpy() - starts + 1)
        is_repeated = _mark_repeated_windows(text, length, block)
        for offset in range(0, len(text), block):
            positions = offset + np.flatnonzero(is_repeated[offset : offset + block])
            fragment_indices = np.searchsorted(bounds, positions, "right") - 1
            in_bounds = positions + length < bounds[fragment_indices + 1]
            positions, fragment_indices = (
                positions[in_bounds],
                fragment_indices[in_bounds],
            )
            run_starts = np.flatnonzero(
                mark_run_starts(positions - np.arange(len(positions)))
            )
            span_starts = (
                positions[run_starts]
                - bounds[fragment_indices[run_starts]]
                + starts[fragment_indices[run_starts]]
            )
            span_ends = (
                span_starts + np.diff(run_starts, append=len(positions)) - 1 + length
            )
            key = {
                name: fragments[name].take(fragment_indices[run_starts])
                for name in KEY_COLUMNS
            }
            yield pa.record_batch(
                key | {"start": np.int32(span_starts), "end": np.int32(span_ends)}
            )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield the memory-mapped text and fragment metadata of shards of about `size` bytes.

    An anchor is never split across shards. Each fragment is terminated by byte 255, which never
    occurs in UTF-8.
    """
    chunks = _iter_candidate_chunks(batches, max(size // 8, 1))
    chunk = next(chunks, None)
    while chunk is not None:
        with create_spill_file() as file:
            metadata_batches = []
            while chunk is not None and (
                file.tell() <= size * 3 // 4
                or chunk["anchor"][0] == metadata_batches[-1]["anchor"][-1]
            ):
                file.write(b"\xff".join([*chunk["content"].to_pylist(), b""]))
                metadata_batches.append(
                    chunk.drop_columns("content").take(np.arange(len(chunk)))
                )
                chunk = next(chunks, None)
            file.flush()
            yield np.asarray(np.memmap(file, np.uint8, "r")), pa.concat_batches(
                metadata_batches
            )


def _iter_candidate_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Batches:
    """Yield chunks of about `size` bytes, split at anchor boundaries.

    Non-periodic fragments with a unique anchor cannot match and are skipped, except at batch edges.
    """
    for batch in batches:
        run_starts = mark_run_starts(batch["anchor"].to_numpy())
        is_singleton = np.zeros(len(batch), bool)
        is_singleton[1:-1] = run_starts[1:-1] & run_starts[2:]
        batch = batch.filter(
            ~is_singleton | batch["periodic"].to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(mark_run_starts(batch["anchor"].to_numpy()))
        byte_offsets = offsets(batch["end"].to_numpy() - batch["start"].to_numpy())[
            run_starts
        ]
        chunk_bounds = [*run_starts[mark_run_starts(byte_offsets // size)], len(batch)]
        yield from (
            batch[start:end] for start, end in zip(chunk_bounds, chunk_bounds[1:])
        )


def _mark_repeated_windows(text: np.ndarray, length: int, block: int) -> np.ndarray:
    """Return a mask of positions whose `length`-byte window also starts at an earlier position."""
    is_repeated = create_spill_array(len(text) + 1, bool, block)
    last_group_min = len(text)
    for positions, lcp in iter_suffixes_descending(text, 256, length, block):
        positions = np.append(last_group_min, positions)
        group_mins = np.minimum.reduceat(
            positions, np.flatnonzero(np.append(0, lcp) < length)
        )
        is_repeated[positions] = True
        is_repeated[group_mins] = False
        last_group_min = group_mins[-1]
    return is_repeated


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted `spans` and return them with the remaining bytes (null if no spans)."""
    starts, ends = (spans.values.field(name).to_numpy() for name in SPAN)
    bounds = spans.offsets.to_pylist()
    results = [None] * len(texts)
    for row in np.flatnonzero(np.diff(bounds)):
        text, row_slice = texts[row].as_py(), slice(bounds[row], bounds[row + 1])
        max_ends = np.maximum.accumulate(ends[row_slice])
        is_new_span = np.append(True, starts[row_slice][1:] > max_ends[:-1])
        merged_starts, merged_ends = (
            starts[row_slice][is_new_span].tolist(),
            max_ends[np.roll(is_new_span, -1)].tolist(),
        )
        remaining = b"".join(
            text[start:end]
            for start, end in zip([0, *merged_ends], [*merged_starts, len(text)])
        )
        results[row] = (list(zip(merged_starts, merged_ends)), remaining)
    return pa.array(results, EXCISION)
