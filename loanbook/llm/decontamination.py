"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson, Aiken 2003).

A word window's fingerprint is its minimum n-gram hash. Identical windows have identical
fingerprints, so there are no false negatives. Adjacent windows usually share a fingerprint, so a
text has far fewer fingerprints than windows. Matching fingerprints are expanded back into
candidate windows, which are then verified by exact match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.documents import (
    KEY_COLUMNS,
    select_key_and_text,
    broadcast_if_small,
    text_or_empty,
    disable_broadcast,
    join_document_results,
)
from loanbook.llm.expressions import (
    alphanumeric_words,
    bind_once,
    count_alphanumeric_words,
    indices,
    reduce_sliding_windows,
    map_sliding_windows,
)
from loanbook.llm.staging import store, workbench

MOST_BROADCAST_BYTES = 64 << 20
# Hash table overhead per window, excluding the passage text and item id.
ROW_BYTES = 64


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, ngram_size: int = 5
) -> DataFrame:
    """Add `n_words`, sorted `hit_words` (zero-based), sorted `item_ids` and `contaminated`.

    `benchmark` must have `item_id` and `text`. Each sliding window of `window_size` words in an
    item is searched for; shorter items are matched whole. Every word within a match is a hit.
    `ngram_size` only trades fingerprint count against false-positive candidates and never changes
    the result.

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    Items with a null id contribute to `hit_words` but not `item_ids`. Duplicate rows on either side
    count once, and every document row is returned regardless of its id. Other columns pass through
    unless an output column has the same name. Either table may be empty.

    The benchmark may be of any size. Its fingerprints and windows are broadcast only if their
    measured row count and size are within the limits; otherwise a shuffle join is used and Spark
    splits any skewed partitions.
    """
    if window_size < 1 or ngram_size < 1:
        raise ValueError("window and gram must be at least one word")
    texts = select_key_and_text(docs)
    with workbench(docs.sparkSession) as materialize:
        benchmark_windows = materialize(
            _build_benchmark_windows(benchmark, window_size)
        )
        row_bytes = F.octet_length(F.concat_ws(" ", "passage", "item_id")) + ROW_BYTES
        widths, total_bytes = benchmark_windows.agg(
            F.collect_set("width"), F.sum(row_bytes)
        ).first()
        widths = sorted(widths) or [window_size]
        fingerprints = materialize(
            _fingerprint_benchmark(benchmark_windows, widths, ngram_size)
        )
        passages = benchmark_windows.select("passage", "item_id")
        can_broadcast = (total_bytes or 0) <= MOST_BROADCAST_BYTES
        candidates = materialize(
            _fingerprint_texts(texts, widths, ngram_size)
            .join(
                broadcast_if_small(fingerprints), ["width", "fingerprint"], "left_semi"
            )
            .groupBy(*KEY_COLUMNS)
            .agg(F.collect_set(F.struct("width", "first", "last")).alias("runs"))
        )
        hits = store(
            _expand_candidate_windows(
                texts.join(disable_broadcast(candidates), KEY_COLUMNS)
            )
            .join(
                F.broadcast(passages) if can_broadcast else disable_broadcast(passages),
                "passage",
            )
            .select(
                *KEY_COLUMNS,
                "item_id",
                F.explode(F.sequence("first", "last")).alias("word")
            )
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.sort_array(F.collect_set("word")).alias("words"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
    return join_document_results(
        docs.withColumn("n_words", count_alphanumeric_words(text_or_empty())),
        hits,
        lambda result: {
            "hit_words": F.coalesce(result.words, F.array()),
            "item_ids": F.coalesce(result.item_ids, F.array()),
            "contaminated": result.isNotNull(),
        },
    )


def winnow(words: Column, width: int, ngram_size: int) -> Column:
    """Run-length encode window fingerprints as `(width, fingerprint, first, last)` structs."""

    def encode_runs(fingerprints: Column) -> Column:
        def build_run_structs(run_starts: Column) -> Column:
            return F.transform(
                run_starts,
                lambda start, i: F.struct(
                    F.lit(width).alias("width"),
                    fingerprints[start].alias("fingerprint"),
                    start.alias("first"),
                    (
                        F.coalesce(F.get(run_starts, i + 1), F.size(fingerprints)) - 1
                    ).alias("last"),
                ),
            )

        positions = indices(F.size(fingerprints))
        boundaries = F.filter(
            positions, lambda i: ~fingerprints[i].eqNullSafe(F.get(fingerprints, i - 1))
        )
        return bind_once(boundaries, build_run_structs)

    return bind_once(_window_fingerprints(words, width, ngram_size), encode_runs)


def _window_fingerprints(words: Column, width: int, ngram_size: int) -> Column:
    """Return the minimum n-gram hash of each sliding window of `width` words."""
    ngram_size = min(ngram_size, width)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return reduce_sliding_windows(
        reduce_sliding_windows(hashes, ngram_size, F.xxhash64),
        width - ngram_size + 1,
        F.least,
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        width = F.greatest(F.least(F.size(words), F.lit(window_size)), F.lit(1))
        return map_sliding_windows(words, width, lambda window: window)

    windows = benchmark.select(
        "item_id",
        F.explode(bind_once(alphanumeric_words(text_or_empty()), build_windows)).alias(
            "words"
        ),
    )
    return windows.select(
        "item_id",
        F.size("words").alias("width"),
        F.array_join("words", " ").alias("passage"),
    ).distinct()


def _fingerprint_benchmark(
    windows: DataFrame, widths: list[int], ngram_size: int
) -> DataFrame:
    words = F.split("passage", " ")
    width_cases = (
        F.when(
            F.col("width") == width, _window_fingerprints(words, width, ngram_size)[0]
        )
        for width in widths
    )
    return windows.select(
        "width", F.coalesce(*width_cases).alias("fingerprint")
    ).distinct()


def _fingerprint_texts(
    texts: DataFrame, widths: list[int], ngram_size: int
) -> DataFrame:
    runs = bind_once(
        alphanumeric_words(F.col("text")),
        lambda words: F.concat(*(winnow(words, width, ngram_size) for width in widths)),
    )
    return texts.select(*KEY_COLUMNS, F.inline(runs))


def _expand_candidate_windows(candidates: DataFrame) -> DataFrame:
    """Explode `runs` into one row per window, with its `passage` and `first`/`last` word index."""

    def expand_run(words: Column, run: Column) -> Column:
        return F.transform(
            F.sequence(run["first"], run["last"]),
            lambda start: F.struct(
                F.array_join(F.slice(words, start + 1, run.width), " ").alias(
                    "passage"
                ),
                start.alias("first"),
                (start + run.width - 1).alias("last"),
            ),
        )

    windows = bind_once(
        alphanumeric_words(F.col("text")),
        lambda words: F.flatten(
            F.transform("runs", lambda run: expand_run(words, run))
        ),
    )
    return candidates.select(*KEY_COLUMNS, F.inline(windows))
