"""Quality filtering: two heuristic rules, then boosted trees over document statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.batches import TextBuffer, make_text_udf
from loanbook.llm.boosting import NODE_DTYPE, BoostingParams, Forest
from loanbook.llm.documents import text_or_empty, with_derived_columns
from loanbook.llm.text_statistics import STATISTICS, text_statistics

COUNT_FIELDS = dict.fromkeys(STATISTICS, pa.int64())

FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
"""Numerator, denominator and monotonic constraint (-1: a higher ratio never raises the score)."""

ACCEPT_ALL_MODEL = Forest(np.inf, np.empty(0, NODE_DTYPE), np.empty(0, np.int32), 0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a classifier to `labels` (`doc_id`, 0/1 `quality`) on at most `sample_rows` documents.

    The sample takes the labeled ids with the lowest hashes, so it is independent of partitioning.
    Labels containing a null are ignored, and duplicates are resolved by majority vote, with ties
    counted as positive. Returns `ACCEPT_ALL_MODEL` unless the sample contains both classes.
    """
    sample = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    stats_udf = make_text_udf(
        docs.sparkSession, text_statistics, pa.struct(COUNT_FIELDS)
    )
    training_data = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "good", stats_udf(text_or_empty()).alias("counts"))
        .groupBy("doc_id", "good")
        .agg(F.min("counts").alias("counts"))
        .select("doc_id", "good", "counts.*")
        .toArrow()
        .sort_by("doc_id")
    )
    targets = training_data["good"].to_numpy().astype(float)
    if len(np.unique(targets)) < 2:
        return ACCEPT_ALL_MODEL
    features = _build_features(
        {name: training_data[name].to_numpy() for name in STATISTICS}
    )
    return boosting.fit(features, targets, [constraint for *_, constraint in FEATURES])


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `STATISTICS`, the model's `quality_score`, `base_failed` and `kept`, without a shuffle.

    A text fails the base rules if it has fewer than `min_words` words, or more than
    `max_repeat_percent` of them are in repeated passages. Otherwise it is kept if it scores at
    least `min_score`.

    A null or empty text has zero counts and so fails; long texts are not truncated. Rows are scored
    independently, so ids, ties and duplicates have no effect. Other columns are preserved unless
    they share a name with an output column, and empty input produces empty output.
    """

    def score_batch(texts: TextBuffer) -> dict[str, np.ndarray]:
        counts = text_statistics(texts)
        return counts | {"score": model.probability(_build_features(counts))}

    def build_output_columns(stats: Column) -> dict[str, Column]:
        is_repetitive = 100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
        base_failed = (stats.n_words < min_words) | is_repetitive
        return {
            **{name: stats[name] for name in STATISTICS},
            "quality_score": stats.score,
            "base_failed": base_failed,
            "kept": ~base_failed & (stats.score >= min_score),
        }

    score_udf = make_text_udf(
        docs.sparkSession,
        score_batch,
        pa.struct(COUNT_FIELDS | {"score": pa.float64()}),
    )
    return with_derived_columns(docs, score_udf(text_or_empty()), build_output_columns)


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / counts[denominator].clip(1)
            for numerator, denominator, _ in FEATURES
        ]
    )
