"""Shingle sets and their MinHash signatures (Broder 1997), computed on executors."""

import hashlib
import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from loanbook.llm.arrays import mark_run_starts, hash_ngrams, mix64, offsets
from loanbook.llm.batches import NON_SPACE_TABLE, TextBuffer

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.list_(pa.int32())}
)
SHINGLES_TYPE = pa.struct({"shingles": pa.list_(pa.int64())})

MAX_STANDARD_DEVIATIONS = 6

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of `shingle_words` words, with a Jaccard threshold of `percent`.

    A pair with similarity `s` shares no band with probability `(1 - s ** rows) ** bands`. With the
    defaults, this false negative rate is 5 in 100 million at the threshold and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def size(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions for a candidate pair.

        The cutoff is six standard deviations below the expected count at the threshold.
        """
        threshold = self.percent / 100
        stddev = math.sqrt(self.size * threshold * (1 - threshold))
        return math.floor(self.size * threshold - MAX_STANDARD_DEVIATIONS * stddev)

    def links(self, intersection_size: Counts, size_sum: Counts) -> Counts:
        """Return whether two sets whose sizes add up to `size_sum` meet the Jaccard threshold."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum

    def shingles(self, texts: TextBuffer) -> dict:
        """Compute the `SHINGLES_TYPE` field for each text."""
        return {"shingles": [hashes.view(np.int64) for hashes in self._sets(texts)]}

    def sketch(self, texts: TextBuffer) -> dict:
        """Compute the `SKETCH_TYPE` fields for each text. Equal shingle sets have equal digests."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        keys = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = offsets(sizes)[non_empty]
        permuted = np.empty_like(keys)
        signatures = np.zeros((len(shingle_sets), self.size), np.uint32)
        seeds = (
            mix64(np.arange(1, self.size + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        for position, (multiplier, increment) in enumerate(seeds):
            np.multiply(keys, multiplier | 1, out=permuted)
            permuted += increment
            signatures[non_empty, position] = np.minimum.reduceat(permuted, starts)
        return {
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ],
            "signature": list(signatures.view(np.int32)),
        }

    def _sets(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        words = texts.words(NON_SPACE_TABLE, lower=True)
        ngrams = hash_ngrams(words.hashes, self.shingle_words)
        bounds = words.bounds.tolist()

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                return hash_ngrams(words.hashes[start:end], max(end - start, 1))
            sorted_hashes = np.sort(ngrams[start : end - self.shingle_words + 1])
            return sorted_hashes[mark_run_starts(sorted_hashes)]

        return list(map(get_distinct_shingles, bounds, bounds[1:]))
