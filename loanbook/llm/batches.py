"""Batch texts into cache-sized byte buffers for vectorized processing with NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loanbook.llm.arrays import mark_run_starts, hash_ngrams, hash_spans, offsets
from loanbook.llm.staging import distribute_library

BUFFER_BYTES = 1 << 19

# Lookup tables that flag which byte values are word characters.
NON_SPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_TABLE = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts. Text `i` spans the word indices `bounds[i]:bounds[i + 1]`."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, index: int) -> bytes:
        return self.raw[self.starts[index] : self.ends[index]]

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.raw, self.starts, self.ends)

    def grams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each word n-gram that lies within a single text."""
        hashes = hash_ngrams(self.hashes, ngram_size)
        ngram_starts = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[ngram_size - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]


class TextBuffer:
    """A contiguous buffer of newline-terminated UTF-8 texts."""

    def __init__(self, items: list[bytes]):
        self.items = items
        self.raw = b"\n".join([*items, b""])
        self.bounds = offsets([len(item) + 1 for item in items])

    def __len__(self) -> int:
        return len(self.items)

    def words(self, char_table: bytes, lower: bool = False) -> WordBatch:
        """Tokenize into maximal runs of bytes flagged in `char_table`; `lower` lowercases A-Z."""
        is_word_byte = np.frombuffer(b"\0" + self.raw.translate(char_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        raw = self.raw.lower() if lower else self.raw
        return WordBatch(raw, starts, ends, np.searchsorted(starts, self.bounds))


def iter_text_buffers(column: pa.Array) -> Iterator[TextBuffer]:
    """Yield a non-null text column as buffers, in order. Empty input yields one empty buffer."""
    byte_offsets = offsets(pc.binary_length(column).to_numpy() + 1)[:-1]
    split_indices = np.flatnonzero(mark_run_starts(byte_offsets // BUFFER_BYTES))[
        1:
    ].tolist()
    for start, end in zip([0, *split_indices], [*split_indices, len(column)]):
        yield TextBuffer(column[start:end].cast(pa.large_binary()).to_pylist())


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[TextBuffer], dict],
    return_type: pa.StructType,
) -> Callable[[Column], Column]:
    """Build a text-to-struct Arrow UDF. `batch_fn` returns each field's values for one buffer."""
    distribute_library(spark)

    def apply(column: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(batch_fn(texts), pa.schema(return_type))
            for texts in iter_text_buffers(column)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(apply, from_arrow_type(return_type))
