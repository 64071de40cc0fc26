"""Training sequence packing using sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.documents import text_or_empty
from loanbook.llm.staging import distribute_library
from loanbook.llm.tokens import END_ID, ID, encode_documents, resolve_tokenizer_path

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(PIECE_FIELDS, pa.int64()))),
    }
)

MAX_BUFFERED_TOKENS = 1 << 24
SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """Contiguous token `ids` beginning at index `start` of a document with `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class SequencePacker:
    """Track open sequences by fill level. `levels[h]` counts the sequences holding `h` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self.open = 0
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding `size` tokens minimizes the sum of squared counts.

        Ties go to the highest level. Level 0 means a new sequence. Empty and full sequences are
        not counted.
        """
        max_level = self.capacity - size
        level_counts = self.levels[: max_level + 1]
        removal_cost = np.where(level_counts > 0, 1 - 2 * level_counts, 1 << 30)
        insertion_cost = 2 * self.levels[size:] + 1
        removal_cost[0] = insertion_cost[max_level] = 0
        return max_level - int((removal_cost + insertion_cost)[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a sequence, and return that sequence if it is now full."""
        level = self.best_level(len(piece.ids))
        sequence = self._windows[level].pop() if level else []
        if level:
            self._count(level, -1)
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return sequence
        self._windows[level].append(sequence)
        self._count(level, 1)
        return None

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all open sequences, splitting the emptiest to fill the fullest.

        At most one sequence is left partially filled.
        """
        pending = deque(
            seq for level in sorted(self._windows) for seq in self._windows[level]
        )
        self._windows.clear()
        self.levels[:] = self.open = 0
        while pending:
            sequence = pending.pop()
            free_space = self.capacity - sum(len(piece.ids) for piece in sequence)
            while free_space and pending:
                piece, remainder = pending[0].pop().cut(free_space)
                sequence.append(piece)
                free_space -= len(piece.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            yield sequence

    def _count(self, level: int, delta: int) -> None:
        self.levels[level] += delta
        self.open += delta


def pack_stream(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int, most_open: int
) -> Iterator[list[Piece]]:
    """Pack a document stream, flushing whenever `most_open` sequences are open and at the end."""
    packer = SequencePacker(capacity)
    for doc_id, ids in documents:
        for start in range(0, len(ids), capacity):
            piece = Piece(doc_id, len(ids), start, ids[start : start + capacity].copy())
            if sequence := packer.place(piece):
                yield sequence
        if packer.open >= most_open:
            yield from packer.drain()
    yield from packer.drain()


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into `SEQUENCE_SCHEMA` rows of at most `capacity` tokens.

    `ids` holds little-endian 32-bit integers, padded to `capacity` unless `n_tokens` is a power of
    two; `pieces` maps each document span to its offset in the sequence. Partitions are packed
    independently, so there is no shuffle; `sequence_id` is unique but not consecutive.

    A null or empty text encodes to just `end_id`, and a long one is split into full sequences plus
    a remainder. Every row is packed, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_path = resolve_tokenizer_path(tokenizer)
    distribute_library(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode_documents(batches, tokenizer_path, end_id)
        sequences = pack_stream(
            documents, capacity, max(MAX_BUFFERED_TOKENS // max(capacity, 256), 2)
        )
        indexed_sequences = zip(count(TaskContext.get().partitionId() << 32), sequences)
        for batch in batched(indexed_sequences, SEQUENCES_PER_BATCH):
            rows = [
                _build_sequence_row(sequence_id, sequence, capacity, pad_id)
                for sequence_id, sequence in batch
            ]
            yield pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    # Sort deterministically so that a retried task builds the same sequences.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def _build_sequence_row(
    sequence_id: int, sequence: list[Piece], capacity: int, pad_id: int
) -> dict:
    pieces, n_tokens = [], 0
    for piece in sequence:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, ID
    )
    ids = np.concatenate([*(piece.ids for piece in sequence), padding])
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids.tobytes(),
        "pieces": pieces,
    }
