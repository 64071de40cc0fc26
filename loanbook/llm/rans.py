"""Static range asymmetric numeral system (rANS) coding (Duda 2013), interleaved per Giesen (2014).

A block's token ids are distributed round-robin across 64-bit coder states (lanes), which advance in
lockstep and share one stream of 32-bit words. All frame fields are little-endian:

    header    magic, CRC-32 of the frequency table, id count, lane count, ids per segment
    segment   word count, CRC-32 of its ids, lane states, words; repeated for each segment

The stored states are checkpoints, so each segment can be decoded and verified independently.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from loanbook.errors import LoanbookError
from loanbook.llm.arrays import offsets

PRECISION_BITS = 20
SLOTS = 1 << PRECISION_BITS
MIN_STATE = 1 << 31

MAGIC = b"rAN1"
HEADER = struct.Struct("<4sIQII")
SEGMENT = struct.Struct("<II")
WORD, STATE = np.dtype("<u4"), np.dtype("<u8")


class CorruptBlockError(LoanbookError, ValueError):
    """Raised when a token block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token frequencies normalized to sum to `SLOTS`. Ids with zero frequency cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = offsets(frequencies).astype(np.uint64)
        self.checksum = zlib.crc32(self.frequencies.astype(WORD))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table proportional to `counts`, giving every observed id at least one slot."""
        is_observed = counts > 0
        remaining_slots = SLOTS - int(is_observed.sum())
        if remaining_slots < 0:
            raise ValueError(f"at most {SLOTS} different ids can be encoded")
        frequencies = is_observed + (
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[frequencies.argmax()] += SLOTS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.intp))


def encode(
    ids: np.ndarray, table: FrequencyTable, lanes: int = 1024, steps: int = 256
) -> bytes:
    """Encode `ids` as one frame of up to `lanes` lanes, checkpointed every `steps` ids per lane."""
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    if not frequencies.all():
        raise ValueError("an id has no share in the frequency table")
    lanes = max(1, min(lanes, -(-len(ids) // steps)))
    states = np.full(lanes, MIN_STATE, STATE)
    segment_size = lanes * steps
    segments = []
    for segment_start in reversed(range(0, len(ids), segment_size)):
        emitted = []
        for offset in reversed(
            range(segment_start, min(segment_start + segment_size, len(ids)), lanes)
        ):
            frequency = frequencies[offset : offset + lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
            emitted.append(state[renorm_lanes].astype(WORD))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + starts[offset : offset + lanes]
            )
        words = np.concatenate(emitted[::-1])
        checksum = zlib.crc32(
            ids[segment_start : segment_start + segment_size].astype(WORD)
        )
        segments.append(
            SEGMENT.pack(len(words), checksum) + states.tobytes() + words.tobytes()
        )
    return HEADER.pack(MAGIC, table.checksum, len(ids), lanes, segment_size) + b"".join(
        segments[::-1]
    )


def decode(
    frame: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return a frame's ids at positions `[start, end)`, decoding only the overlapping segments.

    Raises `CorruptBlockError` if the data is corrupt or was encoded with a different table.
    """
    try:
        magic, table_checksum, n_ids, lanes, segment_size = HEADER.unpack_from(frame)
        if magic != MAGIC or table_checksum != table.checksum:
            raise ValueError("not a block of this frequency table")
        end = n_ids if end is None else min(end, n_ids)
        chunks = [np.empty(0, WORD)]
        for segment_start, (checksum, states, words) in zip(
            range(0, end, segment_size), _iter_segments(frame, lanes)
        ):
            if segment_start + segment_size > start:
                ids = _decode_segment(
                    table,
                    states.copy(),
                    words,
                    min(segment_size, n_ids - segment_start),
                )
                if zlib.crc32(ids) != checksum:
                    raise ValueError(
                        f"checksum mismatch in the segment from id {segment_start}"
                    )
                chunks.append(ids[max(start - segment_start, 0) : end - segment_start])
        return np.concatenate(chunks)
    except (struct.error, ValueError) as exc:
        raise CorruptBlockError(f"damaged token block: {exc}") from exc


def _iter_segments(
    frame: bytes, lanes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    offset = HEADER.size
    while True:
        n_words, checksum = SEGMENT.unpack_from(frame, offset)
        states = np.frombuffer(frame, STATE, lanes, offset + SEGMENT.size)
        words = np.frombuffer(
            frame, WORD, n_words, offset + SEGMENT.size + states.nbytes
        )
        yield checksum, states, words
        offset += SEGMENT.size + states.nbytes + words.nbytes


def _decode_segment(
    table: FrequencyTable, states: np.ndarray, words: np.ndarray, n_ids: int
) -> np.ndarray:
    ids, words_read = np.empty(n_ids, WORD), 0
    for offset in range(0, n_ids, len(states)):
        state = states[: n_ids - offset]
        slot = state & (SLOTS - 1)
        ids[offset : offset + len(state)] = decoded_ids = table.id_of_slot.take(
            slot.view(np.int64)
        )
        state >>= PRECISION_BITS
        state *= table.frequencies.take(decoded_ids)
        state += slot - table.starts.take(decoded_ids)
        renorm_lanes = np.flatnonzero(state < MIN_STATE)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | words[words_read : words_read + len(renorm_lanes)]
        )
        words_read += len(renorm_lanes)
    return ids
