"""Hashing and ragged indexing on numpy arrays, for use inside tasks."""

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
"""2**64 over the golden ratio, which spreads whatever it multiplies."""

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def offsets(lengths) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + length)` for all pairs."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column. The first row does."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in at least one of the half-open intervals."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(edges[:size]) > 0


def lookup_hashes(
    hashes: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places of those `hashes` that are among the sorted `known` ones, and their places there.

    A table of the lowest bits spares most other hashes the binary search.
    """
    low = (8 << len(known).bit_length()) - 1
    possible = np.zeros(low + 1, bool)
    possible[known & low] = True
    places = np.flatnonzero(possible[hashes & low])
    places = places[np.argsort(hashes[places])]
    at = np.searchsorted(known[:-1], hashes[places])
    found = known[at] == hashes[places]
    return places[found], at[found]


def sliding_uint64(raw: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number; zeros continue the buffer."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every `raw[start:end]`."""
    at, lengths = sliding_uint64(raw), ends - starts
    hashes = (
        mix64(at[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        counts = (lengths[longer] - 1) // 8
        span = np.repeat(longer, counts)
        depth = 8 * concat_ranges(1, counts)
        rest = (
            at[starts[span] + depth]
            & LOW_BYTE_MASKS[np.minimum(lengths[span] - depth, 8)]
        )
        rest = mix64(rest ^ depth.astype(np.uint64) * HASH_MULTIPLIER)
        hashes[longer] += np.add.reduceat(rest, offsets(counts)[:-1])
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive `hashes`."""
    count = max(len(hashes) - width + 1, 0)
    grams = np.zeros(count, np.uint64)
    for step in range(width):
        grams = grams * HASH_MULTIPLIER + hashes[step : step + count]
    return mix64(grams)
