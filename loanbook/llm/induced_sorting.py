"""External-memory induced suffix sorting, based on Bingmann, Fischer and Osipov (2013).

A suffix is *S-type* (`is_small`) if it sorts before the next one, otherwise *L-type*. An *LMS*
(leftmost S-type) suffix is an S-type suffix that follows an L-type one; `valleys` holds their
positions. Given the sorted LMS suffixes, an ascending pass induces the order of all L-type suffixes
and a descending pass that of all S-type ones. The LMS suffixes are sorted by ranking the LMS
substrings and recursively sorting the suffixes of the reduced text.

Each pass pops suffixes from disk-backed priority queues, one block at a time, and enqueues their
predecessors. Every entry stores the length of its longest common prefix (LCP) with the previous one.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from loanbook.llm.arrays import mark_run_starts, offsets, concat_ranges
from loanbook.llm.spill import SpillQueue, create_spill_array

SuffixBlock = tuple[np.ndarray, np.ndarray]
"""Suffix positions in sorted order, and each suffix's LCP with the previous one."""

LCP_BITS = 16
UNKNOWN_LCP = (1 << LCP_BITS) - 1
MIN_BUCKET_SIZE = 1 << 11
BUCKETS = 32


def iter_suffixes_descending(
    text: np.ndarray, alphabet_size: int, max_lcp: int, block: int
) -> Iterator[SuffixBlock]:
    """Yield all suffixes of `text` in descending order. Symbols must be below `alphabet_size`.

    LCP values are capped at `max_lcp`. Arrays and queues of more than `block` items spill to
    disk, and memory use is proportional to `block` plus the longest run of a single symbol.
    """
    if not 0 < max_lcp < UNKNOWN_LCP:
        raise ValueError(
            f"common prefixes can be measured up to {UNKNOWN_LCP - 1} symbols"
        )
    if len(text):
        level = _RecursionLevel(text, alphabet_size, max_lcp, block)
        yield from level.induce(level.sorted_valleys(), measure=True)


class _RecursionLevel:
    """The text and sorting state for one level of the recursion."""

    def __init__(self, text: np.ndarray, alphabet_size: int, max_lcp: int, block: int):
        self.text = text
        self.limit = max_lcp
        self.block = block
        self.is_small = self._classify()
        self.valleys = self._find_valleys()
        self.bucket_of = self._group_symbols(alphabet_size)

    def induce(
        self, lms_blocks: Iterable[SuffixBlock], measure: bool
    ) -> Iterator[SuffixBlock]:
        """Induce all suffixes in descending order from ascending LMS suffixes."""

        def filter_l_type(block: SuffixBlock) -> SuffixBlock:
            is_l_type = ~self.is_small[block[0]]
            return block[0][is_l_type], block[1][is_l_type]

        l_type_blocks = map(
            filter_l_type, self._sweep(lms_blocks, upward=True, measure=measure)
        )
        return self._sweep(self._turned(l_type_blocks), upward=False, measure=measure)

    def sorted_valleys(self) -> Iterator[SuffixBlock]:
        """Yield LMS suffixes in ascending order, mapping reduced-text LCPs back to this text."""
        ranks, alphabet_size = self._name_stretches()
        if alphabet_size < len(ranks):
            reduced_suffixes = iter_suffixes_descending(
                ranks, alphabet_size, self.limit // 2 + 1, self.block
            )
            blocks = self._turned(reduced_suffixes)
        else:
            blocks = self._inverse(ranks)
        last_position = len(self.text)
        for lms_indices, reduced_lcp in blocks:
            positions = self.valleys[lms_indices]
            known_lcp = np.minimum(
                self.valleys[lms_indices + reduced_lcp] - positions, self.limit
            )
            prev_positions = _lag(positions, last_position)
            extra_lcp = self._compare(
                positions + known_lcp,
                prev_positions + known_lcp,
                self.limit - known_lcp,
            )
            yield positions, known_lcp + extra_lcp
            last_position = positions[-1]

    def _chunks(self, size: int) -> list[tuple[int, int]]:
        return [
            (start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    def _classify(self) -> np.ndarray:
        is_s_type = create_spill_array(len(self.text), bool, self.block)
        for start, end in reversed(self._chunks(len(self.text) - 1)):
            symbols = self.text[start:end]
            next_symbols = self.text[start + 1 : end + 1]
            run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
            run_is_s_type = np.append(symbols < next_symbols, is_s_type[end])[run_ends]
            is_s_type[start:end] = np.repeat(
                run_is_s_type, np.diff(run_ends, prepend=-1)
            )[:-1]
        return is_s_type

    def _find_valleys(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length as a sentinel."""
        lms_positions = create_spill_array(
            len(self.text) // 2 + 1, np.int64, self.block
        )
        count = 0
        for start, end in self._chunks(len(self.text) - 1):
            lms_offsets = np.flatnonzero(
                self.is_small[start + 1 : end + 1] > self.is_small[start:end]
            )
            lms_positions[count : count + len(lms_offsets)] = lms_offsets + start + 1
            count += len(lms_offsets)
        lms_positions[count] = len(self.text)
        return lms_positions[: count + 1]

    def _group_symbols(self, alphabet_size: int) -> np.ndarray:
        """Map symbols to queue buckets. Adjacent rare symbols share one if they fit in a block."""
        counts, bucket_of = (
            create_spill_array(alphabet_size, np.int64, self.block) for _ in range(2)
        )
        for start, end in self._chunks(len(self.text)):
            np.add.at(counts, self.text[start:end], 1)
        target_size = min(
            max(len(self.text) // BUCKETS, MIN_BUCKET_SIZE), -(-self.block // 2)
        )
        num_buckets = 0
        for start, end in self._chunks(alphabet_size):
            chunk_counts = counts[start:end]
            is_bucket_start = mark_run_starts(
                offsets(chunk_counts)[:-1] // target_size
            ) | (chunk_counts > target_size)
            bucket_of[start:end] = num_buckets + np.cumsum(is_bucket_start) - 1
            num_buckets += is_bucket_start.sum()
        return bucket_of

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        num_lms = len(self.valleys) - 1
        lms_index_at = create_spill_array(len(self.text) // 2 + 1, np.int64, self.block)
        for start, end in self._chunks(num_lms):
            lms_index_at[self.valleys[start:end] // 2] = np.arange(start, end)
        unsorted_lms = (
            (self.valleys[lo:hi], np.zeros(hi - lo, np.int64))
            for lo, hi in self._chunks(num_lms)
        )
        ranks = create_spill_array(num_lms, np.min_scalar_type(num_lms), self.block)
        num_ranks = 0
        last_position, last_length = len(self.text), 0
        for positions, _ in self.induce(unsorted_lms, measure=False):
            lms_positions = positions[
                self.is_small[positions] > self.is_small[(positions - 1).clip(0)]
            ]
            if len(lms_positions):
                lms_indices = lms_index_at[lms_positions // 2]
                lengths = self.valleys[lms_indices + 1] - lms_positions + 1
                compare_lengths = lengths * (lengths == _lag(lengths, last_length))
                differs = (
                    self._compare(
                        lms_positions,
                        _lag(lms_positions, last_position),
                        compare_lengths,
                    )
                    < lengths
                )
                ranks[lms_indices] = num_ranks + np.cumsum(differs)
                num_ranks = num_ranks + int(differs.sum())
                last_position = lms_positions[-1]
                last_length = lengths[-1]
        return np.subtract(num_ranks, ranks, out=ranks), num_ranks

    def _inverse(self, ranks: np.ndarray) -> Iterator[SuffixBlock]:
        """Return the ascending suffixes of a text of unique ranks by inverting the permutation."""
        order = create_spill_array(len(ranks), np.int64, self.block)
        for start, end in self._chunks(len(ranks)):
            order[ranks[start:end]] = np.arange(start, end)
        return (
            (order[lo:hi], np.zeros(hi - lo, np.int64))
            for lo, hi in self._chunks(len(ranks))
        )

    def _turned(self, blocks: Iterable[SuffixBlock]) -> Iterator[SuffixBlock]:
        """Yield the suffixes in reverse order, realigning their LCP values."""
        stack = create_spill_array(len(self.text), np.int64, self.block)
        size = 0
        carry_lcp = 0
        for positions, lcp in blocks:
            stack[size : size + len(positions)] = _pack(positions, lcp)
            size += len(positions)
        for start, end in reversed(self._chunks(size)):
            positions, lcp = _unpack(stack[start:end][::-1])
            yield positions, _lag(lcp, carry_lcp)
            carry_lcp = lcp[-1]

    def _sweep(
        self, seeds: Iterable[SuffixBlock], upward: bool, measure: bool
    ) -> Iterator[SuffixBlock]:
        """Merge `seeds` with the suffixes they induce: L-type if `upward`, otherwise S-type."""
        buckets = range(self.bucket_of[-1] + 1)
        last_position = len(self.text)
        with (
            SpillQueue(len(buckets), self.block) as seed_queue,
            SpillQueue(len(buckets), self.block) as induced_queue,
        ):
            for positions, lcp in seeds:
                priorities = self.bucket_of[self.text[positions]]
                order = _stable_order(priorities)
                seed_queue.push(priorities[order], _pack(positions, lcp)[order])
            if upward:
                induced_queue.push(
                    self.bucket_of[self.text[-1:]],
                    _pack(np.array([last_position - 1]), 0),
                )
            for bucket in buckets if upward else reversed(buckets):
                while induced_queue.sizes[bucket] or seed_queue.sizes[bucket]:
                    induced_entries = induced_queue.pop(bucket, self.block)
                    # Once a bucket's induced queue is drained, suffixes induced into it skip the queue.
                    drained_bucket = -1 if induced_queue.sizes[bucket] else bucket
                    seed_entries = seed_queue.pop(
                        bucket, self.block if drained_bucket == bucket else 0
                    )
                    positions, lcp = self._arrange(
                        induced_entries, seed_entries, drained_bucket, upward
                    )
                    if measure:
                        unknown_indices = np.flatnonzero(lcp == UNKNOWN_LCP)
                        prev_positions = _lag(positions, last_position)[unknown_indices]
                        lcp[unknown_indices] = self._compare(
                            positions[unknown_indices], prev_positions, self.limit
                        )
                    yield positions, lcp
                    last_position = positions[-1]
                    induced_queue.push(
                        *self._predecessors(
                            positions, lcp, drained_bucket, upward, measure
                        )
                    )

    def _arrange(
        self,
        induced_entries: np.ndarray,
        seed_entries: np.ndarray,
        bucket: int,
        upward: bool,
    ) -> SuffixBlock:
        """Merge induced and seed entries with the suffix chains they induce within `bucket`."""
        roots, lcp = _unpack(np.concatenate([induced_entries, seed_entries]))

        def extends_chain(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            candidates = (roots[rows] - 1 - steps).clip(-1)
            in_bucket = self.bucket_of[self.text[candidates]] == bucket
            return (candidates >= 0) & (self.is_small[candidates] != upward) & in_bucket

        chain_lengths = _run_lengths(extends_chain, len(roots))
        root_indices = np.flatnonzero(chain_lengths)
        chain_positions = -concat_ranges(
            1 - roots[root_indices], chain_lengths[root_indices]
        )
        positions = np.concatenate([roots, chain_positions])
        kinds = np.repeat(
            [0, 2, 1], [len(induced_entries), len(seed_entries), len(chain_positions)]
        )
        keys = self.text[positions].astype(np.int64) * (3 if upward else -3) + kinds
        order = _stable_order(keys)
        if len(chain_positions) > 1:
            successors = np.arange(len(positions)) - (kinds == 1)
            successors[len(roots) + offsets(chain_lengths[root_indices])[:-1]] = (
                root_indices
            )
            order = _break_ties(order, keys, successors, len(roots))
        lcp = np.concatenate([lcp, np.full(len(chain_positions), UNKNOWN_LCP)])[order]
        lcp[mark_run_starts(kinds[order])] = UNKNOWN_LCP
        return positions[order], lcp

    def _predecessors(
        self,
        positions: np.ndarray,
        lcp: np.ndarray,
        drained_bucket: int,
        upward: bool,
        measure: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return priorities and entries for the suffixes a block induces outside `drained_bucket`.

        The LCP of two suffixes with the same first symbol is one plus the minimum LCP in the
        range between their successors.
        """
        indices = np.flatnonzero(
            (positions > 0) & (self.is_small[positions - 1] != upward)
        )
        symbols = self.text[positions[indices] - 1]
        order = _stable_order(symbols)
        order = order[self.bucket_of[symbols[order]] != drained_bucket]
        indices, symbols = indices[order], symbols[order]
        induced_lcp = np.full(len(indices), UNKNOWN_LCP)
        if measure:
            repeats = np.flatnonzero(~mark_run_starts(symbols))
            min_lcp = _range_minima(lcp, indices[repeats - 1] + 1, indices[repeats] + 1)
            induced_lcp[repeats] = np.minimum(min_lcp + 1, self.limit)
        return self.bucket_of[symbols], _pack(positions[indices] - 1, induced_lcp)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, capped at `max_lcp`."""
        max_lcp = np.minimum(max_lcp, len(self.text) - np.maximum(left, right))

        def symbols_match(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            a, b = (
                self.text.take(side[rows] + steps, mode="clip")
                for side in (left, right)
            )
            return (a == b) & (steps < max_lcp[rows])

        return _run_lengths(symbols_match, len(left))


def _pack(positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return positions << LCP_BITS | lcp


def _unpack(entries: np.ndarray) -> SuffixBlock:
    return entries >> LCP_BITS, entries & UNKNOWN_LCP


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift `values` right by one, inserting `fill_value` at the start."""
    return np.concatenate([[fill_value], values[:-1]])


def _stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting keys so NumPy can use radix sort where possible."""
    keys = keys - keys.min() if len(keys) else keys
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def _run_lengths(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], num_rows: int
) -> np.ndarray:
    """Return, for each row, the first step at which `predicate(rows, steps)` is false."""
    rows = np.flatnonzero(predicate(np.arange(num_rows), 0))
    lengths = np.zeros(num_rows, np.int64)
    next_step = 1
    while len(rows):
        stride = min(2 * next_step, max(num_rows, MIN_BUCKET_SIZE) * 4 // len(rows))
        passed = predicate(rows[:, None], np.arange(next_step, next_step + stride))
        first_failure = passed.argmin(axis=1)
        lengths[rows] = next_step + first_failure
        rows = rows[(first_failure == 0) & passed[:, 0]]
        next_step = next_step + stride
    return lengths


def _break_ties(
    order: np.ndarray, keys: np.ndarray, successors: np.ndarray, num_fixed: int
) -> np.ndarray:
    """Break ties by successor rank using pointer doubling. The first `num_fixed` have no ties."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(order >= num_fixed)
    tied = order[slots]
    is_run_start = mark_run_starts(keys[tied])
    while not is_run_start.all():
        ranks[tied] = np.maximum.accumulate(slots * is_run_start)
        rank_pairs = ranks[tied] * len(order) + ranks[successors[tied]]
        successors[tied] = successors[successors[tied]]
        pair_order = np.argsort(rank_pairs)
        tied = tied[pair_order]
        is_run_start = mark_run_starts(rank_pairs[pair_order])
    order[slots] = tied
    return order


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty `values[start:end]`, one sparse-table row at a time."""
    minima = np.empty(len(starts), np.int64)
    row = values.astype(np.uint16)
    levels = (np.frexp(ends - starts)[1] - 1).astype(np.int8)
    for level in range(levels.max(initial=-1) + 1):
        queries = np.flatnonzero(levels == level)
        width = 1 << level
        minima[queries] = np.minimum(row[starts[queries]], row[ends[queries] - width])
        row = np.minimum(row[:-width], row[width:])
    return minima
