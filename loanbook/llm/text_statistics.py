"""Statistics used to score text quality. Words are delimited by ASCII whitespace."""

import string

import numpy as np

from loanbook.llm.arrays import HASH_MULTIPLIER, mark_run_starts, hash_spans
from loanbook.llm.batches import NON_SPACE_TABLE, TextBuffer, WordBatch

REPEAT_WINDOW = 3

# Maps each byte-count statistic to the byte values it counts.
BYTE_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if NON_SPACE_TABLE[b] and not 0x80 <= b < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
STATISTICS = (
    "n_words",
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


def text_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute all `STATISTICS` for each text. Lines and words are compared by 64-bit hashes.

    `word_chars` counts code points in words. `n_lines` counts non-blank lines, and `n_dup_lines`
    counts those that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram
    that occurs more than once, and `n_stutters` counts words equal to the previous word.
    """
    words = texts.words(NON_SPACE_TABLE)
    byte_counts = np.zeros((len(texts), 256), np.int64)
    for row, text in zip(byte_counts, texts.items):
        row[:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    line_text_indices, line_hashes = _lines(words)
    _, unique_lines = np.unique(
        _salt_hashes_by_text(line_hashes, line_text_indices), return_index=True
    )

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    return {
        "n_words": words.counts,
        **{
            name: byte_counts[:, list(byte_class)].sum(axis=1)
            for name, byte_class in BYTE_CLASSES.items()
        },
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_per_text(line_text_indices[unique_lines]),
        "n_repeat_words": count_per_text(words.owners[_in_repeated_window(words)]),
        "n_stutters": count_per_text(
            words.owners[~mark_run_starts(words.hashes, words.owners)]
        ),
    }


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes + text_indices.astype(np.uint64) * HASH_MULTIPLIER


def _lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each non-blank line."""
    ends = np.flatnonzero(np.frombuffer(words.raw, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends + 1])
    first_words = np.searchsorted(words.starts, starts)
    non_blank = np.flatnonzero(np.diff(first_words))
    return words.owners[first_words[non_blank]], hash_spans(
        words.raw, starts[non_blank], ends[non_blank]
    )


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    ngram_starts, hashes = words.grams(REPEAT_WINDOW)
    hashes = _salt_hashes_by_text(hashes, words.owners[ngram_starts])
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(~mark_run_starts(hashes[order]))
    repeated_starts = ngram_starts[order[np.concatenate([duplicates, duplicates - 1])]]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
