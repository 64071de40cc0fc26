"""Tokenize text using a published `tokenizers` file, which must be readable by every worker."""

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanbook.llm.arrays import offsets, concat_ranges
from loanbook.llm.batches import NON_SPACE_TABLE, TextBuffer, iter_text_buffers

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID = np.dtype("<u4")

CACHE_SLOTS = 1 << 22
CACHE_IDS = 1 << 23
WORDS_PER_CALL = 256
SPACING_PROBE = " one two\nThree,\t4  five's\r\n!\x0bsix\x0cseven "


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path`, falling back to the default tokenizer file in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Caching encoder that matches the tokenizer's output without special tokens.

    If the tokenizer drops whitespace, a text's token ids are the concatenated ids of its words.
    Most words repeat, so their ids are served from a fixed-size cache keyed by a 64-bit hash.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pretokenized_ids, _ = self._encode_words(SPACING_PROBE.split())
        self._drops_space = (
            pretokenized_ids.tolist() == self._encode_text(SPACING_PROBE).tolist()
        )
        self._forget()

    def encode(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if not self._drops_space:
            return [
                self._encode_text(item.decode(errors="replace")) for item in texts.items
            ]
        words = texts.words(NON_SPACE_TABLE)
        slots = (words.hashes & (CACHE_SLOTS - 1)).astype(np.intp)
        entries = self._entries.take(slots)
        miss_idx = np.flatnonzero(entries["hash"] != words.hashes)
        miss_hashes = words.hashes[miss_idx]
        hashes, first_idx, inverse = np.unique(
            miss_hashes, return_index=True, return_inverse=True
        )
        new_word_idx = miss_idx[first_idx]
        spans = zip(
            words.starts[new_word_idx].tolist(), words.ends[new_word_idx].tolist()
        )
        new_entries = self._learn(
            hashes, [words.raw[a:b].decode(errors="replace") for a, b in spans]
        )
        self._entries[slots[new_word_idx]] = new_entries
        entries[miss_idx] = new_entries[inverse]
        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        text_offsets = offsets(entries["count"])[words.bounds].tolist()
        if self._used >= CACHE_IDS:
            self._forget()
        return [ids[start:end] for start, end in zip(text_offsets, text_offsets[1:])]

    def _forget(self) -> None:
        self._entries = np.zeros(
            CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.empty(CACHE_IDS, ID)
        self._used = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        ids, counts = self._encode_words(words)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        self._ids[start : self._used] = ids
        columns = [hashes, start + offsets(counts)[:-1], counts]
        return np.rec.fromarrays(columns, self._entries.dtype)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the token count per word."""
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_ids = np.array(encoding.word_ids, np.intp)
            counts[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        return np.array(ids, ID), counts

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID)


@lru_cache(maxsize=1)
def _get_worker_encoder(path: str) -> Encoder:
    return Encoder(path)


def encode_documents(
    batches: Iterable[pa.RecordBatch], path: str, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's `doc_id` and the token ids of its `text`, with `end_id` appended."""
    end_token = np.array([end_id], ID)
    for batch in batches:
        encoded = chain.from_iterable(
            map(_get_worker_encoder(path).encode, iter_text_buffers(batch["text"]))
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            yield doc_id, np.concatenate([ids, end_token])
