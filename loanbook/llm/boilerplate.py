"""Detect boilerplate repeated across a host's pages and select each page's article blocks."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np

from loanbook.llm.arrays import (
    mark_run_starts,
    interval_mask,
    lookup_hashes,
    hash_ngrams,
    offsets,
)
from loanbook.llm.batches import NON_SPACE_TABLE, TextBuffer, WordBatch
from loanbook.llm.html_blocks import ARTICLE, FURNITURE, MAIN, Block, Element

# Tags that structure text, as opposed to page layout containers.
TEXT_TAGS = frozenset(
    """blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre
    ul""".split()
)


@dataclass(frozen=True)
class Page:
    elements: list[Element]
    blocks: list[Block]

    def inside(self, ancestors: set[int]) -> set[int]:
        """Return the indices of blocks nested at any depth under the given elements."""
        if not ancestors:
            return set()
        subtree = set(ancestors)
        for index, element in enumerate(self.elements):
            if element.parent in subtree:
                subtree.add(index)
        return {
            index for index, block in enumerate(self.blocks) if block.element in subtree
        }

    def weights(self, block_indices: set[int]) -> list[int]:
        """Return the total text length of the given blocks in each element's subtree."""
        lengths = [0] * len(self.elements)
        for index in block_indices:
            block = self.blocks[index]
            lengths[block.element] += len(block.text)
        for index in range(len(self.elements) - 1, 0, -1):
            if lengths[index]:
                lengths[self.elements[index].parent] += lengths[index]
        return lengths

    def with_role(self, role: str) -> set[int]:
        return {
            index for index, element in enumerate(self.elements) if element.role == role
        }

    def holder(self, block_index: int) -> Element:
        return self.elements[self.blocks[block_index].element]

    def box(self, block_index: int) -> int:
        """Return the index of a block's nearest layout container, or 0 for the page root."""
        return self._boxes[self.blocks[block_index].element]

    @cached_property
    def _boxes(self) -> list[int]:
        containers = []
        for index, element in enumerate(self.elements):
            is_container = element.tag not in TEXT_TAGS and element.tag not in (
                "body",
                "html",
            )
            containers.append(index if is_container else containers[element.parent])
        return containers

    @cached_property
    def headlines(self) -> set[int]:
        return {
            i
            for i, block in enumerate(self.blocks)
            if self.elements[block.element].tag == "h1"
        }

    @cached_property
    def content(self) -> set[int]:
        """The blocks outside `FURNITURE` elements. Elements that wrap the article are exempt."""
        all_blocks = set(range(len(self.blocks)))
        text_lengths = self.weights(all_blocks)
        headline_lengths = self.weights(self.headlines)
        main_lengths = self.weights(self.inside(self.with_role(MAIN)))
        boilerplate_elements = {
            i
            for i in self.with_role(FURNITURE)
            if not main_lengths[i]
            and not (
                headline_lengths[i]
                and text_lengths[i] - headline_lengths[i] > 0.8 * text_lengths[0]
            )
        }
        return all_blocks - self.inside(boilerplate_elements)

    @cached_property
    def identity(self) -> int:
        """A 64-bit content hash, used to identify duplicate pages."""
        text = "\n".join(self.blocks[index].text for index in sorted(self.content))
        return int.from_bytes(
            blake2b(text.encode(), digest_size=8).digest(), signed=True
        )


@dataclass(frozen=True)
class HostStats:
    """A host's distinct page count and the page count of each n-gram hash in `runs` (sorted)."""

    pages: int
    runs: np.ndarray
    counts: np.ndarray

    def support(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Look up the page count of each n-gram hash, defaulting to 0."""
        found, positions = lookup_hashes(ngram_hashes, self.runs)
        page_counts = np.zeros(len(ngram_hashes), np.int64)
        page_counts[found] = self.counts[positions]
        return page_counts


@dataclass(frozen=True)
class Boilerplate:
    """Boilerplate detector based on n-grams of `run_tokens` tokens shared across pages.

    A block is *repeated* if it is mostly covered by n-grams found on at least `min_pages` pages.
    It is a *template* block if those n-grams also occur on at least `template_share` of the pages
    and on at least `min_template_pages`. Template blocks are always dropped. Other repeated blocks
    are dropped unless they appear among an article's unique blocks, since articles quote and copy
    each other. On hosts too small for template detection, blocks common to all pages are also
    dropped, unless the pages are versions of the same article.
    """

    run_tokens: int = 8
    min_pages: int = 2
    min_cover: float = 0.8
    template_share: float = 0.5
    min_template_pages: int = 5

    def articles(
        self, pages: Sequence[Page], host_stats: HostStats | None = None
    ) -> list[str]:
        """Extract the main text of each of a host's pages. Duplicate pages are counted once.

        If `pages` is a subset of the host, `host_stats` supplies the counts of n-grams shared with
        the remaining pages.
        """
        content_hashes, content_ids = np.unique(
            [page.identity for page in pages], return_inverse=True
        )
        num_pages = host_stats.pages if host_stats else len(content_hashes)
        block_counts = np.array([len(page.blocks) for page in pages])
        tokens, page_indices = _tokenize_pages(pages)
        page_counts = _count_pages_per_ngram(
            tokens.hashes, page_indices, content_ids, self.run_tokens
        )
        if host_stats:
            ngram_starts, ngram_hashes = _hash_page_ngrams(
                tokens, page_indices, self.run_tokens
            )
            page_counts[ngram_starts] = np.maximum(
                page_counts[ngram_starts], host_stats.support(ngram_hashes)
            )

        def find_frequent_blocks(min_page_count: float) -> list[set[int]]:
            starts = np.flatnonzero(page_counts >= min_page_count)
            covered = interval_mask(starts, starts + self.run_tokens, len(page_counts))
            coverage = (
                np.bincount(tokens.owners[covered], minlength=block_counts.sum())
                / tokens.counts
            )
            page_masks = np.split(
                coverage >= self.min_cover, offsets(block_counts)[1:-1]
            )
            return [set(np.flatnonzero(mask).tolist()) for mask in page_masks]

        template = find_frequent_blocks(
            max(self.min_template_pages, self.template_share * num_pages)
        )
        repeated = find_frequent_blocks(self.min_pages)
        selected = map(_select_article_blocks, pages, repeated, template)
        if self.min_pages <= num_pages < self.min_template_pages:
            selected = map(
                _drop_common_blocks,
                pages,
                selected,
                repeated,
                find_frequent_blocks(num_pages),
            )
        return [
            "\n\n".join(p.blocks[i].text for i in sorted(indices))
            for p, indices in zip(pages, selected)
        ]

    def runs(self, pages: Iterable[Page]) -> tuple[np.ndarray, np.ndarray]:
        """Return the page index and hash of each n-gram of `run_tokens` tokens."""
        tokens, page_indices = _tokenize_pages(pages)
        ngram_starts, ngram_hashes = _hash_page_ngrams(
            tokens, page_indices, self.run_tokens
        )
        return page_indices[ngram_starts], ngram_hashes


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` symbols; return the order and a mask of prefix changes.

    Uses prefix doubling (Manber and Myers 1993), stopping once `depth` is reached.
    """
    keys, prefix_length = symbols, 1
    while True:
        order, keys = _sort_with_indices(keys)
        is_group_start = mark_run_starts(keys)
        if prefix_length >= depth:
            return order, is_group_start
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(order) + step, np.int64)
        ranks[order] = np.cumsum(is_group_start)
        keys = ranks[:-step] * (len(order) + 1) + ranks[step:]
        prefix_length = prefix_length + step


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and sorted `keys`. Small keys are packed with their index for speed."""
    index_bits = len(keys).bit_length()
    if (
        keys.min(initial=0) < 0
        or int(keys.max(initial=0)).bit_length() + index_bits > 63
    ):
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits


def _build_token_streams(page: Page) -> list[bytes]:
    """Wrap each block's text in its enclosing tags, so that short blocks form longer matches."""
    tags, parents, _ = zip(*page.elements)
    return [
        f"<{tags[parents[parents[i]]]}> <{tags[parents[i]]}> <{tags[i]}> {text} </{tags[i]}>".encode()
        for text, i, _ in page.blocks
    ]


def _tokenize_pages(pages: Iterable[Page]) -> tuple[WordBatch, np.ndarray]:
    """Return the tokens of all blocks and the page index of each token."""
    streams = list(map(_build_token_streams, pages))
    tokens = TextBuffer(
        [stream for page_streams in streams for stream in page_streams]
    ).words(NON_SPACE_TABLE)
    return tokens, np.arange(len(streams)).repeat(list(map(len, streams))).repeat(
        tokens.counts
    )


def _hash_page_ngrams(
    tokens: WordBatch, page_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram that lies within a single page."""
    hashes = hash_ngrams(tokens.hashes, ngram_size).view(np.int64)
    ngram_starts = np.flatnonzero(
        page_indices[: len(hashes)] == page_indices[ngram_size - 1 :]
    )
    return ngram_starts, hashes[ngram_starts]


def _count_pages_per_ngram(
    token_hashes: np.ndarray,
    page_indices: np.ndarray,
    content_ids: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """Count the distinct pages that contain the n-gram starting at each token position."""
    order, is_group_start = build_suffix_array(token_hashes, ngram_size)
    ngram_ids = np.cumsum(is_group_start)
    within_page = (
        page_indices[order]
        == np.append(page_indices, np.full(ngram_size, -1))[order + ngram_size - 1]
    )
    order = order[within_page]
    ngram_ids = ngram_ids[within_page]
    pair_keys = np.sort(ngram_ids * len(content_ids) + content_ids[page_indices[order]])
    page_counts = np.zeros(len(token_hashes), np.int64)
    page_counts[order] = np.bincount(
        pair_keys[mark_run_starts(pair_keys)] // len(content_ids)
    )[ngram_ids]
    return page_counts


def _select_article_blocks(
    page: Page, repeated: set[int], template: set[int]
) -> set[int]:
    """Select the article's unique blocks, plus other blocks that share their containers."""
    content = page.content - template
    content = content & page.inside(page.with_role(MAIN)) or content
    headlines = content & page.headlines
    links = {i for i in content if page.blocks[i].linked} - headlines
    candidates = content - links - repeated
    if not candidates or (headlines and headlines <= repeated):
        # The page duplicates another, so repetition cannot be used to locate the article.
        candidates = content - links
    article_root = _find_declared_article(page, candidates) or _infer_article_element(
        page, candidates
    )
    article_blocks = content & page.inside({article_root})
    text_lengths = page.weights(article_blocks)
    containers = {page.box(i) for i in candidates & article_blocks}
    if page.elements[article_root].role == ARTICLE:
        containers |= {
            i
            for i in map(page.box, article_blocks)
            if 2 * text_lengths[i] > text_lengths[article_root]
        }
    nav_links = {i for i in links if page.holder(i).tag != "p"}
    siblings = {
        i
        for i in article_blocks - nav_links
        if (container := page.box(i)) and container in containers
    }
    fallback_headline = (
        sorted(candidates & headlines)[-1:]
        if article_blocks.isdisjoint(headlines)
        else []
    )
    return candidates & article_blocks | siblings | set(fallback_headline)


def _drop_common_blocks(
    page: Page, kept: set[int], repeated: set[int], common: set[int]
) -> set[int]:
    """Remove the `common` blocks from `kept`.

    Nothing is removed if they include a headline or are at least as long as the unique text.
    """
    unique_length = page.weights(kept - repeated)[0]
    common_length = page.weights(kept & common)[0]
    return (
        kept
        if common_length >= unique_length or kept & common & page.headlines
        else kept - common
    )


def _find_declared_article(page: Page, candidates: set[int]) -> int:
    """Return the `ARTICLE` element with a headline or enough of the candidate text, else 0."""
    text_lengths = page.weights(candidates)
    headline_lengths = page.weights(candidates & page.headlines)
    best = max(
        page.with_role(ARTICLE),
        key=lambda i: (headline_lengths[i] > 0, text_lengths[i], -i),
        default=0,
    )
    return (
        best
        if headline_lengths[best]
        or text_lengths[best]
        > (text_lengths[0] / 2 if headline_lengths[0] else text_lengths[0] / 5)
        else 0
    )


def _infer_article_element(page: Page, candidates: set[int]) -> int:
    """Find the innermost element with the headline and enough text, or else most of the text."""
    text_lengths = page.weights(candidates - page.headlines)
    paragraph_lengths = Counter()
    for index in candidates:
        paragraph_lengths[page.box(index)] += len(page.blocks[index].text) * (
            page.holder(index).tag == "p"
        )
    if candidates & page.headlines:
        article_root = max(
            map(page.box, sorted(candidates & page.headlines)),
            key=paragraph_lengths.__getitem__,
        )
    else:
        article_root = next(
            (
                i
                for i in paragraph_lengths
                if paragraph_lengths[i] > 0.6 * text_lengths[0]
            ),
            0,
        )
    while article_root and (
        text_lengths[article_root] < text_lengths[0] / 4
        or page.elements[article_root].tag == "section"
    ):
        article_root = page.elements[article_root].parent
    return article_root
