"""Bitmap-backed row ID sets for flagging or filtering a large table without shuffling it.

Checks such as duplicate ID detection need only two narrow columns. The result is stored as a paged
bitmap with one bit per row ID, and full rows are checked against it with a map-side lookup.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.ordering import assign_range_blocks, with_preceding_aggregates
from loanbook.schemas import SEQ
from loanbook.sources.scratch import stash

PAGE = "_page"
WORDS = "_words"

WORD_BITS = 6
PAGE_BITS = 10
WORDS_PER_PAGE = 1 << (PAGE_BITS - WORD_BITS)

MOST_BROADCAST_PAGES = 1 << 19
"""About 100 MB, or half a billion consecutive row IDs. Larger bitmaps use a sort-merge join."""


class RowIdSet:
    """A bitmap of the `id_col` values in `rows`. IDs must be unique, non-null bigints.

    The bitmap is materialized eagerly and kept until the application ends.
    """

    def __init__(self, rows: DataFrame, id_col: str = SEQ):
        self._page = F.shiftright(id_col, PAGE_BITS)
        self._word = F.pmod(
            F.shiftright(id_col, WORD_BITS), F.lit(WORDS_PER_PAGE)
        ).cast("int")
        self._place = F.pmod(id_col, F.lit(1 << WORD_BITS)).cast("int")
        self._bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), self._place)
        words = (
            F.bit_or(F.when(self._word == i, self._bit).otherwise(0))
            for i in range(WORDS_PER_PAGE)
        )
        pages = rows.groupBy(self._page.alias(PAGE)).agg(F.array(*words).alias(WORDS))
        self._pages = stash(pages, scoped=False)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add boolean column `name` indicating whether each row is in the set."""
        is_member = (F.col(WORDS)[self._word].bitwiseAND(self._bit) != 0).eqNullSafe(
            True
        )
        return self._look_up(rows, self._pages, is_member.alias(name))

    def remove_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are not in the set."""
        return self.mark(rows, "_member").filter(~F.col("_member")).drop("_member")

    def number(self, members: DataFrame, name: str) -> DataFrame:
        """Add bigint column `name` with each member's 1-based rank in the set, ordered by row ID."""
        words = F.col(WORDS)
        preceding_count = sum(
            F.when(self._word > i, F.bit_count(words[i])).otherwise(0)
            for i in range(WORDS_PER_PAGE - 1)
        )
        bits_through_row = F.call_function(
            "shiftleft", words[self._word], 63 - self._place
        )
        rank = F.col("_before") + preceding_count + F.bit_count(bits_through_row)
        return self._look_up(members, self._counted_pages, rank.alias(name))

    @cached_property
    def _counted_pages(self) -> DataFrame:
        page_cardinality = sum(
            F.bit_count(F.col(WORDS)[i]) for i in range(WORDS_PER_PAGE)
        )
        pages_with_offsets = with_preceding_aggregates(
            assign_range_blocks(self._pages, [PAGE]),
            [],
            [PAGE],
            {"_before": page_cardinality},
        )
        return stash(pages_with_offsets.select(PAGE, WORDS, "_before"), scoped=False)

    @cached_property
    def _few_pages(self) -> bool:
        return self._pages.count() <= MOST_BROADCAST_PAGES

    def _look_up(self, rows: DataFrame, pages: DataFrame, value: Column) -> DataFrame:
        pages = pages.hint("broadcast" if self._few_pages else "merge")
        return rows.join(pages, self._page == F.col(PAGE), "left").select(
            *rows.columns, value
        )
