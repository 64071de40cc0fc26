"""A loan book: customers, their loans, and the repayments on those loans."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.joins import ParentChildJoin
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ, Table


class Extracts:
    """The three source tables as stored. Each is loaded once, on first access."""

    def __init__(self, spark: SparkSession, loader: Callable[[Table], DataFrame]):
        self.spark = spark
        self._load = cache(loader)
        self._loading = threading.Lock()
        self._links: dict[Table, ParentChildJoin] = {}

    @classmethod
    def of(
        cls, customers: DataFrame, loans: DataFrame, repayments: DataFrame
    ) -> Extracts:
        """Create extracts from existing DataFrames, regardless of their source."""
        dfs_by_table = {CUSTOMERS: customers, LOANS: loans, REPAYMENTS: repayments}
        return cls(customers.sparkSession, lambda table: dfs_by_table[table])

    def __getitem__(self, table: Table) -> DataFrame:
        with self._loading:
            return self._load(table)

    def link(self, child: Table) -> ParentChildJoin:
        """Return the join from `child` to its parent, cached to compute its statistics once."""
        if child not in self._links:
            parent = child.parent
            self._links[child] = ParentChildJoin(
                parent.key, self[child], self[parent], spread_by=[SEQ]
            )
        return self._links[child]


class Book(ABC):
    """A clean loan book with unique ids, no orphan rows, and no null monetary amounts.

    Metrics request only the columns they need, which avoids unnecessary joins and cleaning.
    """

    source: Extracts

    @abstractmethod
    def select(self, table: Table, *columns: str) -> DataFrame:
        """Return the given columns of `table`, defaulting to all of its own columns.

        Parent columns can also be selected, e.g. `segment` for loans or `loan_type` for payments.
        """

    def payments_to_match(self, *columns: str) -> DataFrame:
        """Return payments for a caller that aggregates per loan and then joins this book's loans.

        The result may include payments for other loans, since that join filters them out.
        """
        return self.select(REPAYMENTS, *columns)

    def with_loans_at_hand(self, *columns: str) -> Book:
        """Return this book for repeated reads of its loans that use only the given `columns`."""
        return self

    @property
    def customers(self) -> DataFrame:
        return self.select(CUSTOMERS)

    @property
    def loans(self) -> DataFrame:
        return self.select(LOANS)

    @property
    def repayments(self) -> DataFrame:
        return self.select(REPAYMENTS)

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def _join_parent(
        self, table: Table, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Join to the parent table, dropping orphan rows and adding any inherited `columns`."""
        inherited_cols = table.inherited(columns)
        parent_df = self.select(table.parent, table.parent.key, *inherited_cols)
        how = "inner" if inherited_cols else "left_semi"
        grandparent_cols = table.parent.inherited(inherited_cols)
        return self.source.link(table).join(
            df, parent_df, how, widened=bool(grandparent_cols)
        )


class StoredBook(Book):
    """A book backed by three tables that have already been cleaned."""

    def __init__(self, customers: DataFrame, loans: DataFrame, repayments: DataFrame):
        self.source = Extracts.of(customers, loans, repayments)

    def select(self, table: Table, *columns: str) -> DataFrame:
        df = self.source[table]
        if table.inherited(columns):
            df = self._join_parent(table, df, columns)
        return df.select(*(columns or table.columns))


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. None disables a filter; an empty list matches no rows."""

    segments: Sequence[str] | None = None
    states: Sequence[str] | None = None
    loan_types: Sequence[str] | None = None


class SlicedBook(Book):
    """The selected customers, their loans of the selected types, and those loans' payments.

    Filters propagate only from parent to child: a loan type filter never removes a customer.
    """

    def __init__(self, book: Book, selection: Selection):
        self.whole = book
        self.selection = selection
        self.source = book.source

    def select(self, table: Table, *columns: str) -> DataFrame:
        columns = columns or table.columns
        filters = {"segment": self.selection.segments, "state": self.selection.states}
        if table is not CUSTOMERS:
            filters["loan_type"] = self.selection.loan_types
        filters = {
            name: values for name, values in filters.items() if values is not None
        }
        df = self.whole.select(table, *dict.fromkeys([*columns, *filters]))
        for name, values in filters.items():
            df = df.filter(F.col(name).isin(list(values)))
        return df.select(*columns)

    def payments_to_match(self, *columns: str) -> DataFrame:
        return self.whole.payments_to_match(*columns)
