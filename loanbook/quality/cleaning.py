"""Clean the raw extracts of a loan book.

Each table is filtered and then repaired, parents before children, so removals cascade. Filtering
deduplicates by id (keeping the first row), then drops orphans, then rows with a null amount. Repair
rules apply only to the remaining rows. Ids and labels are compared exactly.

For large tables, only ids and sequence numbers are shuffled to find duplicates and orphans. These
are computed once per book, and the full rows are then filtered without a shuffle.
"""

import threading
from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanbook.book import Book, Extracts
from loanbook.functions.dates import to_month_index
from loanbook.functions.numbers import known
from loanbook.functions.risk import STATUSES
from loanbook.operators.groups import keep_first, reduce_per_key, with_group_aggregates
from loanbook.operators.median import approximate_median, exact_median
from loanbook.operators.positions import RowIdSet
from loanbook.operators.skew import (
    find_hot_keys,
    is_large,
    is_small,
    estimate_task_count,
)
from loanbook.quality import rules
from loanbook.quality.rules import Rule
from loanbook.schemas import CUSTOMERS, LOANS, REPAYMENTS, SEQ, TABLES, Table
from loanbook.sources.scratch import stash

# The range of valid credit scores.
MIN_SCORE = 300
MAX_SCORE = 900


class RemovalRuleNames(NamedTuple):
    """Audit names of a table's row removal rules, in the order they are applied."""

    duplicate: str
    orphan: str | None = None
    null_money: str | None = None


# Rule names, here and below, appear in the audit output, and downstream consumers depend on them.
REMOVALS = {
    CUSTOMERS: RemovalRuleNames("duplicate_customer_id_removed"),
    LOANS: RemovalRuleNames(
        "duplicate_loan_id_removed",
        "orphan_loans_no_matching_customer_removed",
        "null_principal_amount_removed",
    ),
    REPAYMENTS: RemovalRuleNames(
        "duplicate_transaction_id_removed",
        "orphan_repayments_no_matching_loan_removed",
        "null_amount_paid_removed",
    ),
}

DPD_FLOOR = rules.floor_at_zero("negative_days_past_due_floored", "days_past_due")
"""Logged per row, but excluded from the quality report."""


def build_customer_rules(
    median_score: rules.FillValueProvider = rules.no_fill,
) -> list[Rule]:
    """Build the customer repair rules. Imputation runs first, so imputed scores are clipped too."""
    return [
        rules.impute(
            "missing_credit_score_imputed_with_median", "credit_score", median_score
        ),
        rules.clip(
            "credit_score_out_of_range_clipped", "credit_score", MIN_SCORE, MAX_SCORE
        ),
        rules.coerce_date("invalid_onboarding_date", "onboarding_date"),
    ]


def build_loan_rules(
    median_tenor: rules.FillValueProvider = rules.no_fill,
) -> list[Rule]:
    """Build the loan repair rules, shared by the extract and the change feed."""
    return [
        rules.make_absolute(
            "negative_interest_rate_corrected_to_absolute", "interest_rate"
        ),
        rules.impute(
            "missing_tenor_months_imputed_with_median", "tenor_months", median_tenor
        ),
        rules.coerce_date("invalid_disbursement_date", "disbursement_date"),
        DPD_FLOOR,
        rules.check_domain("unrecognized_loan_status", "loan_status", STATUSES),
    ]


PAYMENT_RULES = [
    rules.make_absolute("negative_amount_paid_corrected_to_absolute", "amount_paid"),
    rules.coerce_date("invalid_payment_date", "payment_date"),
]

REPORTED_RULES = {
    table: [
        *filter(None, REMOVALS[table]),
        *(r.name for r in repairs if r is not DPD_FLOOR),
    ]
    for table, repairs in zip(
        TABLES, (build_customer_rules(), build_loan_rules(), PAYMENT_RULES)
    )
}
"""Rule names in the quality report for each table, in report order."""


def nan_to_null(table: Table, column: str) -> Column:
    """Return the column with NaN converted to null, so that rules treat both as missing."""
    is_double = isinstance(table.types.get(column), DoubleType)
    return known(F.col(column)) if is_double else F.col(column)


def build_cleaned_columns(
    table: Table, repairs: Sequence[Rule], columns: Sequence[str]
) -> list[Column]:
    """Build expressions that apply `repairs` to `columns`. Columns without a rule pass through."""
    return [
        rules.apply_rules(repairs, c, nan_to_null(table, c)).alias(c) for c in columns
    ]


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first snapshot per loan and `month`, and floor days past due at zero."""
    with_month = snapshots.filter(F.col("loan_id").isNotNull()).withColumns(
        {
            "month": to_month_index("snapshot_date"),
            "days_past_due": DPD_FLOOR.fix(F.col("days_past_due")),
        }
    )
    deduplicate = partial(keep_first, keys=["loan_id", "month"], order=[SEQ])
    return reduce_per_key(with_month, snapshots, "loan_id", deduplicate)


def _thread_safe_cache(func: Callable[[], RowIdSet]) -> Callable[[], RowIdSet]:
    """Like `cache`, but with a lock so that concurrent callers compute the result only once."""
    func, lock = cache(func), threading.Lock()

    def wrapper() -> RowIdSet:
        with lock:
            return func()

    return wrapper


class CleanedBook(Book):
    """A lazily evaluated, cleaned view of the raw extracts.

    With `approximate`, missing scores and tenors are imputed with an approximate median instead of
    the exact one. Each median is computed when its column is first selected, and then cached.
    """

    def __init__(self, raw: Extracts, *, approximate: bool = False):
        self.source = raw
        self.approximate = approximate
        self.median_score = cache(partial(self._median, CUSTOMERS, "credit_score"))
        self.median_tenor = cache(partial(self._median, LOANS, "tenor_months"))
        self._copies = {
            table: _thread_safe_cache(partial(self._find_copies, table))
            for table in TABLES
        }
        self._orphans = {
            table: _thread_safe_cache(partial(self._find_orphans, table))
            for table in TABLES
        }
        self.repairs = {
            CUSTOMERS: build_customer_rules(self.median_score),
            LOANS: build_loan_rules(self.median_tenor),
            REPAYMENTS: PAYMENT_RULES,
        }

    def select(self, table: Table, *columns: str) -> DataFrame:
        columns = columns or table.columns
        return self.screened(table, columns).select(
            build_cleaned_columns(table, self.repairs[table], columns)
        )

    def payments_to_match(self, *columns: str) -> DataFrame:
        with_amount = self.first_rows(REPAYMENTS).dropna(subset=REPAYMENTS.money)
        return with_amount.select(
            build_cleaned_columns(REPAYMENTS, PAYMENT_RULES, columns)
        )

    def with_loans_at_hand(self, *columns: str) -> Book:
        # Recomputing a small loans table is faster than materializing it.
        if is_small(self.source[LOANS]):
            return self
        return _MaterializedLoansBook(self, stash(self.select(LOANS, *columns)))

    def clean_value(self, table: Table, column: str) -> Column:
        """Return an expression that applies the table's repair rules to a raw column."""
        return rules.apply_rules(
            self.repairs[table], column, nan_to_null(table, column)
        )

    def first_rows(self, table: Table) -> DataFrame:
        """Keep the earliest raw row per id, regardless of quality. Null ids count as one id."""
        if is_large(self.source[table]):
            return self._copies[table]().remove_from(self.source[table])
        return keep_first(self.source[table], [table.key], [SEQ])

    def mark_copies(self, table: Table, flag_col: str) -> DataFrame:
        """Return all raw rows with boolean `flag_col`, true if an earlier row has the same id."""
        raw = self.source[table]
        if is_large(raw):
            return self._copies[table]().mark(raw, flag_col)
        return self._with_is_copy(table, raw, flag_col)

    def mark_orphans(self, table: Table, df: DataFrame, flag_col: str) -> DataFrame:
        """Add boolean `flag_col` to a subset of the raw rows, true if a row has no clean parent."""
        if is_large(self.source[table]):
            return self._orphans[table]().mark(df, flag_col)
        parents = self.select(table.parent, table.parent.key).withColumn(
            flag_col, F.lit(False)
        )
        return (
            self.source.link(table).join(df, parents, "left").fillna({flag_col: True})
        )

    def screened(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        """Return the raw rows that pass the removal rules, with any cleaned parent `columns`."""
        # Every customer id is retained, so `distinct` is enough when only the key is requested.
        if table is CUSTOMERS and list(columns) == [table.key]:
            return self.source[table].select(table.key).distinct()
        if table is CUSTOMERS:
            return self.first_rows(table)
        with_amount = self.first_rows(table).filter(F.col(table.money).isNotNull())
        if is_large(self.source[table]) and not table.inherited(columns):
            return self._orphans[table]().remove_from(with_amount)
        if table is LOANS and not table.inherited(columns):
            return self.source.link(table).keep_known(with_amount)
        return self._join_parent(table, with_amount, columns)

    def _with_is_copy(
        self, table: Table, df: DataFrame, flag_col: str, num_tasks: int | None = None
    ) -> DataFrame:
        hot_keys = find_hot_keys(self.source[table], table.key)
        with_first_seq = with_group_aggregates(
            df, hot_keys, {flag_col: F.min(SEQ)}, num_tasks
        )
        return with_first_seq.withColumn(flag_col, F.col(SEQ) != F.col(flag_col))

    def _find_copies(self, table: Table) -> RowIdSet:
        raw = self.source[table]
        ids = self._with_is_copy(
            table, raw.select(SEQ, table.key), "is_copy", estimate_task_count(raw)
        )
        return RowIdSet(ids.filter("is_copy"))

    def _find_orphans(self, table: Table) -> RowIdSet:
        key = table.parent.key
        children = self.source[table].select(SEQ, key)
        parents = self.select(table.parent, key)
        return RowIdSet(self.source.link(table).join(children, parents, "left_anti"))

    def _median(self, table: Table, column: str) -> float | None:
        median = approximate_median if self.approximate else exact_median
        return median(self.screened(table), nan_to_null(table, column))


class _MaterializedLoansBook(Book):
    """A book whose cleaned loans are materialized along with the required customer columns."""

    def __init__(self, base_book: Book, loans: DataFrame):
        self.source = base_book.source
        self._whole = base_book
        self._loans = loans

    def select(self, table: Table, *columns: str) -> DataFrame:
        columns = columns or table.columns
        if table is CUSTOMERS:
            return self._whole.select(table, *columns)
        if table is LOANS:
            return self._loans.select(*columns)
        payments = self.payments_to_match(*table.columns)
        return self._join_parent(table, payments, columns).select(*columns)

    def payments_to_match(self, *columns: str) -> DataFrame:
        return self._whole.payments_to_match(*columns)
