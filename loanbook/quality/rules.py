"""Rules that check or repair one column of any table. They are expressions and remove no row."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.dates import parse_day

REMOVED = "removed"
CORRECTED = "corrected"
FLAGGED = "flagged"

FillValueProvider = Callable[[], float | None]
"""Gives the value for missing ones. It may cost a job, so it is called only when needed."""


@dataclass(frozen=True)
class Rule:
    """`hits` says whether a value breaks the rule and `fix` gives the value to keep."""

    name: str
    column: str
    action: str
    hits: Callable[[Column], Column]
    fix: Callable[[Column], Column]


def no_fill() -> None:
    """The `Fill` that leaves missing values missing."""


def impute(name: str, column: str, fill: FillValueProvider) -> Rule:
    """Replace nulls with the value of `fill`."""
    return Rule(
        name,
        column,
        CORRECTED,
        F.isnull,
        lambda value: F.coalesce(value, F.lit(fill())),
    )


def clip(name: str, column: str, low: int, high: int) -> Rule:
    """Move values outside the range to its nearer end. Null stays null."""
    return Rule(
        name,
        column,
        CORRECTED,
        hits=lambda value: ~value.between(low, high),
        fix=lambda value: F.when(value < low, low)
        .when(value > high, high)
        .otherwise(value),
    )


def floor_at_zero(name: str, column: str) -> Rule:
    """Raise negative values to zero. Null stays null, which `greatest` would not do."""
    return Rule(
        name,
        column,
        CORRECTED,
        hits=lambda value: value < 0,
        fix=lambda value: F.when(value < 0, 0).otherwise(value),
    )


def make_absolute(name: str, column: str) -> Rule:
    """Take a minus sign for a slip, and keep the absolute value."""
    return Rule(name, column, CORRECTED, hits=lambda value: value < 0, fix=F.abs)


def coerce_date(name: str, column: str) -> Rule:
    """Parse date text. What is missing or unreadable is flagged and becomes null."""
    return Rule(
        name, column, FLAGGED, hits=lambda text: parse_day(text).isNull(), fix=parse_day
    )


def check_domain(name: str, column: str, allowed: Sequence[str]) -> Rule:
    """Flag null and unknown values, and change nothing."""
    return Rule(
        name,
        column,
        FLAGGED,
        hits=lambda value: value.isNull() | ~value.isin(*allowed),
        fix=lambda value: value,
    )


def apply_rules(rules: Sequence[Rule], column: str, value: Column) -> Column:
    """`value` after those of `rules` that concern `column`, in their order."""
    for rule in rules:
        if rule.column == column:
            value = rule.fix(value)
    return value
