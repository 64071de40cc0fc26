"""Native Spark column expressions for text processing, evaluated in the JVM."""

import string
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

# Java regex character classes use a lookup table for single characters but test ranges in sequence.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
ALPHANUMERIC_WORD = f"[^{SEPARATORS}]+"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alphanumeric_words(text: Column) -> Column:
    """Tokenize into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(ALPHANUMERIC_WORD), 0)


def count_alphanumeric_words(text: Column) -> Column:
    """Count the tokens that `alphanumeric_words` would return."""
    return F.regexp_count(text, F.lit(ALPHANUMERIC_WORD)).cast("long")


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once.

    Spark otherwise inlines an expression into the lambda that uses it and recomputes it for every
    element.
    """
    return F.transform(F.array(expr), func)[0]


def indices(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def map_sliding_windows(
    values: Column, width: int | Column, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each sliding window of `width` array elements."""
    return bind_once(
        values,
        lambda items: F.transform(
            indices(F.size(items) - width + 1),
            lambda start: func(F.slice(items, start + 1, width)),
        ),
    )


def reduce_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` elements to a value that depends only on that window.

    Each pass applies `combine` to the results of two shorter, possibly overlapping windows. This
    takes O(log width) passes, whereas `map_sliding_windows` copies every window.
    """

    def merge(step: int, items: Column) -> Column:
        count = F.greatest(F.size(items) - step, F.lit(0))
        left = F.slice(items, 1, count)
        right = F.slice(items, step + 1, count)
        return F.zip_with(left, right, lambda a, b: combine(a, b))

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = bind_once(values, partial(merge, step))
        current_width = current_width + step
    return values
