"""Business id formatting, label normalization and display formats."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_id(prefix: str, number: Column, width: int) -> Column:
    """Return `prefix` plus `number` zero-padded to `width`. Longer numbers are not truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def fold_ascii(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def rupee_label(amount: Column) -> Column:
    """Format as rupees, e.g. ₹1,234,568. Rounds half to even and preserves nulls."""
    return F.concat(F.lit("₹"), F.format_number(amount, 0))


def format_with_unit(value: Column, unit: str) -> Column:
    """Format with one decimal and a unit, e.g. 42.5%. Rounds half to even and preserves nulls."""
    return F.concat(F.replace(F.format_number(value, 1), F.lit(",")), F.lit(unit))
