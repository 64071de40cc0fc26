"""Arithmetic that does not depend on how rows are partitioned.

Amounts are summed as decimals and cast to double only on output. Division by zero returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, which would break range checks."""
    return F.nanvl(value, F.lit(None))


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum over rows matching `where`, or 0 if there is nothing to sum."""
    value = F.col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(value if where is None else F.when(where, value)))


def as_double(col_name: str) -> Column:
    """Cast a decimal amount column to double for output, keeping its name."""
    return F.col(col_name).cast("double").alias(col_name)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` / `denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `safe_divide` as a percentage, multiplying by 100 first to preserve precision."""
    return safe_divide(numerator * 100, denominator)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers or decimals exactly, truncating the fractional part."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def divide_half_up(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two integers or decimals exactly, rounding half away from zero to `scale` places.

    Spark's division already rounds, and double rounding can push a value across a midpoint.
    Truncating to whole half-steps instead keeps all the precision the final rounding needs.
    """
    half_steps = 2 * 10**scale
    return F.round(
        integer_divide(dividend * half_steps, divisor) * (1 / Decimal(half_steps)),
        scale,
    )
