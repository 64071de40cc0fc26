"""Strict date parsing and calendar-month arithmetic.

Months are represented as integer indexes and formatted as strings only after aggregation. Nothing
here depends on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Check the format explicitly: a plain cast also accepts padding, times and one-digit months.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse `text` as a date, returning null unless it is a valid date in exactly yyyy-MM-dd."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text))


def parse_day_strict(text: Column) -> Column:
    """Parse like `parse_day`, but fail the job on invalid text and report it in the error."""
    parse_error = F.raise_error(F.format_string("'%s' is not a yyyy-MM-dd date", text))
    return F.when(text.isNotNull(), F.coalesce(parse_day(text), parse_error))


def date_literal(day: date) -> Column:
    """Return a date literal, built from a string to avoid time zone conversion."""
    return F.lit(day.isoformat()).cast("date")


def get_delivery_date() -> Column:
    """Return a message's delivery date, which is the date it was first sent."""
    return F.col("sent_at").cast("date")


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date column to a month index, where consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def date_to_month_index(day: date) -> int:
    """Convert a Python date to the same month index as `to_month_index`."""
    return day.year * 12 + day.month - 1


def format_month_index(month_index: Column) -> Column:
    """Format a month index as yyyy-MM, preserving nulls."""
    formatted = F.format_string(
        "%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1
    )
    return F.when(month_index.isNotNull(), formatted)


def subtract_days(base_date: date, days: Column) -> Column:
    """Return `base_date` minus `days` as a yyyy-MM-dd string, or null if it is before year 1."""
    return F.when(
        days < base_date.toordinal(),
        F.date_sub(date_literal(base_date), days).cast("string"),
    )
