"""A damped-trend forecast of each segment's monthly collections.

The trend is the least-squares slope over the last twelve months, treating months without payments
as zero. The level is the median of the last three months, each projected along the trend to the
cutoff month, which makes it robust to a single mistyped payment.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import format_month_index, date_to_month_index
from loanbook.functions.numbers import total
from loanbook.metrics.collections import collected_by_month
from loanbook.operators.reshape import explode_to_rows

TREND_MONTHS = 12
DAMPING = 0.8


def collections_forecast(book: Book, cutoff_date: date, months: int = 3) -> DataFrame:
    """Return forecast and actual collections for the `months` after the month of `cutoff_date`."""
    cutoff_month = date_to_month_index(cutoff_date)
    month_offset = F.col("month") - cutoff_month

    def sum_collected(offset: int) -> Column:
        return total("collected", where=month_offset == offset).cast("double")

    mean_offset = (1 - TREND_MONTHS) / 2
    sum_of_squares = sum(
        (offset - mean_offset) ** 2 for offset in range(1 - TREND_MONTHS, 1)
    )
    in_trend_window = month_offset.between(1 - TREND_MONTHS, 0)
    slope = (
        total(F.col("collected") * (month_offset - mean_offset), where=in_trend_window)
        / sum_of_squares
    )
    level = F.sort_array(
        F.array(*(sum_collected(-lag) + slope * lag for lag in range(3)))
    )[1]

    def build_forecast_row(offset: int) -> dict:
        damped_steps = sum(DAMPING**step for step in range(1, offset + 1))
        return {
            "month": format_month_index(F.lit(cutoff_month + offset)),
            "actual_collected": sum_collected(offset),
            "forecast_collected": F.greatest(level + slope * damped_steps, F.lit(0.0)),
        }

    return (
        collected_by_month(book, "segment")
        .groupBy("segment")
        .agg(
            F.min(month_offset).alias("first"),
            explode_to_rows(map(build_forecast_row, range(1, months + 1))),
        )
        .filter(F.col("segment").isNotNull() & (F.col("first") <= 0))
        .drop("first")
    )
