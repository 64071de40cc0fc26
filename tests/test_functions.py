"""Edge cases for the column expressions. The malformed strings are synthetic test data."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from loanbook.functions import dates, numbers, risk, text
from loanbook.session import settings
from tests.compare import frame, collect_rows


def evaluate(spark, data_type: str, expr_fn, values: list, col_name: str = "x") -> list:
    df = frame(spark, f"{col_name} {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expr_fn(F.col(col_name))))]


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "20240105",
    ]
    invalid += ["2024-01-05T10:00", "+2024-01-05", "２０２４-01-05", "", None]
    parsed = evaluate(spark, "string", dates.parse_day, valid + invalid)
    assert parsed == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


def test_strict_parsing_allows_null_and_reports_invalid_value(spark):
    assert evaluate(spark, "string", dates.parse_day_strict, [None]) == [None]
    with pytest.raises(SparkRuntimeException, match="2024-02-30"):
        spark.range(1).select(dates.parse_day_strict(F.lit("2024-02-30"))).collect()


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_month_labels_do_not_depend_on_the_time_zone(spark, zone):
    input_dates = [date(1, 1, 1), date(2025, 12, 31), date(2026, 1, 1), None]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        labels = evaluate(
            spark,
            "date",
            lambda col: dates.format_month_index(dates.to_month_index(col)),
            input_dates,
        )
    assert labels == ["0001-01", "2025-12", "2026-01", None]


def test_subtract_days_returns_null_before_year_one(spark):
    anchor = date(2026, 7, 1)
    day_offsets = [1, anchor.toordinal() - 1, anchor.toordinal(), 2**31 - 1, None]
    actual = evaluate(
        spark, "int", lambda n: dates.subtract_days(anchor, n), day_offsets
    )
    assert actual == ["2026-06-30", "0001-01-01", None, None, None]


def test_division_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(3)
    cases = [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 16))
        for _ in range(500)
    ]
    just_below_half = (Decimal("49999999999.99"), 10**13)
    cases += [
        just_below_half,
        (Decimal("9999999999999999.99"), 1),
        (Decimal("-0.01"), 2),
    ]

    def reference_divide(dividend: Decimal, divisor: int) -> Decimal:
        paise = math.floor(abs(Fraction(dividend) / divisor) * 100 + Fraction(1, 2))
        return Decimal(paise).copy_sign(dividend) / 100

    df = frame(spark, "a decimal(18,2), b bigint", [*cases, (Decimal(1), 0)])
    actual = collect_rows(df.select(numbers.divide_half_up(F.col("a"), F.col("b"), 2)))
    assert [value for (value,) in actual] == [
        *(reference_divide(*case) for case in cases),
        None,
    ]


def test_percent_is_null_for_zero_or_null_denominator(spark):
    actual = evaluate(
        spark, "int", lambda total: numbers.percent(F.lit(3), total), [2, 0, None]
    )
    assert actual == [150.0, None, None]


def test_dpd_bounds_are_inclusive_and_null_maps_to_worst_bucket(spark):
    dpd_values = [0, 1, 30, 31, 60, 61, 90, 91, None]
    actual = evaluate(
        spark, "int", lambda _: risk.dpd_bucket(), dpd_values, "days_past_due"
    )
    assert [risk.BUCKETS.index(label) for label in actual] == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_ids_are_padded_but_never_truncated(spark):
    actual = evaluate(
        spark, "bigint", lambda n: text.format_id("LN", n, 6), [7, 12_345_678]
    )
    assert actual == ["LN000007", "LN12345678"]


def test_fold_ascii_normalizes_only_spaces_and_ascii_letters(spark):
    actual = evaluate(spark, "string", text.fold_ascii, [" upi ", "upı", "\xa0upi\t"])
    assert actual == ["UPI", "UPı", "\xa0UPI\t"]


def test_labels_match_python_formatting(spark):
    values = [1234567.5, 2.5, -250.0, 42.25, 0.15, 1234.56, 0.0]
    rupee_labels = evaluate(spark, "double", text.rupee_label, [*values, None])
    pct_labels = evaluate(
        spark, "double", lambda x: text.format_with_unit(x, "%"), [*values, None]
    )
    assert rupee_labels == [*(f"₹{value:,.0f}" for value in values), None]
    assert pct_labels == [*(f"{value:.1f}%" for value in values), None]
