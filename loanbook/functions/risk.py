"""Credit-risk definitions: loan statuses, days-past-due (DPD) buckets and thresholds.

The predicates read the `loan_status` and `days_past_due` columns, which are present in loans,
snapshots and change messages.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The snapshot date of the extracts, and the last full month before it.
AS_OF_DATE = date(2026, 7, 1)
REPORTING_MONTH = date(2026, 6, 1)

# The recognized loan statuses.
ACTIVE = "Active"
CLOSED = "Closed"
WRITTEN_OFF = "Written Off"
STATUSES = (ACTIVE, CLOSED, WRITTEN_OFF)

# DPD thresholds (exclusive) for severe delinquency and write-off.
SEVERE_DPD = 90
WRITE_OFF_DPD = 180


class DpdBand(NamedTuple):
    label: str
    first_day: int
    last_day: int


# Delinquency buckets with inclusive bounds. Null or out-of-range DPD falls into WORST_BUCKET.
DPD_BANDS = (
    DpdBand("0 - Current", 0, 0),
    DpdBand("1-30 DPD", 1, 30),
    DpdBand("31-60 DPD", 31, 60),
    DpdBand("61-90 DPD", 61, 90),
)
WORST_BUCKET = "90+ DPD"
BUCKETS = (*(band.label for band in DPD_BANDS), WORST_BUCKET)

LOAN_STATES = (*BUCKETS, CLOSED, WRITTEN_OFF)
"""The possible states of a loan at month end."""


def is_active() -> Column:
    return F.col("loan_status") == ACTIVE


def is_overdue(dpd_threshold: int = 0) -> Column:
    """Return whether the loan is active and more than `dpd_threshold` days past due."""
    return is_active() & (F.col("days_past_due") > dpd_threshold)


def is_severely_delinquent() -> Column:
    """Return whether the loan is active and more than `SEVERE_DPD` days past due."""
    return is_overdue(SEVERE_DPD)


def has_defaulted() -> Column:
    """Return whether the loan is written off, or exceeds `SEVERE_DPD` in any status. Never null."""
    is_defaulted = (F.col("loan_status") == WRITTEN_OFF) | (
        F.col("days_past_due") > SEVERE_DPD
    )
    return is_defaulted.eqNullSafe(True)


def dpd_bucket() -> Column:
    """Return the bucket label for `days_past_due`. Never null."""
    bucket = F.lit(WORST_BUCKET)
    for label, min_dpd, max_dpd in reversed(DPD_BANDS):
        in_band = F.col("days_past_due").between(min_dpd, max_dpd)
        bucket = F.when(in_band, label).otherwise(bucket)
    return bucket


def standing() -> Column:
    """Return the DPD bucket if active, the status if closed or written off, and null otherwise."""
    status = F.col("loan_status")
    return F.when(is_active(), dpd_bucket()).when(
        status.isin(CLOSED, WRITTEN_OFF), status
    )


def derive_loan_status() -> Column:
    """Derive the loan status from the write-off rule. Closed loans stay closed."""
    return (
        F.when(F.col("loan_status") == CLOSED, CLOSED)
        .when(F.col("days_past_due") > WRITE_OFF_DPD, WRITTEN_OFF)
        .otherwise(ACTIVE)
    )
