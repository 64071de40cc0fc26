"""Explicit schemas for all inputs. No reader in this library uses schema inference."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEQ = "ingest_seq"
"""Sequence number of a row in its extract: unique, never null, lower is earlier."""

TEXT = StringType()
MONEY = DecimalType(18, 2)


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and column roles for one of the three loan book tables."""

    name: str
    types: dict[str, DataType]
    key: str
    date: str
    parent: Table | None = None
    money: str | None = None

    def __str__(self) -> str:
        return self.name

    @property
    def fields(self) -> list[str]:
        """The business columns, in file order."""
        return list(self.types)

    @property
    def columns(self) -> list[str]:
        """The `ingest_seq` column, followed by the business columns."""
        return [SEQ, *self.types]

    def inherited(self, columns: Iterable[str]) -> list[str]:
        """Return the `columns` that are not in this table and so must come from a parent."""
        return [name for name in columns if name not in self.columns]

    @property
    def numeric_fields(self) -> list[str]:
        return [
            name for name, dtype in self.types.items() if isinstance(dtype, NumericType)
        ]

    @property
    def raw_schema(self) -> StructType:
        """The extract schema. The date is a string so that unparseable values can be counted."""
        return _struct(**{SEQ: LongType(), **self.types})

    @property
    def clean_schema(self) -> StructType:
        """The schema after cleaning, with the date column as `DateType`."""
        return _struct(**{SEQ: LongType(), **self.types, self.date: DateType()})


CUSTOMERS = Table(
    name="customers",
    types={
        "customer_id": TEXT,
        "segment": TEXT,
        "state": TEXT,
        "credit_score": DoubleType(),
        "onboarding_date": TEXT,
    },
    key="customer_id",
    date="onboarding_date",
)

LOANS = Table(
    name="loans",
    types={
        "loan_id": TEXT,
        "customer_id": TEXT,
        "loan_type": TEXT,
        "principal_amount": MONEY,
        "interest_rate": DoubleType(),
        "tenor_months": DoubleType(),
        "disbursement_date": TEXT,
        "days_past_due": IntegerType(),
        "loan_status": TEXT,
    },
    key="loan_id",
    date="disbursement_date",
    parent=CUSTOMERS,
    money="principal_amount",
)

REPAYMENTS = Table(
    name="repayments",
    types={
        "transaction_id": TEXT,
        "loan_id": TEXT,
        "payment_date": TEXT,
        "amount_paid": MONEY,
        "payment_method": TEXT,
    },
    key="transaction_id",
    date="payment_date",
    parent=LOANS,
    money="amount_paid",
)

TABLES = (CUSTOMERS, LOANS, REPAYMENTS)
"""All tables in cleaning order: parents before children."""


def table_named(name: str) -> Table:
    for table in TABLES:
        if table.name == name:
            return table
    raise ValueError(f"a book has no table {name!r}")


SNAPSHOTS = _struct(
    ingest_seq=LongType(),
    snapshot_date=DateType(),
    loan_id=TEXT,
    days_past_due=IntegerType(),
    loan_status=TEXT,
)

LOAN_UPDATES = _struct(
    message_id=LongType(),
    sent_at=TimestampNTZType(),
    changed_at=TimestampNTZType(),
    is_deleted=BooleanType(),
    **LOANS.types,
)

REPAYMENT_FEED = _struct(
    message_id=LongType(), sent_at=TimestampNTZType(), **REPAYMENTS.types
)

CSV_LINES = _struct(
    line_id=LongType(), table_name=TEXT, file_name=TEXT, line_no=LongType(), line=TEXT
)

SAVED_FILTERS = _struct(
    filter_id=LongType(),
    filter_name=TEXT,
    segments=ArrayType(TEXT),
    states=ArrayType(TEXT),
    loan_types=ArrayType(TEXT),
)
