"""Small input tables for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanbook.sources.tables import INPUT_SCHEMAS

NAN = float("nan")
INFINITY = float("inf")

Tables = dict[str, list[tuple]]


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write one Parquet file for an input table. Decimal values may be numbers or strings."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    columns = []
    for index, field in enumerate(schema):
        values = [row[index] for row in rows]
        if pa.types.is_decimal(field.type):
            values = [None if value is None else Decimal(value) for value in values]
        columns.append(pa.array(values, field.type))
    path.parent.mkdir(parents=True, exist_ok=True)
    # Parquet statistics exclude NaN, so readers that use them to skip filters get wrong results.
    pq.write_table(
        pa.Table.from_arrays(columns, schema=schema), path, write_statistics=False
    )


def write_inputs(folder: Path, tables: Tables, files: int = 1) -> str:
    """Write each input table round-robin across `files` files. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        for part in range(files):
            rows = tables.get(table_name, [])[part::files]
            write_file(
                folder / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows,
            )
    return str(folder)


def add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def build_small_book() -> Tables:
    """Build a loan book that triggers every cleaning rule and is small enough to verify by hand."""
    customers = [
        ("C1", "Retail", "Delhi", 700, "2024-01-01"),
        ("C2", "SME", "Gujarat", None, "2024-02-30"),
        ("C3", "SME", "Delhi", 950, "2024-03-01"),
        ("C4", "Agri", "Gujarat", 250, None),
        ("C5", None, "Delhi", 601, "2024-05-01"),
        ("C1", "Corporate", "Gujarat", 400, "2024-06-01"),
    ]
    loans = [
        ("L1", "C1", "Auto", 1000, 10, 12, "2025-01-01", 0, "Active"),
        ("L2", "C1", "Auto", 2000, -9.5, None, "2025-01-15", 30, "Active"),
        ("L3", "C2", "Home", 3000, 11, 24, "2025-02-01", 31, "Active"),
        ("L4", "C3", "Home", 4000, 12, 36, "junk", 91, "Active"),
        ("L5", "C4", "Auto", 500, 13, 6, "2025-02-10", -5, "Active"),
        ("L6", "C4", "Home", 1500, 14, 18, "2025-03-01", None, "Active"),
        ("L7", "C5", "Auto", 1000, 15, 12, "2025-03-05", 60, "Active"),
        ("L8", "C2", "Home", 5000, 9, 60, "2025-03-10", 200, "Written Off"),
        ("L9", "C3", "Personal", 2000, 9, 48, "2025-03-15", 0, "active"),
        ("L10", "C9", "Auto", None, 10, 12, "2025-04-01", 0, "Active"),
        ("L11", "C1", "Auto", None, -10, 12, "2025-04-02", 0, "Closed"),
        ("L1", "C1", "Auto", 1000, 10, 12, "2025-01-01", 3, "Active"),
    ]
    repayments = [
        ("T1", "L1", "2025-02-01", 100, "UPI"),
        ("T2", "L1", "2025-02-28", -50, "Cash"),
        ("T3", "L3", "2025-03-01", 300, "NACH"),
        ("T4", "L8", "junk", 600, "NEFT"),
        ("T5", "L2", "2025-03-05", None, "UPI"),
        ("T6", "L11", "2025-04-05", 70, "UPI"),
        ("T1", "L1", "2025-02-01", 100, "UPI"),
    ]
    return {
        "customers_raw": add_row_numbers(customers),
        "loans_raw": add_row_numbers(loans),
        "repayments_raw": add_row_numbers(repayments),
    }


EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "NA",
    "null",
    '"',
    '""',
    'a,"b"\\',
    '\\"',
    "line\nbreak",
    "line\r\nbreak\r",
    "\ttab",
    "#note",
    "\ufeffmarked",
    "e\u0301",
    "\xe9",
    "ｚ",
    "😀",
    "long, " * 2000,
]
SEGMENTS = ["Retail", "SME", "Agri", "retail"]
STATES = [
    "Varnadesh",
    "Kolvira",
    "Nāgavel",
    "Varnadesh",
    *(f"State {n}" for n in range(8)),
]
LOAN_TYPES = ["Personal", "Home", "Auto"]
METHODS = ["UPI", "Cash", " cheque ", "neft", "\xa0NACH", "upı", "caſh"]
STATUSES = ["Active"] * 6 + ["Closed", "Written Off"]
DAYS_PAST_DUE = [0, 0, 0, 1, 30, 31, 60, 61, 90, 91, 91, 180, 181]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-29",
    "2025-1-5",
    " 2025-01-05",
    "2025-01-05\n",
    "2025-01-05T00:00",
    "0000-01-01",
    "２０２５-01-05",
    "1582-10-10",
    "2026-07-01",
    "2026-07-02",
    "2062-12-31",
]


class _RandomDataGenerator(random.Random):
    def value(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def label(self, typical_values: list[str]) -> str | None:
        return self.value(typical_values, [None, None, None, *EDGE_CASE_STRINGS])

    def id(self, prefix: str, cardinality: int, hot: float = 0.0) -> str | None:
        number = 0 if self.random() < hot else self.randrange(cardinality)
        edge_cases = [None, "", "NA", f" {prefix}{number}", f"{prefix.lower()}{number}"]
        return self.value([f"{prefix}{number}"], edge_cases, 0.06)

    def day(self, start_date: date, *extra_edge_cases: str) -> str | None:
        month_start = (start_date + timedelta(days=self.randrange(330))).replace(day=1)
        day = month_start + timedelta(days=self.choice([-1, 0, 14]))
        return self.value([day.isoformat()], [*EDGE_CASE_DATES, *extra_edge_cases])

    def moment(self) -> datetime:
        return datetime(2026, 7, 1) + timedelta(
            days=self.choice([-2, 0, 1, 7, 8, 30, 31]),
            minutes=self.choice([0, 0, 10, 20, 25, 45, 1439]),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def standing(self) -> tuple:
        dpd = self.value(DAYS_PAST_DUE, [None, None, -3, 800_000, 2**31 - 10])
        return dpd, self.value(STATUSES, [None, "active", "Active "], 0.1)

    def customer(self, customer_id: str | None) -> tuple:
        score = self.value(
            [300, 900, *range(590, 640)], [None, NAN, -1, 299.5, 901, INFINITY]
        )
        segment = self.label(SEGMENTS)
        state = self.label(STATES)
        return customer_id, segment, state, score, self.day(date(2025, 1, 1))

    def loan(self, loan_id: str | None) -> tuple:
        return (
            loan_id,
            self.id("C", 62, hot=1 / 3),
            self.label(LOAN_TYPES),
            self.value(
                ["1000", "1200.06", "50000"], [None, None, "0", "-250.5", "0.01"]
            ),
            self.value([12, 12, 8.5], [None, NAN, -12, 0]),
            self.value(
                [6, 12, 13, 24], [None, NAN, 0, 0.5, 7.3, 600, 601, -4, INFINITY]
            ),
            self.day(date(2025, 7, 1)),
            *self.standing(),
        )

    def payment(self, transaction_id: str | None) -> tuple:
        return (
            transaction_id,
            self.id("L", 170, hot=1 / 3),
            self.day(date(2025, 9, 1), "0001-01-01", "9999-12-31"),
            self.value(
                ["100", "100", "100.01", "700"], [None, "0", "-100", "99999999.99"]
            ),
            self.label(METHODS),
        )

    def positioned(self, rows: list[tuple]) -> list[tuple]:
        """Prepend increasing, non-contiguous positions (some negative) and shuffle the rows."""
        positions = sorted(self.sample(range(-200_000, 900_000), len(rows)))
        numbered_rows = [(position, *row) for position, row in zip(positions, rows)]
        return self.sample(numbered_rows, len(numbered_rows))

    def delivered(self, rows: list[tuple]) -> list[tuple]:
        """Wrap rows as messages with IDs independent of their timestamps, and add duplicates."""
        messages = self.positioned([(self.moment(), *row) for row in rows])
        return messages + self.sample(messages, len(messages) // 10)

    def csv_line(self, row: tuple) -> str | None:
        fields = []
        for value in row:
            text = (
                self.choice(["", "NA", "NaN", "null"]) if value is None else str(value)
            )
            text = self.value(
                [text], ["12.5%", "1e3", "-0.995", "1234567890", "7.", "24.9"], 0.03
            )
            must_quote = any(char in text for char in ',"\r\n')
            quoted = '"' + text.replace('"', '""') + '"'
            fields.append(quoted if must_quote or self.random() < 0.1 else text)
        line = ",".join(fields)
        malformed_lines = [
            None,
            "",
            line[:9],
            f"{line},",
            f'"{line}',
            f'x"{line}',
            f'"a"b{line}',
            " ",
        ]
        return self.value([line], malformed_lines, 0.1)


def awkward(seed: int = 1) -> Tables:
    """Generate all input tables with many ties, boundary values, nulls, duplicates and hot keys."""
    rng = _RandomDataGenerator(seed)
    hot_key_loan = ("L0", "C0", "Home", "900000", 9, 60, "2025-01-31", 5, "Active")
    duplicate_payment = ("L0", "2026-01-01", "100", None)
    month_ends = [date(2026, month, 1) - timedelta(days=1) for month in range(1, 8)]
    snapshot_dates = [
        date(2025, 10, 31),
        date(2025, 11, 30),
        *month_ends,
        date(2026, 2, 15),
    ]
    rows_by_file = {
        "customers": [rng.customer(rng.id("C", 60)) for _ in range(90)],
        "loans": [rng.loan(rng.id("L", 150)) for _ in range(200)],
        "repayments": [rng.payment(rng.id("T", 400)) for _ in range(300)],
        "Loans": [hot_key_loan],
    }
    csv_lines = [
        (name, f"{name}.csv", line_no, rng.csv_line(row))
        for name, rows in rows_by_file.items()
        for line_no, row in enumerate(rows, 1)
    ]

    def sample_filter_values(options: list[str]) -> list | None:
        return rng.choice(
            [None, None, [], [None], rng.choices([*options, None, ""], k=6), options]
        )

    return {
        "customers_raw": rng.positioned(
            [rng.customer(rng.id("C", 60, hot=1 / 3)) for _ in range(240)]
        ),
        "loans_raw": rng.positioned(
            [hot_key_loan, *(rng.loan(rng.id("L", 150, hot=1 / 3)) for _ in range(500))]
        ),
        "repayments_raw": rng.positioned(
            [rng.payment(rng.id("T", 3000, hot=1 / 3)) for _ in range(1800)]
            + [(f"D{number}", *duplicate_payment) for number in range(200)]
        ),
        "loan_snapshots": rng.positioned(
            [
                (
                    rng.choice(snapshot_dates),
                    rng.id("L", 160, hot=1 / 3),
                    *rng.standing(),
                )
                for _ in range(3500)
            ]
        ),
        "loan_updates": rng.delivered(
            [
                (
                    rng.moment(),
                    rng.value([False], [True, True, None], 0.2),
                    *rng.loan(rng.id("L", 170, hot=1 / 3)),
                )
                for _ in range(700)
            ]
        ),
        "repayment_feed": rng.delivered(
            [rng.payment(rng.id(rng.choice("TFF"), 500, hot=0.1)) for _ in range(700)]
        ),
        "csv_lines": rng.positioned(csv_lines),
        "dashboard_filters": add_row_numbers(
            [(None, None, None, None)]
            + [
                (
                    "saved",
                    sample_filter_values(SEGMENTS),
                    sample_filter_values(STATES),
                    sample_filter_values(LOAN_TYPES),
                )
                for _ in range(30)
            ]
        ),
    }
