"""Deterministically inject known defects into any table that has an `ingest_seq` column.

Each injector flags the affected rows in a boolean column, named `injected` by default.
"""

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numbers import null_to_zero
from loanbook.operators.groups import union_by_name
from loanbook.operators.sampling import is_sampled, sample_n
from loanbook.schemas import SEQ

SEED = 42
INJECTED = "injected"
SOURCE = "source_seq"


def inject_nulls(
    rows: DataFrame,
    column: str,
    rate: float,
    seed: int = SEED,
    *,
    where: Column | bool = True,
    mark: str = INJECTED,
) -> DataFrame:
    """Set `column` to null in each row that satisfies `where`, with probability `rate`."""
    condition = is_sampled(SEQ, rate, f"{seed}/null/{column}") & where
    return _corrupt_column(rows, column, F.lit(None), condition, mark)


def inject_negatives(
    rows: DataFrame,
    column: str,
    rate: float,
    seed: int = SEED,
    *,
    where: Column | bool = True,
    mark: str = INJECTED,
) -> DataFrame:
    """Make `column` negative in each row that satisfies `where`, with probability `rate`."""
    condition = is_sampled(SEQ, rate, f"{seed}/sign/{column}") & where
    value = F.col(column)
    return _corrupt_column(
        rows, column, F.when(value > 0, -value).otherwise(value), condition, mark
    )


def _corrupt_column(
    rows: DataFrame, column: str, replacement: Column, condition: Column, mark: str
) -> DataFrame:
    value = F.when(condition, replacement).otherwise(F.col(column))
    return rows.withColumns({column: value, mark: condition.eqNullSafe(True)})


def sample_duplicates(rows: DataFrame, n: int, seed: int | str = SEED) -> DataFrame:
    """Sample `n` rows to duplicate, recording each original's `ingest_seq` as `source_seq`."""
    return sample_n(rows, SEQ, n, f"{seed}/copy").withColumn(SOURCE, F.col(SEQ))


def generate_orphans(
    rows: DataFrame,
    key: str,
    existing_ids: DataFrame,
    parent_ids: DataFrame,
    n: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample `n` rows, assigning ids not in `existing_ids` and a parent key not in `parent_ids`."""
    (parent_key,) = parent_ids.columns
    return sample_duplicates(rows, n, f"{seed}/orphan").withColumns(
        {
            key: F.concat(_unused_id(existing_ids, key), F.col(SOURCE).cast("string")),
            parent_key: _unused_id(parent_ids, parent_key),
        }
    )


def _unused_id(rows: DataFrame, key: str) -> Column:
    """Build an id that sorts after all existing ids, so it is also a collision-free prefix."""
    return F.concat_ws("-", rows.agg(F.max(key)).scalar(), F.lit("ORPHAN"))


def append_rows(rows: DataFrame, new_rows: DataFrame, order: list[str]) -> DataFrame:
    """Append a small set of `new_rows`, continuing the table's `ingest_seq` in `order`."""
    new_seq = null_to_zero(rows.agg(F.max(SEQ)).scalar()) + F.col(SEQ)
    appended = new_rows.withColumn(SEQ, F.row_number().over(Window.orderBy(*order)))
    return union_by_name(
        [
            rows.withColumn(INJECTED, F.lit(False)),
            appended.withColumns({SEQ: new_seq, INJECTED: F.lit(True)}),
        ]
    )


def inject_duplicates(
    rows: DataFrame, n: int, seed: int = SEED, changes: dict[str, Column] | None = None
) -> DataFrame:
    """Append duplicates of `n` random rows: exact by default, conflicting if given `changes`."""
    return append_rows(
        rows, sample_duplicates(rows, n, seed).withColumns(changes or {}), [SOURCE]
    )


def build_dpd_increase(seed: int = SEED) -> dict[str, Column]:
    """Build `changes` that add the same 1-5 days to every duplicate loan's `days_past_due`."""
    return {"days_past_due": F.col("days_past_due") + random.Random(seed).randint(1, 5)}


def inject_orphans(
    rows: DataFrame, key: str, parent_ids: DataFrame, n: int, seed: int = SEED
) -> DataFrame:
    """Append `n` rows with new `key` values that all reference the same nonexistent parent."""
    return append_rows(
        rows, generate_orphans(rows, key, rows, parent_ids, n, seed), [SOURCE]
    )
