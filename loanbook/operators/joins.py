"""Many-to-one joins that handle skewed join keys."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_large,
    is_small,
    get_shuffle_partitions,
    estimate_task_count,
)

SALT_COLUMN = "_salt"
SALTS_PER_PARTITION = 8


class ParentChildJoin:
    """A many-to-one join between a child table and its parent on a single join key.

    `children` and `parents` are the source tables. They are profiled once to choose a strategy, so
    derived DataFrames, which may be expensive to compute, are evaluated only by the join itself.
    `spread_by` lists the child columns used for salting; they should vary within a join key.
    """

    def __init__(
        self, key: str, children: DataFrame, parents: DataFrame, spread_by: list[str]
    ):
        self.key = key
        self.children = children
        self.parents = parents
        self.spread_by = spread_by

    @cached_property
    def hot_keys(self) -> HotKeys:
        return find_hot_keys(self.children, self.key)

    @cached_property
    def parents_are_small(self) -> bool:
        return is_small(self.parents)

    @cached_property
    def tasks(self) -> int | None:
        """The join's task count for a large child table, or None to let Spark decide."""
        return estimate_task_count(self.children) if is_large(self.children) else None

    def join(
        self,
        children: DataFrame,
        parents: DataFrame,
        how: str = "inner",
        *,
        widened: bool = False,
    ) -> DataFrame:
        """Join `children` to `parents`, which must have one row per key.

        `how` is inner, left, left_semi or left_anti. A small parent table is broadcast. Otherwise
        hot keys are salted, and their parent rows are replicated once per salt value.
        The salt is a hash of the `spread_by` columns, so it is deterministic across task retries.

        Set `widened` if `parents` has been enriched with another table's columns. It may then be
        far larger than its source, so it is broadcast only if adaptive execution finds it small.
        """
        if self.parents_are_small and not widened:
            return children.join(F.broadcast(parents), self.key, how)
        if not self.hot_keys:
            return children.join(self._dealt(parents, self.key), self.key, how)
        num_salts = self._slices(get_shuffle_partitions(children.sparkSession))
        salted = children.withColumn(
            SALT_COLUMN, F.pmod(F.hash(*self.spread_by), num_salts)
        )
        replicated = parents.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(
            self._dealt(replicated, self.key, SALT_COLUMN), [self.key, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def keep_known(self, children: DataFrame) -> DataFrame:
        """Keep child rows whose key exists in the source parent table, which may have duplicates."""
        keys = self.parents.select(self.key)
        return self.join(
            children, keys if self.parents_are_small else keys.distinct(), "left_semi"
        )

    def _dealt(self, parents: DataFrame, *keys: str) -> DataFrame:
        """Repartition `parents` if `tasks` is set. Spark then shuffles the child side to match."""
        return parents.repartition(self.tasks, *keys) if self.tasks else parents

    def _slices(self, num_partitions: int) -> Column:
        """Return the salt count for a row's key: proportional to its row share if hot, else 1."""
        hot_keys = self.hot_keys
        salt_counts = [
            math.ceil(share * num_partitions * SALTS_PER_PARTITION)
            for share in hot_keys.shares.values()
        ]
        counts_by_key = F.map_from_arrays(
            F.lit(list(hot_keys.shares)).cast("array<bigint>"), F.lit(salt_counts)
        )
        return F.when(
            hot_keys.matches(), counts_by_key[hot_keys.fingerprint()]
        ).otherwise(1)


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose unique key is present in (left_semi) or absent from (left_anti) `keys`.

    Keys are compared with null-safe equality.
    """
    lookup_keys = keys.distinct().toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    return df.join(lookup_keys, join_conditions, how)
