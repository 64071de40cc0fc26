"""Merge-on-read Parquet tables with atomic multi-table batch commits.

Plain Parquet has neither MERGE nor transactions, and a daily refresh needs both. Each write
therefore creates a new folder, called a *part*, and each batch commits a journal record listing
every table's parts. A failed job leaves only uncommitted folders, which are invisible to readers.
All row processing uses standard DataFrame reads, joins and writes.

Tables with a lookup column have their large parts bucketed, so a batch's shuffle size scales
with recent batches rather than the full history.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from loanbook.operators.groups import keep_first, union_by_name
from loanbook.operators.joins import ParentChildJoin, filter_by_keys
from loanbook.operators.skew import find_hot_keys, get_shuffle_partitions
from loanbook.sources.buckets import read_buckets, write_buckets
from loanbook.sources.files import Journal, list_names, total_bytes
from loanbook.sources.scratch import CODEC, stash_scope

MOST_PARTS = 16
"""Maximum number of parts a table can have before it is compacted."""

REWRITE_SHARE = 0.25
"""Compaction rewrites the base (first) part only once deltas reach this fraction of its size."""

GONE = "_gone"
"""Tombstone column: true on rows that mark their key as deleted, otherwise null."""


class Store:
    """A set of tables in one folder, plus `notes`, a small metadata dict committed with them.

    `lookups` maps table names to the column that `lookup` searches by. It may omit tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lookups: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.lookups = lookups or {}
        self._journal = Journal(spark, f"{folder}/journal")
        self._load()

    def _load(self) -> None:
        record = self._journal.latest()
        self._tables: dict[str, dict] = record.get("tables", {})
        self._buckets: dict[str, int] = record.get("buckets", {})
        self.notes: dict = record.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Commit the block's writes and `notes` atomically, or roll them back on failure."""
        try:
            with stash_scope(self.spark):
                yield
            for name, table in self._tables.items():
                if len(table["parts"]) > MOST_PARTS:
                    table["parts"] = self._folded(name)
            bucket_counts = {
                part: self._buckets[part]
                for part in self._used() & self._buckets.keys()
            }
            self._journal.append(
                {"tables": self._tables, "buckets": bucket_counts, "notes": self.notes}
            )
        except BaseException:
            self._load()
            raise

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        table = self._tables[name]
        key, (base_part, *delta_parts) = table["key"], table["parts"]
        if not key or not delta_parts:
            return _drop_tombstones(self._scan(name, base_part, *delta_parts))
        changed_keys = self._scan(name, *delta_parts).select(key)
        unchanged = filter_by_keys(
            self._scan(name, base_part), changed_keys, "left_anti"
        )
        return _drop_tombstones(
            unchanged.unionByName(self._net_changes(name, delta_parts))
        )

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on the lookup column, using null-safe equality."""
        lookup_col = self.lookups[name]
        parts = self._tables[name]["parts"]
        lookup_keys = keys_df.select(lookup_col)
        has_null_key = lookup_keys.agg(F.bool_or(F.col(lookup_col).isNull())).scalar()
        matches, unbucketed = [], []
        for part, df in zip(parts, self._numbered(name, parts)):
            if part in self._buckets:
                partitioned_keys = lookup_keys.distinct().repartition(
                    self._buckets[part], lookup_col
                )
                matches.append(df.join(partitioned_keys, lookup_col, "left_semi"))
                matches.append(df.filter(F.col(lookup_col).isNull() & has_null_key))
            else:
                unbucketed.append(df)
        if unbucketed:
            df = union_by_name(unbucketed)
            matches.append(
                ParentChildJoin(
                    lookup_col, df, keys_df, spread_by=df.columns
                ).keep_known(df)
            )
            matches.append(df.filter(F.col(lookup_col).isNull() & has_null_key))
        return _drop_tombstones(self._newest(name, matches)).select(
            self._schema(name).names[:-1]
        )

    def replace(
        self, name: str, rows: DataFrame, sort_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and, like all write methods, return them as stored.

        If the table has a lookup column, `rows` must have no hot keys in it. Buckets are sorted by
        that column, or by `sort_by` if given, so filters on the sort column can skip most pages.
        """
        self._tables.pop(name, None)
        return self._add(name, rows, sort_by or self.lookups.get(name))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table, creating it if it does not exist."""
        return self._add(name, rows)

    def upsert(
        self,
        name: str,
        key: list[str],
        rows: DataFrame,
        instead_of: DataFrame | None = None,
    ) -> DataFrame:
        """Delete the stored rows listed in `instead_of`, then upsert `rows` by `key`."""
        if instead_of is not None:
            rows = union_by_name(
                [rows, instead_of.select(*key, F.lit(True).alias(GONE))]
            )
        is_new_bucketed_table = name not in self and key == [self.lookups.get(name)]
        written = (
            self.replace(name, rows)
            if is_new_bucketed_table
            else self.append(name, rows)
        )
        self._tables[name]["key"] = key
        return written

    def unused_parts(self) -> list[str]:
        """Return the orphaned part folders left behind by failed batches and compaction.

        They are not deleted here because a reader of an older snapshot may still be using them.
        The result also includes the uncommitted parts of any batch running concurrently.
        """
        referenced_parts = self._used()
        stored_parts = (
            f"{name}/{part}"
            for name in self._tables
            for part in list_names(self.spark, f"{self.folder}/{name}")
        )
        return [
            f"{self.folder}/{part}"
            for part in stored_parts
            if part not in referenced_parts
        ]

    def _used(self) -> set[str]:
        return {part for table in self._tables.values() for part in table["parts"]}

    def _add(
        self, name: str, rows: DataFrame, bucket_sort_col: str | None = None
    ) -> DataFrame:
        part = self._write(name, rows, bucket_sort_col)
        initial_metadata = {
            "schema": rows.drop(GONE).schema.jsonValue(),
            "key": [],
            "parts": [],
        }
        self._tables.setdefault(name, initial_metadata)["parts"].append(part)
        return _drop_tombstones(self._scan(name, part))

    def _numbered(self, name: str, parts: list[str]) -> Iterator[DataFrame]:
        """Yield each part with its index in `parts` as `_part`, preserving any bucketing."""
        for index, part in enumerate(parts):
            if part in self._buckets and name in self.lookups:
                bucket_spec = (
                    self._schema(name),
                    self.lookups[name],
                    self._buckets[part],
                )
                df = read_buckets(self.spark, f"{self.folder}/{part}", *bucket_spec)
            else:
                df = self._scan(name, part)
            yield df.withColumn("_part", F.lit(index))

    def _newest(self, name: str, indexed_parts: Iterable[DataFrame]) -> DataFrame:
        df = union_by_name(indexed_parts)
        key = self._tables[name]["key"]
        return (keep_first(df, key, [F.desc("_part"), GONE]) if key else df).drop(
            "_part"
        )

    def _net_changes(self, name: str, parts: list[str]) -> DataFrame:
        """Merge `parts`, keeping the latest row or tombstone for each key."""
        return self._newest(name, self._numbered(name, parts))

    def _folded(self, name: str) -> list[str]:
        """Compact the table to keep small batches cheap, and return its new list of parts."""
        base_part, *delta_parts = parts = self._tables[name]["parts"]
        base_size, *delta_sizes = (
            total_bytes(self.spark, f"{self.folder}/{part}") for part in parts
        )
        retained_parts = (
            [base_part] if sum(delta_sizes) < REWRITE_SHARE * base_size else []
        )
        df = self._net_changes(name, delta_parts) if retained_parts else self.read(name)
        if name not in self.lookups:
            return [*retained_parts, self._write(name, df)]
        # Each bucket is read by one task, so write hot keys to a separate unbucketed part.
        hot_keys = find_hot_keys(
            self._scan(name, *parts[len(retained_parts) :]), self.lookups[name]
        )
        bucketed_part = self._write(
            name, df.filter(~hot_keys.matches()), self.lookups[name]
        )
        return [
            *retained_parts,
            bucketed_part,
            *([self._write(name, df.filter(hot_keys.matches()))] if hot_keys else []),
        ]

    def _write(
        self, name: str, rows: DataFrame, bucket_sort_col: str | None = None
    ) -> str:
        """Write a new part, bucketed if `bucket_sort_col` is set, and return its relative path."""
        part = f"{name}/{uuid.uuid4().hex}"
        if bucket_sort_col:
            num_buckets = self._buckets[part] = get_shuffle_partitions(self.spark)
            write_buckets(
                rows,
                f"{self.folder}/{part}",
                self.lookups[name],
                num_buckets,
                bucket_sort_col,
            )
        else:
            rows.write.parquet(f"{self.folder}/{part}", compression=CODEC)
        return part

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"]).add(
            GONE, BooleanType()
        )

    def _scan(self, name: str, *parts: str) -> DataFrame:
        paths = (f"{self.folder}/{part}" for part in parts)
        return self.spark.read.schema(self._schema(name)).parquet(*paths)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col(GONE).isNull()).drop(GONE)
