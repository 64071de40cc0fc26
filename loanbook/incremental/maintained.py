"""Base class, shared helpers and daily refresh for incrementally maintained tables."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import get_delivery_date
from loanbook.operators.groups import keep_first, union_by_name
from loanbook.operators.joins import filter_by_keys
from loanbook.sources.scratch import stash
from loanbook.sources.store import Store

log = logging.getLogger(__name__)

DELIVERED = "delivered"
TOTALS = "totals"
MESSAGE_KEY = ("message_id",)


class IncrementalTable(ABC):
    """A table stored in `folder` and updated incrementally from messages.

    Opening a new folder writes the initial state; opening an existing one resumes from its last
    committed batch. Update it with `apply_deliveries` or `streaming.follow`.
    """

    lookups: Mapping[str, str] = {}
    """Maps each stored table used for batch lookups to its lookup key column."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = Store(spark, folder, self.lookups)
        if not self.store.notes.get("started"):
            with self.store.batch():
                self.start()
                self.store.notes["started"] = True

    def start(self) -> None:
        """Write the initial state, before any message is applied. Does nothing by default.

        The state includes all the book data that `apply` needs, so batches never clean it again.
        """

    @abstractmethod
    def apply(self, messages_df: DataFrame) -> None:
        """Apply messages within a store batch. Idempotent: replayed messages have no effect."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the table as of the last committed batch."""


def get_delivery_digests(feed_df: DataFrame) -> dict[str, str]:
    """Map each delivery date to a digest that changes when a message is added for that date."""
    id_sum = F.sum(F.col("message_id").cast("decimal(28,0)"))
    digests_df = feed_df.groupBy(get_delivery_date().alias("day")).agg(
        F.concat_ws("/", F.count("*"), id_sum).alias("digest")
    )
    return {day.isoformat(): digest for day, digest in digests_df.collect()}


def apply_deliveries(
    table: IncrementalTable,
    feed_df: DataFrame,
    *,
    through: date | None = None,
    days_per_batch: int | None = None,
) -> DataFrame:
    """Apply pending daily deliveries up to and including `through`, and return the table's result.

    A delivery consists of all messages sent on one day, and is reapplied if messages have been
    added since it was last applied. By default all pending deliveries run in a single batch.
    """
    store = table.store
    feed_digests = get_delivery_digests(feed_df)
    applied_digests = store.notes.get(DELIVERED, {})
    pending_days = sorted(
        day
        for day, digest in feed_digests.items()
        if applied_digests.get(day) != digest
    )
    if through:
        pending_days = [day for day in pending_days if day <= through.isoformat()]
    batches = list(batched(pending_days, days_per_batch or len(pending_days) or 1))
    if not batches and DELIVERED not in store.notes:
        # Run an empty first batch to create the tables that are only populated by messages.
        batches = [()]
    for days in batches:
        in_batch = get_delivery_date().isin([F.lit(day).cast("date") for day in days])
        with store.batch():
            # Materialize the batch so Spark knows its size and can choose to broadcast it.
            table.apply(
                feed_df
                if len(days) == len(feed_digests)
                else stash(feed_df.filter(in_batch))
            )
            store.notes.setdefault(DELIVERED, {}).update(
                {day: feed_digests[day] for day in days}
            )
        log.info("applied to %s the deliveries of [%s]", store.folder, ", ".join(days))
    return table.result()


def deduplicate_messages(
    messages_df: DataFrame, key_cols: Sequence[str] = MESSAGE_KEY
) -> DataFrame:
    """Drop duplicate messages. Map-side deduplication keeps duplicates from creating a hot key."""
    return messages_df.dropDuplicates(list(key_cols))


def insert_new_messages(
    store: Store,
    table_name: str,
    messages_df: DataFrame,
    key_cols: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Deduplicate messages, then append and return those not already in the table.

    Streaming `dropDuplicates` would shuffle every duplicate and, without a watermark, keep every
    id in executor state indefinitely.
    """
    new_df = deduplicate_messages(messages_df, key_cols)
    if table_name in store:
        # Message ids are sequential, so this lower bound lets the scan skip most older files.
        (min_id,) = messages_df.agg(F.min("message_id")).first()
        recent_df = (
            store.read(table_name)
            .filter(F.col("message_id") >= min_id)
            .select(*key_cols)
        )
        new_df = filter_by_keys(
            new_df,
            filter_by_keys(recent_df, messages_df.select(*key_cols)),
            "left_anti",
        )
    return store.append(table_name, new_df)


def get_rows_to_upsert(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order: list[Column | str],
) -> DataFrame:
    """Return the top candidate per key by `order`, unless an existing row ties or outranks it."""
    combined_df = union_by_name(
        [candidates_df.withColumn("_new", F.lit(True)), existing_df]
    )
    return (
        keep_first(combined_df, [key], [*order, "_new"])
        .filter("_new")
        .select(candidates_df.columns)
    )


def update_totals(
    store: Store,
    keys: list[str],
    added_df: DataFrame,
    removed_df: DataFrame | None = None,
) -> DataFrame:
    """Update the stored totals of non-key columns: add `added_df` and subtract `removed_df`."""
    measures = added_df.drop(*keys).columns
    dfs = [added_df]
    if removed_df is not None:
        dfs.append(removed_df.withColumns({name: -F.col(name) for name in measures}))
    if TOTALS in store:
        dfs.append(store.read(TOTALS))
    sum_exprs = (F.sum(name).alias(name) for name in measures)
    return store.replace(TOTALS, union_by_name(dfs).groupBy(*keys).agg(*sum_exprs))
