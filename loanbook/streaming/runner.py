"""Exactly-once processing of micro-batches into an incrementally maintained table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.incremental.maintained import IncrementalTable
from loanbook.operators.reshape import single_row_df
from loanbook.sources.scratch import stash

log = logging.getLogger(__name__)

LAST_BATCH_KEY = "last_micro_batch"
LAST_QUERY_ID_KEY = "last_query_id"


def follow(
    table: IncrementalTable, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch of `stream_df` to `table`.

    `every` is a processing-time trigger interval such as "1 minute". Without it, the query
    processes the available data and stops.

    The checkpoint is stored in the table's folder, so the query resumes after a restart. The batch
    ID is committed with the batch's writes, so a batch that Spark replays is not applied twice.
    The query ID is committed too, because a new checkpoint restarts batch IDs at 0. In that case
    all files are read again, and the table skips the messages it has already processed.
    """
    store = table.store

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if (
            query_id == store.notes.get(LAST_QUERY_ID_KEY, "")
            and batch_id <= store.notes[LAST_BATCH_KEY]
        ):
            # Consume the replayed batch anyway: stateful operators only advance when it is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.batch():
            # Materialize the batch: tables read their input several times and benefit from
            # adaptive query execution, which is disabled in the streaming session.
            table.apply(stash(batch_df, store.spark))
            store.notes.update({LAST_QUERY_ID_KEY: query_id, LAST_BATCH_KEY: batch_id})
        log.info("applied to %s micro-batch %d", store.folder, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
        .start(checkpointLocation=f"{store.folder}/checkpoint")
    )


def catch_up(
    table: IncrementalTable, stream_df: DataFrame, every: str | None = None
) -> DataFrame:
    """Run `follow` until the query terminates and return the table's result.

    Blocks until the available data is processed or, if `every` is set, until the query is stopped.
    """
    follow(table, stream_df, every).awaitTermination()
    if LAST_BATCH_KEY not in table.store.notes:
        # No batch has run, so apply an empty one to create the tables populated only by messages.
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream_df.schema
        )
        with table.store.batch():
            table.apply(single_row_df(table.spark, *null_columns).limit(0))
    return table.result()
