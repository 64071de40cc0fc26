"""Check that streams converge to the batch result despite reordering, replays and restarts."""

import random
import shutil
import time
from datetime import datetime

import pytest

from loanbook.plans import feeds, feeds_sql
from loanbook.sources.tables import stream_input
from loanbook.streaming import follow
from loanbook.streaming.bursts import PaymentBursts
from tests import books
from tests.compare import assert_matches_sql, frame, collect_rows

FEEDS = (feeds.UPDATES, feeds.PAYMENTS)
STREAMS = [
    name
    for name in vars(feeds)
    if name.startswith("stream_") and name != "stream_input"
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tolerates_out_of_order_data_replay_and_checkpoint_loss(
    spark, tmp_path, name
):
    tables = books.awkward(seed=2)
    shuffled = {
        feed: random.Random(0).sample(tables[feed], len(tables[feed])) for feed in FEEDS
    }
    folder = books.write_inputs(tmp_path / "in", {**tables, **dict.fromkeys(FEEDS, [])})
    output_dir = tmp_path / "out"

    for batch_index in range(4):
        for feed, messages in shuffled.items():
            path = tmp_path / "in" / f"{feed}.parquet" / f"wave-{batch_index}.parquet"
            books.write_file(path, feed, messages[batch_index::4])
        result = getattr(feeds, name)(spark, folder, str(output_dir))
        if batch_index == 1:
            # Simulate a crash after this micro-batch was applied but before Spark committed it.
            for commit_file in ("1", ".1.crc"):
                (output_dir / "checkpoint" / "commits" / commit_file).unlink()
        if batch_index == 2:
            shutil.rmtree(output_dir / "checkpoint")

    assert_matches_sql(result, folder, getattr(feeds_sql, name.upper()))


def test_running_query_publishes_as_messages_arrive(spark, tmp_path):
    def send_message(message_id: int, minute: int) -> None:
        message = (
            message_id,
            datetime(2026, 7, 1, 9, minute),
            "T",
            "L1",
            None,
            -5,
            None,
        )
        staging_file = tmp_path / "draft.parquet"
        books.write_file(staging_file, feeds.PAYMENTS, [message])
        staging_file.rename(source_dir / f"{time.time_ns()}.parquet")

    def get_burst_sizes() -> list[int]:
        query.processAllAvailable()
        reader = PaymentBursts(spark, str(tmp_path / "out"))
        return [size for (size,) in collect_rows(reader.result().select("messages"))]

    source_dir = tmp_path / f"{feeds.PAYMENTS}.parquet"
    source_dir.mkdir()
    for message_id, minute in enumerate([0, 1, 21, 22]):
        send_message(message_id, minute)
    stream_df = stream_input(spark, str(tmp_path), feeds.PAYMENTS)
    query = follow(
        PaymentBursts(spark, str(tmp_path / "out")), stream_df, every="100 milliseconds"
    )
    try:
        assert get_burst_sizes() == [2, 2]
        send_message(9, minute=11)
        assert get_burst_sizes() == [5]
        send_message(0, minute=0)
        assert get_burst_sizes() == [5]
    finally:
        query.stop()


def test_feed_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / f"{feeds.PAYMENTS}.parquet").mkdir()
    assert feeds.stream_payment_bursts(spark, str(tmp_path)).isEmpty()


def test_continuous_payments_merge_into_one_state_row(spark, tmp_path):
    table = PaymentBursts(spark, str(tmp_path))
    for hour in range(3):
        messages = [
            (9 * hour + n, "L1", datetime(2026, 7, 1, hour, 7 * n), 1) for n in range(9)
        ]
        schema = (
            "message_id long, loan_id string, sent_at timestamp_ntz, amount_paid int"
        )
        with table.store.batch():
            table.apply(frame(spark, schema, messages))
    assert collect_rows(table.store.read("runs").select("messages")) == [(27,)]
