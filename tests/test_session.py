"""Tests for shuffle partition tuning and concurrent Spark actions."""

import pytest

from loanbook import session


@pytest.mark.parametrize(
    ("input_bytes", "partitions"),
    [(0, 8), (10**9, 15), (10**12, 14_902), (10**14, 100_000)],
)
def test_shuffle_partitions_scale_with_input_size(input_bytes, partitions):
    assert session.partitions_for(input_bytes, cores=8) == partitions


def test_shuffle_partitions_are_tuned_only_when_unset(spark):
    new_session = spark.newSession()
    session.tune_shuffle_partitions(new_session, 10**12)
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS) == "8"
    new_session.conf.unset(session.SHUFFLE_PARTITIONS)
    session.tune_shuffle_partitions(new_session, 10**12)
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS) == "14902"


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert session.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
