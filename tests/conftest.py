import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from loanbook.session import build_session, settings
from tests import books

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}
"""Treat every table as large to exercise the salting, block and multi-partition code paths."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # The suite runs thousands of jobs too short to benefit from the optimizing JIT (C2).
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def small_book() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_book() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hand_book(tmp_path_factory) -> str:
    return books.write_inputs(tmp_path_factory.mktemp("hand"), books.build_small_book())


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory) -> str:
    return books.write_inputs(
        tmp_path_factory.mktemp("awkward"), books.awkward(), files=3
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return books.write_inputs(tmp_path_factory.mktemp("empty"), {})
