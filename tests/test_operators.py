"""Compare operators with brute-force results on a table skewed by one hot key and by nulls."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.operators import groups, median, ordering, sampling
from loanbook.operators.joins import ParentChildJoin, filter_by_keys
from loanbook.operators.skew import get_broadcast_threshold, find_hot_keys
from loanbook.session import settings
from tests.compare import assert_same_rows, frame, collect_rows

ROW_COUNT = 6000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            row_id,
            rng.choice(
                ["hot", "hot", None, *(f"k{rng.randrange(900)}" for _ in range(3))]
            ),
            rng.choice([None, 7, 7, rng.randint(-50, 50)]),
        )
        for row_id in rng.sample(range(ROW_COUNT), ROW_COUNT)
    ]


@pytest.fixture
def table(spark, records):
    return frame(spark, "id bigint, key string, value int", records)


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_find_hot_keys_returns_row_shares(table):
    shares = sorted(find_hot_keys(table, "key").shares.values())
    assert shares == pytest.approx([1 / 6, 1 / 3], abs=0.03)


def test_small_table_has_no_hot_keys(spark, table):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert not find_hot_keys(table, "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    keys = ["hot", None, *(f"k{n}" for n in range(0, 900, 2))]
    parent_df = frame(
        spark, "key string, size int", [(key, len(key or "")) for key in keys]
    )
    joined_df = ParentChildJoin("key", table, parent_df, ["id"]).join(
        table, parent_df, how
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(table.join(parent_df, "key", how))
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark, table):
    parent_df = frame(spark, "key string, size int", [("hot", 1)])
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(table.join(parent_df, "key", "left")) > 1 / 3
        salted_df = ParentChildJoin("key", table, parent_df, ["id"]).join(
            table, parent_df, "left"
        )
        assert largest_partition_share(salted_df) < 0.13


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_duplicate_parent_keys_do_not_duplicate_child_rows(
    spark, table, records, limit
):
    parent_df = frame(spark, "key string", [("hot",), ("hot",), ("k1",), (None,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        matched_rows = collect_rows(
            ParentChildJoin("key", table, parent_df, ["id"])
            .keep_known(table)
            .select(table.columns)
        )
    assert_same_rows(matched_rows, [row for row in records if row[1] in ("hot", "k1")])


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("2048", 2048), ("10485760b", 10 << 20), ("1G", 1 << 30)],
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


def test_filter_by_keys_is_null_safe(spark):
    df = frame(spark, "key string", [("a",), ("b",), (None,)])
    keys_df = frame(spark, "key string", [("a",), ("a",), (None,)])
    assert set(collect_rows(filter_by_keys(df, keys_df))) == {("a",), (None,)}
    assert collect_rows(filter_by_keys(df, keys_df, "left_anti")) == [("b",)]


def test_keep_first_returns_earliest_row_per_key(table, records):
    expected = {row[1]: row for row in sorted(records, reverse=True)}
    actual = collect_rows(groups.keep_first(table, ["key"], ["id"]))
    assert_same_rows(actual, list(expected.values()))


def test_group_aggregates_are_added_for_hot_and_regular_keys(table, records):
    sizes = Counter(key for _, key, _ in records)
    result = groups.with_group_aggregates(
        table, find_hot_keys(table, "key"), {"size": F.count("*")}
    )
    assert_same_rows(collect_rows(result), [(*row, sizes[row[1]]) for row in records])
    assert largest_partition_share(result.filter("size > 0")) < 0.2


def test_preceding_aggregates_across_blocks_match_sequential_loop(table, records):
    totals = defaultdict(int)
    last_values = {}
    expected = []
    for row_id, key, value in sorted(row for row in records if row[1]):
        expected.append((row_id, totals[key], last_values.get(key)))
        totals[key] += value or 0
        if row_id < 100 and value is not None:
            last_values[key] = value

    keyed_df = table.dropna(subset="key")
    blocked_df = ordering.split_hot_groups(
        keyed_df, find_hot_keys(table, "key"), ["id"]
    )
    early_value = F.when(F.col("id") < 100, F.col("value"))
    result = ordering.with_preceding_aggregates(
        blocked_df,
        ["key"],
        ["id"],
        sums={"total": F.col("value")},
        lasts={"last": early_value},
    )
    assert (
        blocked_df.filter("key = 'hot'")
        .select(ordering.BLOCK_COLUMN)
        .distinct()
        .count()
        == 4
    )
    assert_same_rows(collect_rows(result.select("id", "total", "last")), expected)


def test_global_row_number_uses_balanced_blocks_despite_ties(table, records):
    order_by = ["value", "id"]
    blocked_df = ordering.assign_range_blocks(table.dropna(subset="value"), order_by)
    ranked_df = ordering.with_global_row_number(
        table.dropna(subset="value"), order_by, "rank"
    )
    expected = sorted(
        (value, row_id) for row_id, _, value in records if value is not None
    )
    assert sorted(collect_rows(ranked_df.select("rank", *order_by))) == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]
    assert (
        max(
            n
            for _, n in collect_rows(blocked_df.groupBy(ordering.BLOCK_COLUMN).count())
        )
        < len(expected) / 3
    )


@pytest.mark.parametrize("few", [0, 1000], ids=["in blocks", "at once"])
@pytest.mark.parametrize(
    "values",
    [
        [12, 13],
        [5],
        [-1e9, -3, 0, 2, 2, 1e12],
        [1, 1, 1, 900, 900, 900],
        [random.Random(n).uniform(99.9, 100.3) for n in range(401)],
        [],
    ],
    ids=len,
)
def test_exact_median(spark, values, few):
    df = frame(spark, "x double", [(None,), *((value,) for value in values)])
    expected = statistics.median(values) if values else None
    assert median.exact_median(df, F.col("x"), few) == expected


@pytest.mark.parametrize("n", [0, 1, 1000, ROW_COUNT + 1])
def test_sample_has_exact_size_and_is_independent_of_partitioning(table, records, n):
    sampled_rows = collect_rows(sampling.sample_n(table, "id", n, seed=42))
    assert len(set(sampled_rows)) == len(sampled_rows) == min(n, ROW_COUNT)
    assert set(sampled_rows) <= set(records)
    assert set(
        collect_rows(sampling.sample_n(table.repartition(7, "value"), "id", n, 42))
    ) == set(sampled_rows)


def test_sample_is_uniform_and_depends_on_seed(table):
    samples = (sampling.sample_n(table, "id", 1000, seed) for seed in (1, 2))
    first, second = ({row[0] for row in collect_rows(sample)} for sample in samples)
    assert 400 < sum(row_id < ROW_COUNT / 2 for row_id in first) < 600
    assert len(first & second) < 250


def test_stratified_sample_meets_quotas_and_weights_sum_to_stratum_size(table, records):
    sample_df = sampling.stratified_sample(
        table, "key", "id", lambda size: F.ceil(size / 4), seed=1
    )
    result = sample_df.groupBy("key").agg(
        F.count("*"), F.round(F.sum("weight")).cast("int")
    )
    sizes = Counter(key for _, key, _ in records if key)
    assert set(collect_rows(result)) == {
        (key, -(-size // 4), size) for key, size in sizes.items()
    }


def test_out_of_range_sampling_rate_raises():
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.is_sampled("id", 2, seed=1)
