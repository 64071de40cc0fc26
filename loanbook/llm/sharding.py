"""Hilbert curve sharding, so that a filter on any clustering column can skip most files."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.documents import (
    KEY_COLUMNS,
    document_key,
    broadcast_if_small,
    text_or_empty,
)
from loanbook.llm.expressions import bind_once
from loanbook.llm.staging import store, workbench
from loanbook.operators.ordering import assign_range_blocks, with_preceding_aggregates
from loanbook.session import map_concurrently, partitions_for
from loanbook.sources.scratch import stash_scope

# Estimated per-row overhead in a sort, excluding the text.
ROW_BYTES = 64
# Width of the tie-breaking hash, chosen so that a double represents it exactly.
SALT_BITS = 53


def assign_shards(
    docs: DataFrame, dimensions: Sequence[Column | str], shards: int, bits: int = 6
) -> DataFrame:
    """Add `curve_index` and the 0-based `shard` and `slot` (the row's position in its shard).

    Each dimension, of any sortable type, is bucketed by exact quantiles into up to `2 ** bits`
    cells. Rows are sorted along the Hilbert curve through these cells and split into shards whose
    row counts differ by at most one. Ties are broken by a hash of id and text. Each task sorts a
    curve range of roughly equal size in bytes, so a skewed cell holding most of the rows, or all
    the long texts, is split like any other.

    Null dimension values map to the lowest cell, and null ids need no special handling. Texts pass
    through unchanged, whether null, empty or long. Duplicate rows each get their own slot. Other
    columns pass through unless they collide with an output column. Empty input produces empty
    output.
    """
    if shards < 1 or bits < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "need at least one shard, and 1 to 63 bits over all dimensions"
        )
    spark = docs.sparkSession
    key = document_key().values()
    axes = [f"axis{i}" for i in range(len(dimensions))]
    salt = F.shiftrightunsigned(F.xxhash64(*key), 64 - SALT_BITS)
    row_size = F.octet_length(text_or_empty()).cast("long") + ROW_BYTES
    points = docs.select(*dimensions, *key, salt, row_size, F.struct("*"))
    points = points.toDF(*axes, *KEY_COLUMNS, "lot", "weight", "row")

    with workbench(spark) as materialize, stash_scope(spark):
        row_metadata = materialize(points.select(*axes, "lot", "weight"))
        total_rows, total_bytes = (
            n or 1 for n in row_metadata.agg(F.count("*"), F.sum("weight")).first()
        )
        cells = map_concurrently(
            spark, partial(_cell, row_metadata, total_rows, 1 << bits), map(F.col, axes)
        )
        curve_index = hilbert_index(cells, bits).alias("curve")
        row_metadata = materialize(row_metadata.select(curve_index, "lot", "weight"))
        num_partitions = partitions_for(
            total_bytes, spark.sparkContext.defaultParallelism
        )
        assign_buckets = partial(
            _with_stretch,
            broadcast_if_small(store(_compute_cell_extents(row_metadata))),
            total_bytes // num_partitions + 1,
        )
        # There is only one row per partition, so a global window and a broadcast are both safe.
        row_offset = F.sum("count").over(Window.orderBy("stretch")) - F.col("count")
        bucket_offsets = store(
            assign_buckets(row_metadata)
            .groupBy("stretch")
            .count()
            .withColumn("earlier", row_offset)
        )

    partitioned = assign_buckets(points.select("*", curve_index)).repartitionById(
        num_partitions, "stretch"
    )
    local_rank = F.row_number().over(
        Window.partitionBy("stretch").orderBy("curve", "lot", *KEY_COLUMNS)
    )
    ranked = partitioned.withColumn("place", local_rank).join(
        F.broadcast(bucket_offsets), "stretch"
    )
    global_rank = F.col("earlier") + F.col("place") - 1
    shard = _integer_divide(global_rank * shards, total_rows)
    output_columns = {
        "curve_index": F.col("curve"),
        "shard": shard.cast("int"),
        "slot": global_rank - _integer_divide(shard * total_rows + shards - 1, shards),
    }
    passthrough = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in output_columns
    }
    return ranked.select(
        *(value.alias(name) for name, value in (passthrough | output_columns).items())
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the `assign_shards` output to a new folder, partitioned by shard, and read it back.

    Rows are already in curve order, so no shuffle is needed. Each file covers a narrow range of
    the curve, which lets readers skip files using Parquet min/max statistics.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-shard data skipping statistics: `rows`, plus `min_` and `max_` of `columns`."""
    bounds = [
        agg_fn(c).alias(f"{agg_fn.__name__}_{c}")
        for c in columns
        for agg_fn in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a grid point using Skilling's transpose algorithm (2004)."""
    axes = range(len(cells))

    def reflect_or_swap(point: Column, step: Column) -> Column:
        """Invert the low bits of the first axis, or swap them with those of another axis."""
        level = (bits - 1 - _integer_divide(step, len(cells))).cast("int")
        axis = step % len(cells)
        low_mask = F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1
        should_reflect = F.getbit(point[axis], level) == 1
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)
        first_coord = point[0].bitwiseXOR(
            F.when(should_reflect, low_mask).otherwise(swap_mask)
        )
        other_coords = (
            point[other].bitwiseXOR(
                F.when(~should_reflect & (axis == other), swap_mask).otherwise(0)
            )
            for other in axes[1:]
        )
        return F.array(first_coord, *other_coords)

    def interleave_bits(point: Column) -> Column:
        shifted_bits = (
            F.shiftleft(F.getbit(point[axis], F.lit(level)).cast("long"), position)
            for level in range(bits)
            for position, axis in enumerate(reversed(axes), level * len(cells))
        )
        return reduce(operator.add, shifted_bits)

    initial_point = F.array(*(cell.cast("long") for cell in cells))
    steps = F.sequence(F.lit(0), F.lit(bits * len(cells) - 1))
    index = F.aggregate(steps, initial_point, reflect_or_swap, interleave_bits)
    for shift in (1, 2, 4, 8, 16, 32):
        index = bind_once(index, partial(_undo_gray_code, shift))
    return index


def _undo_gray_code(shift: int, code: Column) -> Column:
    return code.bitwiseXOR(F.shiftright(code, shift))


def _compute_cell_extents(row_metadata: DataFrame) -> DataFrame:
    """Return the byte size (`within`) and byte offset (`before`) of each non-empty `curve` cell."""
    sizes = row_metadata.groupBy("curve").agg(F.sum("weight").alias("within"))
    cumulative = with_preceding_aggregates(
        assign_range_blocks(sizes, ["curve"]),
        [],
        ["curve"],
        sums={"before": F.col("within")},
    )
    return cumulative.select("curve", "within", "before")


def _with_stretch(
    extents: DataFrame, stretch_bytes: int, points: DataFrame
) -> DataFrame:
    """Add each row's range bucket (`stretch`), which is non-decreasing in (`curve`, `lot`) order.

    The salt (`lot`) is uniform, so it estimates the fraction of the cell's bytes preceding the row.
    """
    offset = F.col("before") + F.floor(
        F.col("lot") / (1 << SALT_BITS) * F.col("within")
    )
    bucket = F.coalesce(_integer_divide(offset, stretch_bytes).cast("int"), F.lit(0))
    # Every row matches an extent, but an inner join's null check would compute the index twice.
    return points.join(extents, "curve", "left").withColumn("stretch", bucket)


def _cell(docs: DataFrame, total: int, cells: int, value: Column) -> Column:
    """Return the quantile bucket of `value` in `docs` (0 to `cells - 1`). Collects only the splits."""
    counts = docs.select(value.alias("value")).groupBy("value").count()
    cumulative = with_preceding_aggregates(
        assign_range_blocks(counts, ["value"]),
        [],
        ["value"],
        sums={"before": F.col("count")},
    )
    midrank_bucket = _integer_divide(
        (2 * F.col("before") + F.col("count")) * cells, 2 * total
    )
    bucket_mins = (
        cumulative.filter(F.col("value").isNotNull())
        .groupBy(midrank_bucket)
        .agg(F.min("value"))
    )
    splits = sorted(bucket_mins.collect(), key=operator.itemgetter(0))
    if not splits:
        return F.lit(0)
    lower_bounds = F.array(*(F.lit(bound) for _, bound in splits))
    split_index = bind_once(
        value, lambda x: F.size(F.filter(lower_bounds, lambda bound: bound <= x))
    )
    return F.lit([0, *(cell for cell, _ in splits)])[split_index]


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
