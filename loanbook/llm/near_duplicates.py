"""Near-duplicate document clustering using MinHash LSH, with no limit on bucket size.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose signatures match on a band share a bucket. Each is compared only with the bucket's
   minimum node (the pivot), which connects a cluster of any size in a linear number of comparisons.
3. A bucket that still spans several connected components may contain more edges. Nodes with too
   many unique shingles are pruned, and the rest are compared in tiles of bounded size.

Every edge is verified first on signatures and then on the full shingle sets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.batches import make_text_udf
from loanbook.llm.components import connected_components
from loanbook.llm.documents import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    document_key,
    select_key_and_text,
    aggregate_for_skew_join,
    disable_broadcast,
    join_document_results,
)
from loanbook.llm.minhash import SHINGLES_TYPE, SKETCH_TYPE, MinHash
from loanbook.llm.staging import Materializer, store, workbench
from loanbook.llm.tiles import find_suspects, link_suspects
from loanbook.operators.groups import keep_first

TILE_SIDE = 512


def mark_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add `n_shingles`, `component_id` (the cluster's minimum id) and `kept` (true for that id).

    Words are split on ASCII whitespace, and only A to Z are lowercased. A null or wordless text has
    no shingles and no matches; long texts are not truncated. A null id sorts first in its cluster.
    Duplicate rows get the same result. Other columns are preserved unless they share a name with an
    output column, and empty input produces empty output.
    """
    return join_document_results(
        docs,
        _find_canonical_keys(docs, minhash),
        lambda result: {
            "n_shingles": result.n_shingles,
            "component_id": F.nullif(result.leader.id, F.lit(NULL_ID_SENTINEL)),
            "kept": result.leader.id == document_key()["id"],
        },
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per `mark_near_duplicates` cluster, even if its minimum id repeats."""
    canonical_keys = _find_canonical_keys(docs, minhash).filter(
        F.struct(*KEY_COLUMNS) == F.col("leader")
    )
    keyed_docs = docs.select(*document_key().values(), F.struct("*")).toDF(
        *KEY_COLUMNS, "row"
    )
    return (
        keyed_docs.dropDuplicates(KEY_COLUMNS)
        .join(disable_broadcast(canonical_keys), KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def _find_canonical_keys(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `n_shingles` and the cluster's minimum key (`leader`) for each `KEY_COLUMNS` value."""
    spark = docs.sparkSession
    texts = select_key_and_text(docs)
    sketch_udf = make_text_udf(spark, minhash.sketch, SKETCH_TYPE)
    shingles_udf = make_text_udf(spark, minhash.shingles, SHINGLES_TYPE)
    with workbench(spark) as materialize:
        sketches = materialize(
            texts.select(*KEY_COLUMNS, sketch_udf("text").alias("own")).select(
                *KEY_COLUMNS, "own.*"
            )
        )
        unique_sketches = keep_first(
            sketches.filter(F.col("n_shingles") > 0), ["digest"], KEY_COLUMNS
        )
        nodes = materialize(
            unique_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        bucket_members = materialize(_find_shared_buckets(nodes, minhash))
        shingle_sets = materialize(
            nodes.join(disable_broadcast(bucket_members), "node", "left_semi")
            .join(texts.dropDuplicates(KEY_COLUMNS), KEY_COLUMNS)
            .select(
                "node",
                "signature",
                "n_shingles",
                shingles_udf("text").shingles.alias("shingles"),
            )
        )
        pivot_pairs = bucket_members.filter(F.col("node") != F.col("pivot")).select(
            "pivot", "node"
        )
        roots = connected_components(
            _verify_candidate_pairs(pivot_pairs, shingle_sets, minhash), materialize
        )
        cross_edges = _find_cross_component_edges(
            _with_root(bucket_members, roots), shingle_sets, minhash, materialize
        )
        roots = connected_components(cross_edges.union(roots), materialize)

        clustered_nodes = _with_root(nodes, roots)
        min_keys = aggregate_for_skew_join(
            clustered_nodes, "root", F.min(F.struct(*KEY_COLUMNS)).alias("leader")
        )
        canonical_by_digest = clustered_nodes.join(
            disable_broadcast(min_keys), "root"
        ).select("digest", "leader")
        return store(
            sketches.join(disable_broadcast(canonical_by_digest), "digest", "left")
            .select(
                *KEY_COLUMNS,
                "n_shingles",
                F.coalesce("leader", F.struct(*KEY_COLUMNS)).alias("leader")
            )
            .distinct()
        )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(disable_broadcast(roots), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a row per `node` and shared `bucket`, with the bucket's `band`, `size` and `pivot`."""
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.slice("signature", band * minhash.rows + 1, minhash.rows)
        )
        for band in range(minhash.bands)
    ]
    banded = nodes.select(
        "node", F.posexplode(F.array(*band_hashes)).alias("band", "bucket")
    )
    bucket_stats = aggregate_for_skew_join(
        banded, "bucket", F.count("*").alias("size"), F.min("node").alias("pivot")
    )
    return banded.join(
        disable_broadcast(bucket_stats.filter(F.col("size") > 1)), "bucket"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the node `pairs` that meet the similarity threshold, as `left` and `right`."""
    pairs = pairs.toDF("left", "right").distinct()
    for side, alias in (("left", "a"), ("right", "b")):
        # Use a sort-merge join: shingle sets are large and a pivot may appear in very many pairs,
        # so neither side is suitable for building a hash table.
        pairs = pairs.hint("merge").join(
            shingle_sets.select("node", F.struct("*")).toDF(side, alias), side
        )
    signature_matches = F.filter(
        F.zip_with("a.signature", "b.signature", lambda a, b: a == b), lambda x: x
    )
    intersection_size = F.size(F.array_intersect("a.shingles", "b.shingles")).cast(
        "long"
    )
    meets_threshold = minhash.links(
        intersection_size, F.col("a.n_shingles") + F.col("b.n_shingles")
    )
    is_match = (F.size(signature_matches) >= minhash.least_agreement) & meets_threshold
    return pairs.filter(is_match).select("left", "right")


def _find_cross_component_edges(
    bucket_members: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    materialize: Materializer,
) -> DataFrame:
    """Return edges between the roots of similar nodes that share a bucket but not a component."""
    bucket_members = bucket_members.filter(F.col("size") > 2).select(
        "bucket", "band", "node", "root"
    )
    bucket_flags = aggregate_for_skew_join(
        bucket_members, "bucket", (F.min("root") < F.max("root")).alias("mixed")
    )
    bucket_members = materialize(
        bucket_members.join(
            disable_broadcast(bucket_flags.filter("mixed")), "bucket", "left_semi"
        )
    )
    eligible_nodes = _filter_by_shared_shingles(
        materialize(
            shingle_sets.join(disable_broadcast(bucket_members), "node", "left_semi")
        ),
        minhash,
    )
    entry = F.struct("slice", "node", "root", "n_shingles", "n_shared", "signature")
    tile_entries = _partition_into_tiles(
        materialize(bucket_members.join(disable_broadcast(eligible_nodes), "node"))
    )
    candidates = _collect_by_tile(tile_entries, entry).mapInArrow(
        partial(find_suspects, minhash),
        tile_entries.select("tile", "node", "root").schema,
    )
    shingles_by_tile = _collect_by_tile(
        disable_broadcast(candidates).join(shingle_sets, "node"),
        F.struct("root", "shingles"),
    )
    return shingles_by_tile.mapInArrow(
        partial(link_suspects, minhash), "left long, right long"
    )


def _collect_by_tile(rows: DataFrame, entry: Column) -> DataFrame:
    return rows.groupBy("tile").agg(F.collect_list(entry).alias("entries"))


def _filter_by_shared_shingles(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep nodes with enough shingles found in other sets (`n_shared`) to reach the threshold."""
    unshared_counts = (
        shingle_sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .count()
    )
    n_shared = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    shared_counts = shingle_sets.join(
        disable_broadcast(unshared_counts), "node", "left"
    ).select("node", "signature", "n_shingles", n_shared.alias("n_shared"))
    return shared_counts.filter(
        100 * F.col("n_shared") >= minhash.percent * F.col("n_shingles")
    )


def _partition_into_tiles(bucket_members: DataFrame) -> DataFrame:
    """Hash-partition buckets into slices and replicate each row to every `tile` of its `slice`.

    A bucket's largest component is assigned the last slices, which are never paired with each other.
    """
    component_sizes = bucket_members.groupBy("bucket", "root").count()
    main_component = F.max(F.struct("count", "root")).alias("main")
    bucket_stats = aggregate_for_skew_join(
        component_sizes, "bucket", main_component, F.sum("count").alias("total")
    )

    def count_slices(n_nodes: Column) -> Column:
        return F.ceil(n_nodes / TILE_SIDE)

    n_other_slices = count_slices(F.col("total") - F.col("main.count"))
    n_main_slices = count_slices(F.col("main.count"))
    in_main = F.col("root") == F.col("main.root")
    node_hash = F.xxhash64("node")
    slice_id = F.when(
        in_main, n_other_slices + F.pmod(node_hash, n_main_slices)
    ).otherwise(F.pmod(node_hash, n_other_slices))
    partner_slices = F.sequence(
        F.lit(0),
        F.when(in_main, n_other_slices).otherwise(n_other_slices + n_main_slices) - 1,
    )
    low = F.least("slice", "partner")
    high = F.greatest("slice", "partner")
    return (
        bucket_members.join(
            disable_broadcast(bucket_stats.filter(n_other_slices > 0)), "bucket"
        )
        .select(
            *bucket_members.columns,
            slice_id.alias("slice"),
            F.explode(partner_slices).alias("partner")
        )
        .withColumn(
            "tile", F.struct("bucket", "band", low.alias("low"), high.alias("high"))
        )
    )
