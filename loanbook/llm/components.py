"""Connected components by alternating large-star and small-star (Kiveris et al. 2014).

Each step is a two-phase min aggregation and a join, so no adjacency list is ever collected and the
edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.documents import aggregate_for_skew_join, disable_broadcast
from loanbook.llm.staging import Materializer, store


def connected_components(
    pairs: DataFrame, materialize: Materializer = store
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given `left`/`right` pairs.

    Roots themselves are omitted. Self-loops, duplicate edges and null endpoints have no effect.
    Each iteration is checkpointed with `materialize`, so losing an executor costs at most one
    iteration.
    """
    edges = pairs.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = aggregate_for_skew_join(edges, "node", F.min("root")).toDF(
        "root", "least"
    )
    joined = edges.join(disable_broadcast(min_neighbours), "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = aggregate_for_skew_join(
        edges, "node", F.min("root").alias("least")
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(disable_broadcast(min_neighbours), "node")
    return joined.select(source_node, "least").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_greater").alias("greater"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("greater") == 1) & (F.col("n") > 1)).count() == 0
