"""Cluster borrowers by behaviour so that each cluster can have its own collection strategy."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.numbers import null_to_zero, safe_divide
from loanbook.metrics.portfolio import with_repaid
from loanbook.schemas import CUSTOMERS, LOANS
from loanbook.sources.scratch import stash

FEATURES = ("credit_score", "log_principal", "repaid_share", "log_dpd")
ROWS_PER_PARTITION = 100_000


def borrower_features(book: Book) -> DataFrame:
    """Compute the four features for customers with a credit score and positive total principal."""
    loans = book.select(
        LOANS, "loan_id", "customer_id", "principal_amount", "days_past_due"
    )
    principal = F.col("principal")
    return (
        with_repaid(book, loans)
        .groupBy("customer_id")
        .agg(
            F.sum("principal_amount").alias("principal"),
            F.sum("total_repaid").alias("repaid"),
            F.max("days_past_due").alias("worst_dpd"),
        )
        .filter(principal > 0)
        .join(
            book.select(CUSTOMERS, "customer_id", "credit_score").dropna(),
            "customer_id",
        )
        .select(
            "customer_id",
            "credit_score",
            F.log(principal).alias("log_principal"),
            F.least(safe_divide(F.col("repaid"), principal), F.lit(1.0)).alias(
                "repaid_share"
            ),
            F.log1p(null_to_zero("worst_dpd")).alias("log_dpd"),
        )
    )


def borrower_clusters(book: Book, num_clusters: int = 5, seed: int = 42) -> DataFrame:
    """Return `borrower_features` with a `cluster` assigned by k-means on standardized features.

    Clusters are numbered from least to most delinquent.
    """
    borrowers = stash(borrower_features(book))
    row_count, *feature_stats = borrowers.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if not row_count:
        return borrowers.withColumn("cluster", F.lit(0))

    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    feature_vectors = borrowers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # K-means initialization depends on partitioning and row order, so fix both for reproducibility.
    repartitioned = feature_vectors.repartition(
        math.ceil(row_count / ROWS_PER_PARTITION), "customer_id"
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(
        repartitioned.sortWithinPartitions("customer_id")
    )
    centroid_sort_keys = [
        tuple(reversed(centroid)) for centroid in model.clusterCenters()
    ]
    cluster_ranks = F.lit(
        [sorted(centroid_sort_keys).index(key) for key in centroid_sort_keys]
    )
    cluster = cluster_ranks[F.col("prediction")].alias("cluster")
    return model.transform(feature_vectors).select(*borrowers.columns, cluster)


def cluster_profiles(clustered_borrowers: DataFrame) -> DataFrame:
    """Return the customer count and mean feature values for each cluster."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return clustered_borrowers.groupBy("cluster").agg(
        F.count("*").alias("customers"), *means
    )
