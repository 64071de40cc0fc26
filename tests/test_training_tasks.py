"""Check that partition size stays bounded as the training set grows."""

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from loanbook.models import classifier


@pytest.mark.parametrize("rows", [10_000, 40_000])
def test_training_partition_size_is_bounded(spark, monkeypatch, rows):
    monkeypatch.setattr(classifier, "VALUES_PER_TASK", 10_000)
    feature_spec = classifier.FeatureSpec({"x": "id"}, {"kind": 9})
    partition_sizes = []

    def fake_fit(training_df):
        partition_sizes.extend(
            n for _, n in training_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return SQLTransformer(statement="SELECT * FROM __THIS__")

    examples = spark.range(rows, numPartitions=2).withColumn("kind", F.lit("a"))
    feature_spec.fit(examples, F.col("id") % 2, fake_fit)
    assert sum(partition_sizes) == rows
    assert max(partition_sizes) < 1200
