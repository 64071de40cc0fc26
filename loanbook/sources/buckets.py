"""Bucketed Parquet datasets, which can be joined on their bucket column without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a dataset is registered there temporarily
while it is written or opened. It is registered as an external table: dropping it deletes no files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.sources.files import qualify_path
from loanbook.sources.scratch import CODEC


def write_buckets(
    df: DataFrame, path: str, bucket_col: str, num_buckets: int, sort_by: str
) -> None:
    """Write a new dataset with one file per bucket. `bucket_col` must not contain hot keys."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, bucket_col)
        .write.bucketBy(num_buckets, bucket_col)
        .sortBy(sort_by)
    )
    with _temp_table_name(spark) as name:
        writer.saveAsTable(
            name, format="parquet", path=qualify_path(spark, path), compression=CODEC
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed dataset written by `write_buckets`."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"""
            CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS LOCATION :location
            """,
            args={"location": qualify_path(spark, path)},
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"loanbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
