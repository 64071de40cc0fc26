"""Read a delivery of the three raw extracts from Parquet or CSV."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Extracts
from loanbook.schemas import TABLES, Table
from loanbook.session import map_concurrently
from loanbook.sources.csv_files import csv_header, read_raw_csv
from loanbook.sources.files import exists
from loanbook.sources.tables import require_columns


@dataclass(frozen=True)
class RawFiles:
    """Reader for the extracts at `<folder>/<table>_raw.<format>`, each a file or a folder.

    `format` is parquet or csv, and is detected from the files by default. CSV may also be stored
    in folders named `<table>`, so cleaned output can be fed back in as input. See `read_raw_csv`
    for `multiline` and `keep_text`.
    """

    spark: SparkSession
    folder: str
    format: str | None = None
    multiline: bool = True
    keep_text: bool = False

    @cached_property
    def is_csv(self) -> bool:
        if self.format:
            return self.format == "csv"
        for table in TABLES:
            for extension in ("parquet", "csv"):
                if self._has(f"{table.name}_raw.{extension}"):
                    return extension == "csv"
        return False

    def path(self, table: Table) -> str:
        name = f"{table.name}_raw.{'csv' if self.is_csv else 'parquet'}"
        if self.is_csv and not self._has(name) and self._has(table.name):
            name = table.name
        return f"{self.folder}/{name}"

    def check(self) -> None:
        """Raise `MissingColumnsError` if any table is missing a required column."""
        map_concurrently(self.spark, self._check, TABLES)

    def table(self, table: Table) -> DataFrame:
        """Read one extract with its declared schema. Missing Parquet columns are read as null."""
        path = self.path(table)
        if not self.is_csv:
            return self.spark.read.schema(table.raw_schema).parquet(path)
        return read_raw_csv(
            self.spark, path, table, multiline=self.multiline, keep_text=self.keep_text
        )

    def read(self) -> Extracts:
        """Run `check`, then read all three extracts. Entry point for jobs that write output."""
        self.check()
        return Extracts.of(*map_concurrently(self.spark, self.table, TABLES))

    def version(self) -> str:
        """Return a hash of file paths, sizes and modification times to detect new deliveries."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self.path(table) for table in TABLES])
        metadata_hash = F.xxhash64(
            "path", "length", "modificationTime", F.lit(self.keep_text)
        )
        return files.agg(F.hex(F.bit_xor(metadata_hash))).first()[0]

    def _has(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}")

    def _check(self, table: Table) -> None:
        path = self.path(table)
        if self.is_csv:
            require_columns(path, table.fields, csv_header(self.spark, path))
        else:
            require_columns(path, table.columns, self.spark.read.parquet(path).columns)


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Lazily read the raw tables in `folder` without validation. Only those accessed must exist."""
    return Extracts(spark, RawFiles(spark, folder).table)
