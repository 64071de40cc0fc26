"""The cleaning job and its audit outputs. Each run overwrites the previous run's output."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanbook.book import Extracts, StoredBook
from loanbook.functions.numbers import total
from loanbook.operators.groups import union_by_name
from loanbook.operators.reshape import literals_df
from loanbook.quality import audit
from loanbook.quality.audit import AuditedBook
from loanbook.quality.cleaning import REMOVALS
from loanbook.schemas import SEQ, TABLES, Table
from loanbook.session import map_concurrently, run_concurrently
from loanbook.sources.csv_files import read_csv, write_csv, write_report
from loanbook.sources.csv_lines import LINEAGE_COLUMNS, is_rejected, parse_lines
from loanbook.sources.scratch import stash
from loanbook.sources.tables import write_parquet

log = logging.getLogger(__name__)

QUALITY_REPORT = "data_quality_report"
QUALITY_SCHEMA = "`table` string, rule string, rows_affected bigint, detail string"


def write_quality_report(report: DataFrame, folder: str) -> None:
    """Write the sixteen audit counts as one CSV file, in rule order."""
    normalized = report.withColumn("detail", F.nullif("detail", F.lit("")))
    write_report(normalized, f"{folder}/{QUALITY_REPORT}", numbered_by="rule_no")


def read_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report written by `write_quality_report`."""
    report = read_csv(spark, f"{folder}/{QUALITY_REPORT}", QUALITY_SCHEMA)
    return report.select(audit.rule_number(), "*").fillna({"detail": ""})


def write_clean_book(
    book: AuditedBook,
    folder: str,
    parquet_folder: str | None = None,
    **csv_options: str,
) -> dict[Table, dict[str, int]]:
    """Write the three clean tables and the quality report as CSV. Return row counts per rule.

    The counts are observed while each table is written, so the report needs no extra pass.
    If `parquet_folder` is set, the tables are written there first, for `read_book`. `csv_options`,
    such as `compression`, are passed to `write_csv` for the tables.
    """

    def write_table(table: Table) -> dict[str, int]:
        observation = Observation()
        df = book.observed(table, observation)
        if parquet_folder:
            df = write_parquet(df, f"{parquet_folder}/{table.name}")
        write_csv(df, f"{folder}/{table.name}", **csv_options)
        log.info("wrote clean %s: %s", table.name, observation.get)
        return observation.get

    hits = dict(zip(TABLES, map_concurrently(book.spark, write_table, TABLES)))
    count_dfs = {
        table: literals_df(book.spark, **counts) for table, counts in hits.items()
    }
    write_quality_report(audit.build_quality_report(count_dfs), folder)
    return hits


def clean_portfolio(
    raw: Extracts, folder: str, *, approximate: bool = False
) -> DataFrame:
    """Clean a book and write it to `folder`. Return raw, clean and removed row counts per table."""
    write_clean_book(AuditedBook(raw, approximate=approximate), folder)
    clean_book = _read_clean_book(raw.spark, folder)
    counts = union_by_name(
        clean_book.select(table).agg(
            F.lit(table.name).alias("table_name"),
            raw[table].agg(F.count("*")).scalar().alias("raw_rows"),
            F.count("*").alias("clean_rows"),
        )
        for table in TABLES
    )
    return counts.withColumn("removed_rows", F.col("raw_rows") - F.col("clean_rows"))


def write_row_audit(book: AuditedBook, folder: str) -> DataFrame:
    """Write the row-level audit log and quarantine the removed rows. Return the stored log."""

    def write_table_audit(table: Table) -> DataFrame:
        affected_rows = stash(book.touched(table))
        write_parquet(
            audit.removed_rows(affected_rows), f"{folder}/quarantine/{table.name}"
        )
        return write_parquet(
            audit.row_log(book, table, affected_rows), f"{folder}/row_log/{table.name}"
        )

    return union_by_name(map_concurrently(book.spark, write_table_audit, TABLES))


def clean_csv_book(lines: DataFrame, folder: str) -> DataFrame:
    """Parse and clean a book from raw CSV lines, writing malformed lines to `rejected_lines`.

    Return a per-table reconciliation of line counts, with the monetary total of the clean rows.
    """
    spark = lines.sparkSession

    def parse_table(table: Table) -> DataFrame:
        rejected_line = F.when(is_rejected(), F.col("line"))
        return stash(parse_lines(lines, table).withColumn("line", rejected_line))

    parsed = dict(zip(TABLES, map_concurrently(spark, parse_table, TABLES)))
    accepted, rejected = [], []
    for table, df in parsed.items():
        seq = F.col("line_id").alias(SEQ)
        table_name = F.lit(table.name).alias("table_name")
        accepted.append(df.filter(~is_rejected()).select(seq, *table.fields))
        rejected.append(
            df.filter(is_rejected()).select(
                table_name, *LINEAGE_COLUMNS, "reject_reason"
            )
        )
    hits, _ = run_concurrently(
        spark,
        partial(write_clean_book, AuditedBook(Extracts.of(*accepted)), folder),
        partial(write_parquet, union_by_name(rejected), f"{folder}/rejected_lines"),
    )
    clean_book = _read_clean_book(spark, folder)
    return union_by_name(
        _reconcile_line_counts(t, parsed[t], hits[t], clean_book.select(t))
        for t in TABLES
    )


def _read_clean_book(spark: SparkSession, folder: str) -> StoredBook:
    return StoredBook(
        *(read_csv(spark, f"{folder}/{t.name}", t.clean_schema) for t in TABLES)
    )


def _reconcile_line_counts(
    table: Table, parsed: DataFrame, hits: Mapping[str, int], clean: DataFrame
) -> DataFrame:
    """Return one row that breaks a table's data lines down into rejected, removed and clean counts."""
    removed_counts = [
        F.lit(hits.get(rule, 0)).cast("bigint").alias(f"{reason}_rows")
        for reason, rule in REMOVALS[table]._asdict().items()
    ]
    total_amount = total(table.money) if table.money else F.lit(0)
    return union_by_name([parsed.select("line_id", "reject_reason"), clean]).agg(
        F.lit(table.name).alias("table_name"),
        F.count("line_id").alias("data_lines"),
        F.count("reject_reason").alias("rejected_lines"),
        *removed_counts,
        F.count(SEQ).alias("clean_rows"),
        total_amount.cast("double").alias("clean_money"),
    )
