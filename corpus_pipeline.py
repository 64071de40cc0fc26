"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables.
All stages except the last preserve their input columns, including extra columns of any name.
Nulls in any column pass through, long texts are not truncated, and empty input gives empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.cli import main
from loanbook.llm.decontamination import mark_contamination
from loanbook.llm.documents import read_table
from loanbook.llm.lines import drop_common_lines
from loanbook.llm.near_duplicates import drop_near_duplicates
from loanbook.llm.packing import pack_sequences
from loanbook.llm.quality import fit_quality_model, score_quality
from loanbook.llm.staging import store, workbench


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or model, including null and empty texts.

    Duplicate documents get the same result.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _apply_text_operator(
        docs, lambda df: score_quality(df, model).filter("kept")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines and recompute `n_chars` if present. Rows left empty are kept."""
    deduped_df = _apply_text_operator(docs, drop_common_lines)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Texts with no words are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    is_clean = ~F.col("contaminated")
    return _apply_text_operator(
        docs, lambda df: mark_contamination(df, benchmark_df).filter(is_clean)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2048 token ids. Null or empty text yields only the EOS id."""
    return pack_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` in `sf_dir`, staging results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with workbench(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters rows or edits `text`, preserving other columns in a struct."""
    passthrough = F.struct("*").dropFields("text")
    result = operator(docs.select("doc_id", "text", passthrough.alias("others")))
    return result.select(
        *(
            name if name == "text" else result.others[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main({"run": run})
