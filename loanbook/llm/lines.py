"""Deduplicate lines shared by many documents, such as signatures and cookie notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.documents import (
    KEY_COLUMNS,
    select_key_and_text,
    text_or_empty,
    join_document_results,
)
from loanbook.llm.expressions import WHITE_SPACE, bind_once, indices, lower_ascii
from loanbook.llm.staging import store, workbench


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop common lines from `text`; add the original `n_lines` and zero-based `dropped_lines`.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least
    `min_length` code points that occurs under at least `min_documents` distinct ids is kept only
    under the largest id. Null or empty text counts as one empty line and is returned unchanged.
    Duplicate rows count once and get the same result; a null id sorts first. Other columns pass
    through unless they share a name with an output column. Empty input produces empty output.

    Only 128-bit line hashes are shuffled for counting, and the aggregation runs in two phases, so
    a line that occurs in every document does not cause skew.
    """
    with workbench(docs.sparkSession) as materialize:
        line_hashes_df = materialize(_hash_lines(docs, min_length))
        common_lines_df = materialize(
            line_hashes_df.groupBy("line")
            .agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
            .filter(F.col("documents") >= min_documents)
        )
        dropped_positions_df = store(
            line_hashes_df.join(common_lines_df, "line")
            .filter(F.col("id") != F.col("keeper"))
            .groupBy(*KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        lines = F.split(text_or_empty(), "\n")
        remaining_text = _join_remaining_lines(lines, result.positions)
        return {
            "n_lines": F.size(lines).cast("long"),
            "dropped_lines": F.coalesce(result.positions, F.array()),
            "text": F.when(result.isNull(), F.col("text")).otherwise(remaining_text),
        }

    return join_document_results(docs, dropped_positions_df, build_output_columns)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines_df = select_key_and_text(docs).select(
        *KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    digest = F.unhex(F.substring(F.sha2(lower_ascii(stripped), 256), 1, 32))
    eligible_df = lines_df.filter(F.length(stripped) >= min_length)
    return eligible_df.select(*KEY_COLUMNS, "position", digest.alias("line"))


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    def select_remaining(items: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(items)), dropped_positions),
            lambda i: items[i],
        )

    return F.array_join(bind_once(lines, select_remaining), "\n")
