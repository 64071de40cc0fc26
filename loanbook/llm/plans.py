"""Predefined corpus queries, each a function `(spark, folder) -> DataFrame`.

Each runs one operator over a full table with production settings. Large results are reduced to
counts and digests, which makes two runs cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.decontamination import mark_contamination
from loanbook.llm.documents import read_table, text_or_empty
from loanbook.llm.extraction import extract_main_text
from loanbook.llm.license_templates import MENTION
from loanbook.llm.licenses import scan_licenses
from loanbook.llm.lines import drop_common_lines
from loanbook.llm.minhash import MinHash
from loanbook.llm.near_duplicates import mark_near_duplicates
from loanbook.llm.packing import pack_sequences
from loanbook.llm.quality import fit_quality_model, score_quality
from loanbook.llm.repeats import remove_repeated_substrings
from loanbook.llm.sharding import assign_shards
from loanbook.llm.token_files import read_token_files, write_token_files
from loanbook.llm.tokens import ID
from loanbook.sources.scratch import create_work_folder

SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and notices."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    marked = mark_near_duplicates(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. The `base` columns cover only the three plain mentions."""
    mentions = F.filter("license_matches", lambda match: match.kind == MENTION)
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions.start).alias("first_word"),
        F.array_max(mentions.start).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_share").alias("score"),
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size."""
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    docs = read_table(spark, folder, "documents")
    return assign_shards(docs, ["lang", "source", size], SHARDS).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the location of each piece."""

    def with_checksum(piece: Column) -> Column:
        ids = F.substring(
            "ids", piece.offset * ID.itemsize + 1, piece.length * ID.itemsize
        )
        return piece.withField("ids_crc32", F.crc32(ids))

    sequences = pack_sequences(read_table(spark, folder, "documents"))
    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_checksum))
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back and list the documents."""
    output = output or create_work_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output)
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents suitable for training, using heuristic rules and a model fitted to labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop common lines; return per-document line counts and a digest of the remaining text."""
    return drop_common_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's benchmark contamination by overlapping words and matched items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
