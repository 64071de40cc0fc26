"""Extract the main text of web pages by comparing all pages from the same host."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.boilerplate import Boilerplate
from loanbook.llm.documents import text_or_empty
from loanbook.llm.host_counts import compute_host_counts, build_host_stats
from loanbook.llm.page_groups import GROUP, build_page_groups, unpack_pages
from loanbook.llm.staging import distribute_library

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame,
    detector: Boilerplate = Boilerplate(),
    group_pages: int = 256,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Extract the article from each page's `html`, returning `page_id`, `url` and `text`.

    Pages are parsed into blocks map-side, so only the blocks are shuffled. One suffix array over
    the token streams of a host's pages then identifies repeated content. Hosts that exceed
    `group_pages` or `group_bytes` are hash-partitioned into groups. Counts are aggregated per host
    before blocks are selected, so neither limit affects the result. Character references are
    decoded, whitespace within a block is collapsed, and blocks are separated by blank lines.

    Null, empty or textless HTML yields an empty string, and long or malformed pages are parsed in
    full. Pages without a host are grouped together as one host. Every row is returned, including
    duplicates and rows with a null id. Other columns are ignored. Empty input yields empty output.
    """
    distribute_library(pages.sparkSession)
    host = F.regexp_extract(F.lower(text_or_empty("url")), HOST_PATTERN, 1)
    pages_with_host = pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), host.alias("host")
    )
    groups = build_page_groups(pages_with_host, group_pages, group_bytes)

    def extract(group: pa.Table, counts: pa.Table) -> pa.Table:
        texts = detector.articles(
            list(unpack_pages(group["outlines"][0])), build_host_stats(counts)
        )
        id_columns = {name: group[name][0].values for name in ("page_id", "url")}
        return pa.table(id_columns | {"text": pa.array(texts, pa.string())})

    return (
        groups.groupBy(*GROUP)
        .cogroup(compute_host_counts(groups, detector).groupBy(*GROUP))
        .applyInArrow(
            extract,
            pages_with_host.select("page_id", "url").schema.add("text", "string"),
        )
    )
