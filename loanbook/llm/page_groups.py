"""Split each host's pages into task-sized groups and serialize each group into one row."""

import json
from collections.abc import Iterable, Iterator
from itertools import compress, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.boilerplate import Page
from loanbook.llm.html_blocks import Block, Element, parse_blocks
from loanbook.llm.staging import store

GROUP = ["host", "group"]

LAYOUT_ENCODER = json.JSONEncoder(separators=(",", ":"), check_circular=False)


def build_page_groups(
    pages: DataFrame, group_pages: int, group_bytes: int
) -> DataFrame:
    """Materialize one row per `GROUP`, with its host's `groups` count and compressed `outlines`.

    `page_id`, `url` and `identity` are arrays in the same order as the outlines.
    """
    required_groups = F.greatest(
        F.count("*") / group_pages, F.sum(F.octet_length("html")) / group_bytes
    )
    group_counts = pages.groupBy("host").agg(F.ceil(required_groups).alias("groups"))
    large_hosts = store(group_counts.filter(F.col("groups") > 1))
    n_groups = F.coalesce("groups", F.lit(1))
    group_id = F.pmod(F.xxhash64("page_id", "url", "html"), n_groups).alias("group")
    outline = F.arrow_udf(_serialize_outlines, "binary")("html").alias("outlines")
    assigned_pages = pages.join(large_hosts, "host", "left").select(
        "host", group_id, n_groups.alias("groups"), "page_id", "url", outline
    )
    array_columns = (F.array(name).alias(name) for name in ("page_id", "url"))
    identity = F.lit(None).cast("array<long>").alias("identity")
    schema = assigned_pages.select(
        *GROUP, "groups", *array_columns, identity, "outlines"
    ).schema
    return store(assigned_pages.groupBy(*GROUP).applyInArrow(_compress_pages, schema))


def unpack_pages(
    outlines: pa.BinaryScalar, mask: Iterable[bool] | None = None
) -> Iterator[Page]:
    """Deserialize a group's pages, optionally filtered by a boolean `mask`."""
    lines = _decompress(outlines.as_buffer()).split(b"\n")[:-1]
    return map(_page, lines if mask is None else compress(lines, mask))


def _serialize_outlines(pages: pa.Array) -> pa.Array:
    """Serialize and compress each page's elements and blocks for the shuffle."""
    html_strings = (
        page.as_buffer().to_pybytes().decode(errors="replace") for page in pages
    )
    lines = (_line(*parse_blocks(html)) for html in html_strings)
    codec = pa.Codec("zstd", 3)
    return pa.array([codec.compress(line, asbytes=True) for line in lines], pa.binary())


def _compress_pages(pages: pa.Table) -> pa.Table:
    """Recompress a group into one row, since a host's pages compress far better together."""
    lines = _decompress(pa.py_buffer(b"".join(pages["outlines"].to_pylist())))
    row = {name: pages[name][:1] for name in (*GROUP, "groups")}
    for name in ("page_id", "url"):
        row[name] = pa.ListArray.from_arrays(
            [0, len(pages)], pages[name].combine_chunks()
        )
    row["identity"] = [[_page(line).identity for line in lines.split(b"\n")[:-1]]]
    row["outlines"] = [pa.Codec("zstd", 6).compress(lines, asbytes=True)]
    return pa.table(row)


def _decompress(frames: pa.Buffer) -> bytes:
    return pa.input_stream(frames, compression="zstd").read()


def _line(elements: list[Element], blocks: list[Block]) -> bytes:
    """Serialize a page as one tab-separated line: its JSON layout, then its block texts.

    The texts contain no tabs or line breaks, so they need no escaping.
    """
    texts, containers, link_flags = zip(*blocks) if blocks else [()] * 3
    layout = LAYOUT_ENCODER.encode(
        [*zip(*elements), containers, list(map(int, link_flags))]
    )
    return "\t".join([layout, *texts]).encode() + b"\n"


def _page(line: bytes) -> Page:
    layout, *texts = line.decode().split("\t")
    *element_columns, containers, link_flags = json.loads(layout)
    return Page(
        _columns_to_records(Element, *element_columns),
        _columns_to_records(Block, texts, containers, map(bool, link_flags)),
    )


def _columns_to_records(record_type: type, *columns: Iterable) -> list:
    """Build named tuples from columns, avoiding a Python-level call per record."""
    return list(map(tuple.__new__, repeat(record_type), zip(*columns)))
