"""Main-text extraction from HTML with one inferred wrapper per host.

Aligning a wrapper with a page and with another wrapper is the same operation, so inference runs as an
aggregation: each task merges its pages into partial wrappers, and only those, which contain no text,
are shuffled and merged again. Every page contributes, without collecting a host's pages in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloom.llm.batches import blocks
from chromaloom.llm.frames import skew_aware_left_join, sanitize_text, store
from chromaloom.llm.html_tokens import Node, parse
from chromaloom.llm.main_text import MainTextExtractor
from chromaloom.llm.wrappers import fold, from_json, to_json
from chromaloom.utils.sizing import shuffle_partitions
from chromaloom.utils.sql import assign

_WRAPPER_SCHEMA = "host string, n_pages long, wrapper string"
# A host's partial wrappers are merged in this many salt buckets before the final merge.
_N_SALTS = 64
_MERGE_BLOCK_BYTES = 16 * 2**20
# Larger wrappers are replicated once per split of the host's pages instead of once per page.
_INLINE_WRAPPER_BYTES = 2**16
_MIN_PAGES_PER_SPLIT = 64


def extract_host(url: str | Column) -> Column:
    """Return the lower-cased host of a URL, with or without a scheme, or an empty string if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.lower(F.make_valid_utf8(F.coalesce(host, F.lit(""))))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer (host, n_pages, wrapper) from the pages' `url` and `html`. Deserialize with `wrappers.from_json`."""
    wrappers = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("text")
    ).mapInArrow(_merge_pages, _WRAPPER_SCHEMA)
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), F.lit(_N_SALTS))], ["host"]):
        sorted_df = wrappers.repartition(*keys).sortWithinPartitions(
            "host", F.desc("n_pages"), "wrapper"
        )
        wrappers = sorted_df.mapInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return (page_id, url, text) for every row, with the article's blocks joined by spaces in page order.

    Character references are decoded and whitespace is collapsed. By default, `wrappers` is inferred
    from `pages`; a page whose host has no wrapper is used as its own. Pages without a URL are treated
    as one site. Null or empty HTML, or a page without an article, yields an empty string. Malformed
    markup is repaired, and long pages and large wrappers are not truncated. Duplicate rows are preserved.
    Other columns are ignored, and empty input gives an empty result.
    """
    wrappers_df = store(infer_wrappers(pages) if wrappers is None else wrappers)
    pages_df = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        sanitize_text("html").alias("text"),
    )
    is_large = f"octet_length(wrapper) > {_INLINE_WRAPPER_BYTES}"
    n_splits_expr = f"least(ceil(n_pages / {_MIN_PAGES_PER_SPLIT}), {shuffle_partitions(pages.sparkSession)})"
    inline_wrappers = assign(
        wrappers_df,
        wrapper=f"if({is_large}, '', wrapper)",
        n_pieces=f"if({is_large}, {n_splits_expr}, NULL)",
    )
    joined = skew_aware_left_join(
        pages_df,
        inline_wrappers,
        "host",
        "n_pages",
        "page_id",
        "octet_length(host) + octet_length(wrapper)",
    )
    schema = pages_df.drop("host").schema
    texts = (
        joined.filter("n_pieces IS NULL")
        .select(*schema.names, "wrapper")
        .mapInArrow(_extract_with_inline_wrappers, schema)
    )
    large_wrappers = wrappers_df.filter(is_large)
    if large_wrappers.isEmpty():
        return texts

    split_expr = "pmod(xxhash64(page_id, url, text), n_pieces) AS piece"
    salted_pages = joined.filter("n_pieces IS NOT NULL").selectExpr(
        *pages_df.columns, split_expr
    )
    replicated = large_wrappers.selectExpr(
        "host",
        "wrapper",
        "'' AS text",
        f"explode(sequence(0, {n_splits_expr} - 1)) AS piece",
    )
    combined = salted_pages.unionByName(
        replicated, allowMissingColumns=True
    ).repartition("host", "piece")
    sorted_df = combined.sortWithinPartitions("host", "piece", F.isnull("wrapper"))
    return texts.unionByName(
        sorted_df.mapInArrow(_extract_with_interleaved_wrappers, schema)
    )


def _merge_by_host(samples: Iterable[tuple[str, Node]]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive samples from the same host into one wrapper."""

    def build_row(host: str, nodes: Iterator[Node]) -> dict:
        wrapper = fold(nodes)
        return {"host": host, "n_pages": wrapper.count, "wrapper": to_json(wrapper)}

    rows = (
        build_row(host, map(itemgetter(1), group))
        for host, group in groupby(samples, itemgetter(0))
    )
    return (pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, 100))


def _merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sorted_blocks = (
        block.sort_by("host") for block in blocks(batches, _MERGE_BLOCK_BYTES)
    )
    rows = (row for block in sorted_blocks for row in zip(block["host"], block["text"]))
    return _merge_by_host((host.as_py(), parse(html.as_py())) for host, html in rows)


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(batch["host"], batch["wrapper"]))
    return _merge_by_host(
        (host.as_py(), from_json(wrapper.as_py())) for host, wrapper in rows
    )


def _extract_with_inline_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _MERGE_BLOCK_BYTES):
        block, texts = block.sort_by("wrapper"), []
        for wrapper, rows in groupby(
            zip(block["wrapper"], block["text"]), lambda row: row[0].as_py()
        ):
            extractor = wrapper and MainTextExtractor(from_json(wrapper))
            pages = (parse(html.as_py()) for _, html in rows)
            texts.extend(
                (extractor or MainTextExtractor(page)).main_text(page) for page in pages
            )
        yield block.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_with_interleaved_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract text from interleaved wrapper and page rows, applying the most recent wrapper to each page."""
    for block in blocks(batches, _MERGE_BLOCK_BYTES):
        texts = []
        for wrapper, html in zip(block["wrapper"], block["text"]):
            if wrapper.is_valid:
                extractor = MainTextExtractor(from_json(wrapper.as_py()))
            else:
                texts.append(extractor.main_text(parse(html.as_py())))
        pages = block.select(["page_id", "url"]).filter(block["wrapper"].is_null())
        yield pages.append_column("text", pa.array(texts, pa.string()))
