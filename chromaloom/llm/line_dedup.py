"""Boilerplate removal by site-relative line frequency, in built-in Spark functions only.

A line is boilerplate on a site if too large a share of that site's pages contains it. The same
line is kept on sites where it is rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaloom.llm.frames import skew_aware_left_join, store
from chromaloom.utils.sql import aggregate

_WHITE_SPACE = " \t\v\f\r"
# Spark searches maps and arrays linearly, so each site's line hashes are bucketed into a map of arrays.
_N_HASH_BUCKETS = 256
_NEAR_DUPLICATE_THRESHOLD = 0.8


def drop_boilerplate_lines(
    documents: DataFrame,
    host: str | Column = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    count_as: str | None = None,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from each row's `text`, optionally counting them in the column `count_as`.

    A line is removed if more than `max_ratio` of its host's pages, and at least `min_pages`, contain
    it; a line exactly at the ratio is kept. Lines are split on line feeds, trimmed and compared by a
    64-bit hash. Blank lines are kept. Every row counts as a page, including duplicate rows and null
    texts, and rows with a null host form one site. A null text stays null, and a page containing only
    boilerplate becomes empty. Other columns pass through, except that an existing `count_as` column
    is overwritten. Long texts are processed line by line like any other. Empty input gives an empty
    result.

    With `copies_count_once`, identical texts on a site count as one page in both counts. A page that
    is at least 80% frequent lines is a near-duplicate and is excluded from the line counts. An article
    that a site serves many times then loses only its boilerplate, and is left to document deduplication.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages = documents.select(
        F.struct("*").alias("page"), F.xxhash64(host).alias("site")
    )
    page_hashes = _hash_page_lines(pages.select("site", "page.text"), copies_count_once)
    page_counts = store(aggregate(page_hashes, ["site"], n_pages="count(*)"))

    def join_boilerplate(
        df: DataFrame, hashes_df: DataFrame, salt_col: str
    ) -> DataFrame:
        boilerplate = store(
            _find_boilerplate_by_site(hashes_df, page_counts, max_ratio, min_pages)
        )
        return skew_aware_left_join(
            df, boilerplate, "site", "n_pages", salt_col, "40 * n_lines"
        )

    if copies_count_once:
        content_sizes = F.zip_with(
            "keys",
            "sizes",
            lambda key, size: F.when(_is_boilerplate(key), 0).otherwise(size),
        )
        is_original = _array_sum(content_sizes) > (
            1 - _NEAR_DUPLICATE_THRESHOLD
        ) * _array_sum(F.col("sizes"))
        page_hashes = (
            join_boilerplate(page_hashes, page_hashes, "keys")
            .filter(is_original)
            .select("site", "keys")
        )
    joined = join_boilerplate(pages, page_hashes, "page.doc_id")

    def is_content(line: Column) -> Column:
        return ~_is_boilerplate(_hash_line(line))

    with_lines = joined.select(
        "page", "drawers", F.split("page.text", "\n").alias("lines")
    )
    filtered = with_lines.select(
        "page",
        F.array_size("lines").alias("n_lines"),
        F.filter("lines", is_content).alias("kept"),
    )
    cleaned = F.col("page").withField("text", F.array_join("kept", "\n"))
    if count_as:
        cleaned = cleaned.withField(
            count_as, F.expr("bigint(coalesce(n_lines - array_size(kept), 0))")
        )
    return filtered.select(cleaned.alias("page")).select("page.*")


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITE_SPACE)))


def _is_boilerplate(line_hash: Column) -> Column:
    bucket = F.try_element_at("drawers", F.pmod(line_hash, F.lit(_N_HASH_BUCKETS)))
    return F.coalesce(F.array_contains(bucket, line_hash), F.lit(False))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _hash_page_lines(pages: DataFrame, copies_count_once: bool) -> DataFrame:
    """Return (site, keys) for each page, where `keys` holds its line hashes.

    With `copies_count_once`, deduplicate the pages and add line `sizes` for near-duplicate detection.
    """
    lines = F.split("text", "\n")
    hashes = F.transform(lines, _hash_line).alias("keys")
    sizes = F.transform(lines, F.octet_length).alias("sizes")
    if not copies_count_once:
        return pages.select("site", hashes)
    return store(
        pages.select("site", F.xxhash64("text").alias("digest"), hashes, sizes)
        .distinct()
        .drop("digest")
    )


def _find_boilerplate_by_site(
    page_hashes: DataFrame, page_counts: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per site that has boilerplate, with those lines' hashes bucketed in the `drawers` map.

    Row size is bounded regardless of site size: a row holds fewer than `1 / max_ratio` times as many
    lines as the site's average page.
    """
    exploded = page_hashes.select(
        "site", F.explode(F.array_distinct("keys")).alias("line")
    )
    non_blank = exploded.filter(F.col("line") != _hash_line(F.lit("")))
    repeated = aggregate(non_blank, ["site", "line"], n_holders="count(*)").filter(
        F.col("n_holders") >= min_pages
    )
    with_page_counts = skew_aware_left_join(
        repeated, page_counts, "site", "n_pages", "line"
    )
    frequent = with_page_counts.filter(
        F.col("n_holders") / F.col("n_pages") > max_ratio
    )
    bucketed = frequent.withColumn("drawer", F.pmod("line", F.lit(_N_HASH_BUCKETS)))
    buckets = aggregate(
        bucketed, ["site", "n_pages", "drawer"], lines="collect_list(line)"
    )
    return aggregate(
        buckets,
        ["site", "n_pages"],
        n_lines="sum(size(lines))",
        drawers="map_from_entries(collect_list(struct(drawer, lines)))",
    )
