"""Test boilerplate removal by per-site line frequency on synthetic sites."""

import random
import re
from collections import Counter

import pytest

from chromaloom.llm import frames
from chromaloom.llm.line_dedup import drop_boilerplate_lines
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id long, source string, text string"
MANY_LINES = "\n".join(f"line {number}" for number in range(20_000))
# (site, text, expected text) after dropping lines that appear on more than half of a site's pages.
PAGES = [
    ("a", "menu\nfirst\n\nhalf\nmenu", "first\n\nhalf"),
    ("a", " menu\r\nhalf\n\n", "half\n\n"),
    ("a", "menu", ""),
    ("a", None, None),
    ("b", "menu\nown\nown\nown", "menu\nown\nown\nown"),
    ("b", "", ""),
    ("c", "alone", "alone"),
    (None, f"x\n{MANY_LINES}", "x"),
    (None, f"{MANY_LINES}\nMenu", "Menu"),
]


@pytest.mark.parametrize("limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_drops_only_lines_repeated_within_a_site(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    corpus = with_conflicting_columns(
        create_local_df(spark, [(i, *page[:2]) for i, page in enumerate(PAGES)], SCHEMA)
    )
    cleaned_df = drop_boilerplate_lines(
        corpus, max_ratio=0.5, min_pages=2, count_as="n_dropped_lines"
    )
    dropped_counts = [2, 1, 1, 0, 0, 0, 0, 20_000, 20_000]
    assert cleaned_df.columns == [*corpus.columns, "n_dropped_lines"]
    assert rows(cleaned_df, "doc_id", "text", "site", "n_dropped_lines") == [
        (i, page[2], "extra", n)
        for i, (page, n) in enumerate(zip(PAGES, dropped_counts))
    ]
    assert not re.search(
        "Python|Arrow|Pandas",
        cleaned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_duplicate_rows_count_as_pages_and_rerun_overwrites_count_column(spark):
    corpus = create_local_df(
        spark, [(1, "a", "same")] * 3 + [(None, "a", "other")], SCHEMA
    )
    first_pass_df = drop_boilerplate_lines(corpus, count_as="n")
    assert rows(first_pass_df) == [(None, "a", "other", 0), *[(1, "a", "", 1)] * 3]
    assert rows(drop_boilerplate_lines(first_pass_df, count_as="n")) == [
        (None, "a", "other", 0),
        *[(1, "a", "", 0)] * 3,
    ]


def test_copies_count_once_drops_only_lines_shared_by_distinct_pages(spark):
    texts = [*["menu\narticle"] * 200, "menu\nsecond", "menu\nthird", "", None, None]
    corpus = with_conflicting_columns(
        create_local_df(spark, [(i, "a", text) for i, text in enumerate(texts)], SCHEMA)
    )
    cleaned_df = drop_boilerplate_lines(corpus, copies_count_once=True)
    assert rows(cleaned_df, "doc_id", "text") == list(
        enumerate([*["article"] * 200, "second", "third", "", None, None])
    )


def test_random_sites_match_python_reference(spark):
    rng = random.Random(22)
    line_pool = [
        f"{indent}line {number}" for number in range(60) for indent in ("", " ")
    ] + [""]
    weights = [1 / (1 + rank) for rank in range(len(line_pool))]
    pages = [
        (
            n,
            rng.choice("aaabbc"),
            rng.choices(line_pool, weights, k=rng.randrange(1, 9)),
        )
        for n in range(300)
    ]
    pages_per_site = Counter(site for _, site, _ in pages)
    doc_freqs = Counter(
        (site, line)
        for _, site, lines in pages
        for line in {line.strip() for line in lines}
        if line
    )

    def should_keep(site, line):
        return (
            doc_freqs[site, line.strip()] < 3
            or doc_freqs[site, line.strip()] / pages_per_site[site] <= 0.06
        )

    corpus = create_local_df(
        spark, [(n, site, "\n".join(lines)) for n, site, lines in pages], SCHEMA
    )
    expected = [
        (n, site, "\n".join(line for line in lines if should_keep(site, line)))
        for n, site, lines in pages
    ]
    assert rows(drop_boilerplate_lines(corpus, max_ratio=0.06)) == expected


@pytest.mark.parametrize("once", [False, True])
def test_empty_table(spark, once):
    assert (
        rows(
            drop_boilerplate_lines(
                create_local_df(spark, [], SCHEMA), copies_count_once=once
            )
        )
        == []
    )
