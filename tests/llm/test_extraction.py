"""Test wrapper inference and main-text extraction on synthetic sites."""

import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chromaloom.llm import frames, wrappers
from chromaloom.llm.extraction import extract_main_text, infer_wrappers
from chromaloom.llm.html_tokens import parse
from chromaloom.llm.main_text import MainTextExtractor
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import rows

SCHEMA = "page_id long, url string, html string"


def induce_wrapper(*pages):
    return wrappers.from_json(
        wrappers.to_json(reduce(wrappers.generalise, map(parse, pages)))
    )


def extract_main_texts(*pages):
    extractor = MainTextExtractor(induce_wrapper(*pages))
    return [extractor.main_text(parse(page)) for page in pages]


def make_non_semantic_page(rng):
    """Return the HTML and expected article text of a page with no semantic markup."""
    title = random_text(rng, 4)
    paragraphs = [
        random_text(rng, rng.randrange(10, 60)) for _ in range(rng.randrange(1, 5))
    ]
    links = "".join(
        f"<li><a href='/{i}'>{random_text(rng, 6)}</a>"
        for i in range(rng.randrange(2, 30))
    )
    advert = f"<div class=k>{random_text(rng, 8)}</div>" * rng.randrange(2)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    replies = [
        f"<div><div>{random_text(rng, 1)}</div>{random_text(rng, 30)}</div>"
        for _ in range(rng.randrange(12))
    ]
    page = f"""<title>{title} - Site</title><div class=m><ul>{links}</ul></div>{advert}
        <div class=w><div class=x{rng.randrange(99)}><h2>{title}</h2>{body}<div class=s>Tell a friend</div></div>
        <div class=v>{"".join(replies)}</div><div class=y>{random_text(rng, 9)}</div></div>
        <div class=z>{"The same long terms on every page. " * 60}</div>"""
    return page, " ".join([title, *paragraphs])


def test_mismatches_become_slots_optional_parts_and_repeated_groups():
    entry = "<dt>{}</dt><dd>in stock</dd>"
    pages = [
        f"<h1>Shop</h1><dl>{entry.format('tea')}</dl>",
        f"<h1>Shop</h1><p>Sale</p><dl>{''.join(map(entry.format, 'abc'))}</dl>",
        f"<h1>Shop</h1><dl>{''.join(map(entry.format, 'de'))}</dl>",
    ]
    pattern = "<h1>#fixed</h1>(<p>#fixed</p>)?<dl>(<dt>#slot</dt><dd>#fixed</dd>)+</dl>"
    assert (
        wrappers.format_wrapper(induce_wrapper(*pages))
        == wrappers.format_wrapper(induce_wrapper(*pages[::-1]))
        == pattern
    )


def test_non_semantic_boilerplate_removal_requires_multi_page_wrapper():
    rng = random.Random(13)
    pages, articles = zip(*(make_non_semantic_page(rng) for _ in range(12)))
    assert extract_main_texts(*pages) == list(articles)
    assert extract_main_texts(pages[0]) != [articles[0]]


def make_site_with_records(record_template, container_template, min_records=0):
    """Yield (HTML, text without records, text with records) for articles ending in word-and-sentence records."""
    rng = random.Random(15)
    for n_records in range(min_records, 9):
        title = random_text(rng, 4)
        body = random_text(rng, 80)
        records = [
            (random_text(rng, 1), random_text(rng, 25)) for _ in range(n_records)
        ]
        records_html = (
            container_template.format(
                "".join(record_template.format(*fields) for fields in records),
                n_records,
            )
            if records
            else ""
        )
        text_parts = [title, body, *(field for fields in records for field in fields)]
        yield f"<article><h1>{title}</h1><p>{body}</p>{records_html}</article>", f"{title} {body}", " ".join(
            text_parts
        )


@pytest.mark.parametrize(
    "record, around",
    [
        ("<div><div>{}</div>{}</div>", "{}"),
        ("<div class=k><p>{1}</p><div>{0}</div></div>", "<h3>{1} voices</h3>{0}"),
        ("<li><div>{}</div><p>{}</p><div>Answer</div>", "<ol>{}</ol>"),
        (
            "<div><div>{}</div>{}</div>",
            "<div class=v><h3>{1} voices</h3>{0}<form>Write</form></div>",
        ),
    ],
)
@pytest.mark.parametrize("fewest", [0, 1, 8])
def test_drops_unmarked_comments_at_end_of_article_element(record, around, fewest):
    pages, articles, _ = zip(*make_site_with_records(record, around, fewest))
    assert extract_main_texts(*pages) == list(articles) and extract_main_texts(
        *pages[::-1]
    ) == list(articles[::-1])


@pytest.mark.parametrize(
    "record, around, fewest",
    [
        ("<div><h2>{}</h2><p>{}</p></div>", "{}", 0),
        ("<tr><th>{}<td>{}", "<table>{}</table>", 0),
        ("<li><b>{}</b> {}", "<ul>{}</ul>", 0),
        ("<blockquote><div>{}</div>{}</blockquote>", "{}", 0),
        ("<div><p>{}</p><p>{}</p></div>", "{}", 1),
    ],
)
def test_keeps_sections_tables_lists_blockquotes_and_paragraph_containers(
    record, around, fewest
):
    pages, _, full_texts = zip(*make_site_with_records(record, around, fewest))
    assert extract_main_texts(*pages) == list(full_texts)


def test_keeps_comment_like_records_followed_by_article_text():
    pages, _, full_texts = zip(
        *make_site_with_records("<div><div>{}</div>{}</div>", "{}")
    )
    extended_pages = [
        page.replace("</article>", f"<p>end {i}</p></article>")
        for i, page in enumerate(pages)
    ]
    assert extract_main_texts(*extended_pages) == [
        f"{text} end {i}" for i, text in enumerate(full_texts)
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("just  text &amp; a < b &#233;&nbsp;&euro;", "just text & a < b é €"),
        (
            "<p>un<b>bro</b>ken<br>line<p>next<UL><li>a<li>b</UL>",
            "unbroken line next a b",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<p>&lt;p&gt; stays, &amp;amp; too</p></div></p><p>cut <a href='",
            "<p> stays, &amp; too cut",
        ),
        (
            """<header><h1>Site</h1></header><nav>menu</nav><div id=cookieNotice>ok?</div><main><article>
            <header><h1>Title</h1></header><p>One <a href=x>link</a>.<div class="box ad">buy</div>
            <p><a href=y>Only a link</a><table><tr><td>1<td>2</table><form>join</form><p hidden>no</p>
            <section class=comments><article>first!</article></section></article></main>
            <aside>a sidebar that is much longer than the short article itself is</aside><footer>c</footer>""",
            "Title One link. Only a link 1 2",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>Body</p><div id=sidebar>x</div></div></form>",
            "Title Body",
        ),
        (
            "<div class=q>an advert</div><article><h1></h1><p></article><footer>c</footer>",
            "",
        ),
        (
            "<div class=has-sidebar><h2 id=related-work>Work</h2><p>Body</p></div>",
            "Work Body",
        ),
        (
            f"<ul><li><a href=x>left open</ul><div>text &#{'9' * 5_000};</div>",
            "text \ufffd",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<article>" + "<p>word</p><h2>x</h2>" * 5_000, " ".join(["word x"] * 5_000)),
        (
            "<p>an <ins class=ad>offer <ins>now</ins> only</ins><ins>edited</ins> <i hidden>x</i>line",
            "an edited line",
        ),
        (
            "<p>unclosed <span class=advert>offer<p><span class=comment># code</span>",
            "unclosed # code",
        ),
    ],
    ids=range(13),
)
def test_extracts_text_from_single_and_duplicate_pages(page, text):
    assert (
        extract_main_texts(page) == [text]
        and extract_main_texts(*[page] * 3) == [text] * 3
    )


def make_recipe_pages(n_pages, prefix=""):
    """Return pages whose articles share headings and labels, along with their expected article texts."""
    rng = random.Random(25)
    page_template = """<nav>Home</nav><article><h1>{}</h1><h2>Ingredients</h2><p>{}</p>
        <section><header><h2>Method</h2></header><p>{}</p></section><table><tr><th>Energy<td>{}</table>
        <section id=related-work><h2>Related work</h2><p>{}</p></section>
        <section id=social-impact><h2>Effects</h2><p>{}</p></section>
        <div id=related-reading><h2>See also</h2><ul><li><a href=x>{}</a></ul></div><div>Tell a friend</div>
        <div class=user-comments><h2>Comments</h2><p>{}</p></div></article>"""
    text_template = "{} Ingredients {} Method {} Energy {} Related work {} Effects {}"
    page_fields = [[random_text(rng, 30) for _ in range(8)] for _ in range(n_pages)]
    return [prefix + page_template.format(*fields) for fields in page_fields], [
        text_template.format(*fields) for fields in page_fields
    ]


@pytest.mark.parametrize("n_pages, depth", [(2, 0), (3, 0), (10, 0), (3, 2_000)])
def test_keeps_shared_headings_and_labels_regardless_of_page_count_and_depth(
    n_pages, depth
):
    pages, articles = make_recipe_pages(n_pages, "<div>" * depth)
    assert extract_main_texts(*pages) == articles


def test_link_only_pages_have_no_main_text():
    rng = random.Random(26)
    menus = (
        "".join(f"<li><a href=x>{random_text(rng, 3)}</a>" for _ in range(n))
        for n in (5, 6, 7)
    )
    assert (
        extract_main_texts(
            *(
                f"<div><ul>{menu}</ul></div><div>All rights reserved.</div>"
                for menu in menus
            )
        )
        == [""] * 3
    )


def test_long_records_collapse_into_repeated_group():
    record_template = "".join(f"<f{n}>{{0}}</f{n}>" for n in range(12))
    wrapper = induce_wrapper(
        *("".join(map(record_template.format, range(n))) for n in (3, 40))
    )
    assert wrappers.format_wrapper(wrapper) == f"({record_template.format('#slot')})+"


def test_generated_class_names_do_not_grow_the_wrapper():
    rng = random.Random(27)
    site = [make_non_semantic_page(rng) for _ in range(300)]
    pages = [
        re.sub(
            r"class=(w|x\d+)",
            lambda _: f"class={random_text(rng, 3).replace(' ', '')}",
            page,
        )
        for page, _ in site
    ]
    assert len(list(wrappers.walk(wrappers.fold(map(parse, pages))))) < 40
    assert extract_main_texts(*pages) == [article for _, article in site]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), min_size=2, max_size=2))
def test_wrapper_aligns_pages_after_collapsing_tandem_repeats(pages):
    def collapse_repeats(page):
        collapsed = ""
        for tag in page:
            collapsed += tag
            repeat_lengths = (
                n
                for n in range(1, len(collapsed) // 2 + 1)
                if collapsed[-n:] == collapsed[-2 * n : -n]
            )
            collapsed = collapsed[
                : next(
                    (
                        -n
                        for n in repeat_lengths
                        if mismatched_tags & set(collapsed[-n:])
                    ),
                    None,
                )
            ]
        return collapsed

    mismatched_tags = {
        tag for tag in "abc" if pages[0].count(tag) != pages[1].count(tag)
    }
    nodes = induce_wrapper(
        *("".join(f"<x-{tag}></x-{tag}>" for tag in page) for page in pages)
    ).children
    pattern = "".join(node.tag[-1] + "?" * node.optional for node in nodes)
    assert all(re.fullmatch(pattern, collapse_repeats(page)) for page in pages)
    assert sum(2 - node.optional for node in nodes) == sum(
        len(collapse_repeats(page)) for page in pages
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<p> </p> <div> </div> <li> <h2> <td> </td> <b> x".split())
        ),
        min_size=1,
    )
)
def test_preserves_all_article_words_for_arbitrary_markup(token_lists):
    bodies = [
        [f" w{n}_{i} " if token == "x" else token for i, token in enumerate(tokens)]
        for n, tokens in enumerate(token_lists)
    ]
    actual = extract_main_texts(*(f"<article>{''.join(body)}" for body in bodies))
    assert actual == [
        " ".join(token.strip() for token in body if token[0] == " ") for body in bodies
    ]


@pytest.mark.parametrize("limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_extraction_uses_per_host_wrappers(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(14)
    url_variants = [
        "https://Big.example/a",
        "http://user@big.example:80?q",
        "big.example/b#c",
    ]
    cases = [
        (rng.choice(url_variants), *make_non_semantic_page(rng)) for _ in range(40)
    ]
    cases += [
        ("https://small.example/", "<p>Tell a friend", "Tell a friend"),
        (None, None, ""),
        (None, "x", "x"),
    ]
    page_rows = [(i, *case) for i, case in enumerate(cases)]
    page_rows.append(page_rows[0])
    pages_df = with_conflicting_columns(
        create_local_df(spark, [row[:3] for row in page_rows], SCHEMA).repartition(5)
    )
    assert rows(infer_wrappers(pages_df), "host", "n_pages") == [
        ("", 2),
        ("big.example", 41),
        ("small.example", 1),
    ]
    assert rows(extract_main_text(pages_df)) == sorted(
        (i, url, text) for i, url, _, text in page_rows
    )


@pytest.mark.parametrize("limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_extracts_article_from_template_with_thousands_of_nodes(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(13)
    menus = {
        "select.example": f"<select>{''.join(f'<option>town {i}' for i in range(1_500))}</select>",
        "list.example": f"<ol>{''.join(f'<li><a href=/{i}>town {i}</a>' for i in range(1_500))}</ol>",
        "plain.example": "",
    }
    site = [make_non_semantic_page(rng) for _ in range(12)] * 6
    page_rows = [
        (i, host, page + menu, text)
        for host, menu in menus.items()
        for i, (page, text) in enumerate(site)
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [row[:3] for row in page_rows], SCHEMA).repartition(3)
    )
    assert rows(extract_main_text(pages_df)) == sorted(
        (i, url, text) for i, url, _, text in page_rows
    )


def test_wrapper_keeps_nodes_unique_to_one_page():
    pages = [f"<h1>Shop</h1><part-{i}>text</part-{i}>" for i in range(1_500)]
    wrapper = wrappers.fold(map(parse, pages))
    nodes = set(wrappers.walk(wrapper))
    assert wrapper.count == len(pages) and len(nodes) == 3 + 2 * len(pages)
    assert all(
        nodes.issuperset(wrappers.match(wrapper, parse(page))) for page in pages[::50]
    )


def test_empty_tables_and_unknown_hosts(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert rows(extract_main_text(empty_df)) == []
    pages_df = create_local_df(spark, [(None, "u", "<nav>m</nav><p>t")], SCHEMA)
    assert rows(extract_main_text(pages_df, infer_wrappers(empty_df))) == [
        (None, "u", "t")
    ]
