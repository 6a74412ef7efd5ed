"""Parse HTML into a well-nested stream of block tags and text.

Scripts, styles and comments are dropped, inline tags are flattened into the surrounding text, and missing
end tags are inserted. An element's tokens are grouped in a `Node`, because an optional or
repeated part of a page never begins inside one element and ends in another.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
ROOT = "#page"
# A block whose text makes up most of the page title is also treated as a headline.
HEADLINE = "h1"

# Groups of HTML elements.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_INLINE_VOID_TAGS = frozenset(["img", "source", "wbr"])
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param track".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg video".split()
)
# The open elements that each start tag implicitly closes. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Words that may accompany boilerplate words and only describe an element's position or structure.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container content inner item left links list main media page post "
    "posts reader right section site slot top user wrap wrapper".split()
)
# Words that mark an advert even on an inline element.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored".split()
)

# Unterminated markup extends to the end of the page, as in a browser. This also keeps the scan linear.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_ATTRIBUTE_PREFILTER = re.compile("class|hidden|style", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# No code point has this many digits, and the longest references exceed Python's int conversion limit.
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """An element or text node of a single page or, in a wrapper, merged from all aligned pages."""

    tag: str
    # Only nodes with the same label are aligned.
    label: str
    children: list[Node] = field(default_factory=list)
    # Whether the markup identifies the node as boilerplate, such as a menu, advert or comment.
    furniture: bool = False
    # Fallback label, used if the class name varies from page to page.
    wildcard: str = ""

    # Learned by the wrapper. `digest` becomes None once two texts differ, which makes the node a slot.
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    optional: bool = False
    # The label of the first node of each repeated group that ends here.
    repeats_from: frozenset[str] = frozenset()

    # Set only on page nodes: the text, and whether an element contains the HEADLINE, <article> or <main>.
    text: str = ""
    landmarks: frozenset[str] = frozenset()
    # The name is ambiguous: either boilerplate or a section topic, like `related-work`. Resolved by the wrapper.
    doubtful: bool = False


def parse(html: str) -> Node:
    """Parse a page into a tree of blocks. Accepts any string."""
    builder = _TreeBuilder()
    position = 0
    for token in _MARKUP.finditer(html):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position = token.end()
        if token[3]:
            builder.add_tag(token[3].lower(), bool(token[2]), token[4])
        elif token[1] and token[1].lower() == "title" and not builder.title:
            builder.title = " ".join(
                unescape(token[0].partition(">")[2].rpartition("<")[0]).split()
            )
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self.title = ""
        self._open = [Node(ROOT, ROOT)]
        self._pieces: list[str] = []
        self._link_chars = 0
        # Stack depth at which the current link started, or 0 outside a link.
        self._link_depth = 0
        self._suspects: set[Node] = set()
        self._n_open: Counter[str] = Counter()
        # State while skipping an inline advert: its tag, the stack depth at its start, and that tag's nesting level.
        self._muted_tag = ""
        self._muted_depth = 0
        self._muted_nesting = 0

    def add_text(self, raw_text: str) -> None:
        if self._muted_nesting:
            return
        self._pieces.append(text := unescape(_OVERLONG_NUMBER.sub("\ufffd", raw_text)))
        if self._link_depth:
            self._link_chars += len(text.strip())

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            self._link_depth = (
                len(self._open)
                if not is_closing and "href" in attributes.lower()
                else 0
            )
        if tag in _INLINE_TAGS:
            self._add_inline(tag, is_closing, attributes)
        elif tag in _VOID_TAGS:
            self._pieces.append(" ")
        elif is_closing:
            self._end_text()
            while self._n_open[tag] and self._close().tag != tag:
                pass
        else:
            self._end_text()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
            if not attributes.endswith("/"):
                self._start(tag, attributes)

    def finish(self) -> Node:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        root = self._open[0]
        self._settle(root)
        return root

    def _add_inline(self, tag: str, is_closing: bool, attributes: str) -> None:
        """Flatten an inline element into its block, or skip its text if it is an advert or hidden."""
        if tag in _INLINE_VOID_TAGS or attributes.endswith("/"):
            return
        if self._muted_nesting:
            self._muted_nesting += (tag == self._muted_tag) * (-1 if is_closing else 1)
        elif not is_closing and _ATTRIBUTE_PREFILTER.search(attributes):
            attr_values = _values(attributes)
            if _is_hidden(attr_values) or not _ADVERT_WORDS.isdisjoint(
                _split_identifier(attr_values.get("class", ""))
            ):
                self._muted_tag, self._muted_depth, self._muted_nesting = (
                    tag,
                    len(self._open),
                    1,
                )

    def _start(self, tag: str, attributes: str) -> None:
        node = Node(tag, tag)
        if tag in (HEADLINE, "article", "main"):
            node.landmarks = frozenset([tag])
        if tag == "form":
            self._suspects.add(node)
        if attributes:
            attr_values = _values(attributes)
            # Ignore a heading's id, which tends to repeat its text.
            name_attrs = (
                ("class", "role") if tag in HEADINGS else ("class", "id", "role")
            )
            names = " ".join(attr_values.get(name, "") for name in name_attrs).split()
            # Exclude digits from the label, since they are usually page or post numbers.
            if names and (words := _WORD.findall(names[0])):
                node.label = f"{tag}.{'-'.join(words)}"
            if boilerplate_names := [
                words
                for words in map(_split_identifier, names)
                if words & _BOILERPLATE_WORDS
            ]:
                self._suspects.add(node)
                node.doubtful = tag != "form" and all(
                    words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
                    for words in boilerplate_names
                )
            node.furniture = _is_hidden(attr_values)
        self._n_open[tag] += 1
        self._open[-1].children.append(node)
        self._open.append(node)

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = Node(
                TEXT, TEXT, text=text, chars=len(text), digest=zlib.crc32(text.encode())
            )
            node.link_chars = min(self._link_chars, len(text))
            self._open[-1].children.append(node)
            self._open[-1].chars += len(text)
            if (
                2 * len(text) > len(self.title)
                and text in self.title
                and not node.link_chars
            ):
                self._open[-1].landmarks |= {HEADLINE}
        self._pieces, self._link_chars = [], 0

    def _close(self) -> Node:
        node = self._open.pop()
        self._n_open[node.tag] -= 1
        self._open[-1].chars += node.chars
        self._open[-1].landmarks |= node.landmarks
        if self._link_depth > len(self._open):
            self._link_depth = 0
        if self._muted_depth > len(self._open):
            self._muted_nesting = 0
        # Distinguish unnamed containers, and those whose names vary, by the tag of their first child.
        child_suffix = f">{node.children[0].tag}" if node.children else ""
        if node.label != node.tag:
            node.wildcard = f"{node.tag}.*{child_suffix}"
        elif node.tag in ("div", "td"):
            node.label += child_suffix
        node.doubtful &= child_suffix[1:] in HEADINGS | {"header"}
        return node

    def _settle(self, root: Node) -> None:
        """Flag boilerplate nodes and discard the landmarks that come from them."""
        stack, visited = [(root, False)], []
        while stack:
            node, in_article = stack.pop()
            visited.append(
                (
                    node,
                    [
                        landmark
                        for child in node.children
                        for landmark in child.landmarks
                    ],
                )
            )
            for child in node.children:
                if child.tag in _BOILERPLATE_TAGS:
                    child.furniture |= not (
                        child.tag == "header"
                        and _is_content_header(child, node, in_article)
                    )
                elif child in self._suspects and not child.doubtful:
                    child.furniture |= not self._wraps_the_content(child, in_article)
                if child.furniture:
                    child.label, child.landmarks = f"{child.label}!", frozenset()
                    child.wildcard = child.wildcard and f"{child.wildcard}!"
                elif child.children:
                    stack.append((child, in_article or child.tag == "article"))
        for node, inherited in reversed(visited):
            if inherited:
                remaining = (child.landmarks for child in node.children)
                node.landmarks = node.landmarks.difference(inherited).union(*remaining)
                node.landmarks |= {node.tag} & {"article", "main"}

    def _wraps_the_content(self, node: Node, in_article: bool) -> bool:
        """Return whether a node wraps the main content despite a boilerplate-like name, such as `with-sidebar`."""
        page = self._open[0]
        if HEADLINE in node.landmarks and (in_article or "article" in node.landmarks):
            return True
        if (
            HEADLINE in node.landmarks
            or node.tag == "article"
            and HEADLINE not in page.landmarks
        ):
            return "main" in node.landmarks or node.chars > 0.5 * page.chars
        return (
            "main" in node.landmarks
            or not page.landmarks
            and node.chars > 0.9 * page.chars
        )


def _is_content_header(header: Node, parent: Node, in_article: bool) -> bool:
    """Return whether a <header> contains the heading of an article or section, rather than that of the site."""
    has_heading = HEADLINE in header.landmarks or any(
        child.tag in HEADINGS for child in header.children
    )
    return has_heading and (in_article or parent.tag == "section")


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _split_identifier(name: str) -> set[str]:
    return {word.lower() for word in _WORD.findall(name)}


def _is_hidden(attr_values: dict[str, str]) -> bool:
    return "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
