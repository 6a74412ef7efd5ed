"""Main-text extraction that uses a site's wrapper (its induced template) to find the article's slots."""

from __future__ import annotations

from collections import ChainMap, Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial

from chromaloom.llm.html_tokens import HEADINGS, HEADLINE, TEXT, Node
from chromaloom.llm.wrappers import match, places_by_label, walk

# Elements that are part of the prose rather than containers around it.
_PROSE_TAGS = HEADINGS | {TEXT, "p", "ul", "ol", "dl", "blockquote", "pre", "figure"}
# A container is selected as the article if it has over this many times the content of the runner-up.
_DOMINANCE_RATIO = 1.5
# Multiplier applied in that comparison to the container that holds the headline.
_HEADLINE_WEIGHT = 3
# A slot whose link density exceeds this share of its characters is a menu.
_MENU_LINK_SHARE = 0.8
# Static text keeps a small weight, so that a site whose pages are all duplicates still yields an article.
_STATIC_TEXT_WEIGHT = 0.1
# These can be article content even when identical on every page, e.g. an "Ingredients" heading or table labels.
_TEXT_BLOCK_TAGS = HEADINGS | {
    "p",
    "li",
    "dt",
    "dd",
    "th",
    "td",
    "caption",
    "figcaption",
    "blockquote",
    "pre",
}
# Maximum average length of a comment's byline (author name or date).
_MAX_BYLINE_CHARS = 40
# A repeated record containing one of these is a section, table or listing of the article, not a comment.
_EDITORIAL_TAGS = HEADINGS | {"section", "table", "tr", "dl", "figure", "pre"}


class MainTextExtractor:
    """Extracts the main text of pages using the site-wide statistics in a wrapper.

    The article is the innermost container that holds most of the variable, non-link text across
    the site. Within it, boilerplate, menus, static template notices and reader comments after the
    last paragraph are excluded.
    """

    def __init__(self, wrapper: Node) -> None:
        self._wrapper = wrapper
        self._match = partial(match, places_of=cache(places_by_label))
        # Scores of wrapper nodes are cached permanently; those of page nodes are cleared for each page.
        self._known: ChainMap[Node, tuple[float, int]] = ChainMap()
        self._measure(wrapper)
        self._known = self._known.new_child()
        self._threads = set(self._find_threads())
        self._are_copies = not any(
            node.optional or node.tag == TEXT and node.digest is None
            for node in walk(wrapper)
        )

    def main_text(self, page: Node) -> str:
        self._known.maps[0].clear()
        container, wrapper_node = page, self._wrapper
        while inner := self._step_inside(container, wrapper_node):
            container, wrapper_node = inner
        # If most of the article's text is static, the pages are duplicates rather than instances of a template.
        content, static = self._measure(wrapper_node)
        blocks = list(
            self._blocks(
                container, self._without_replies(self._parts(container, wrapper_node))
            )
        )
        if static < content:
            blocks = self._without_notices(blocks)
        elif not (self._are_copies or container.landmarks) and all(
            self._is_fixed(slot) for _, slot, _ in blocks
        ):
            return ""
        return " ".join(text for _, _, text in blocks)

    def _parts(self, container: Node, wrapper_node: Node) -> list[tuple[Node, Node]]:
        """Pair each child of a container with its wrapper node.

        Ambiguous (`doubtful`) children are flagged as boilerplate (`furniture`) unless they contain prose.
        """
        pairs = list(zip(container.children, self._match(wrapper_node, container)))
        for child, node in pairs:
            if child.doubtful:
                prose_scores = [
                    self._measure(subnode)
                    for subnode in node.children
                    if subnode.tag in _PROSE_TAGS - HEADINGS
                ]
                child.furniture |= (
                    sum(content - static for content, static in prose_scores) <= 0
                    and not self._are_copies
                )
                child.furniture |= not any(content for content, _ in prose_scores)
        return pairs

    def _is_fixed(self, slot: Node) -> bool:
        """Return whether the slot is static, i.e. has the same text on most pages."""
        return slot.digest is not None and slot.count > max(1, self._wrapper.count / 2)

    def _measure(self, node: Node) -> tuple[float, int]:
        """Return a subtree's content score and static character count, summed over all its occurrences.

        A list of records, such as comments or teasers, scores only as much as a single record.
        """
        if node not in self._known:
            for descendant in reversed(list(walk(node))):
                self._known[descendant] = self._add_up(descendant)
        return self._known[node]

    def _add_up(self, node: Node) -> tuple[float, int]:
        if node.tag == TEXT:
            non_link_chars = node.chars - node.link_chars
            return (
                (non_link_chars * _STATIC_TEXT_WEIGHT, non_link_chars)
                if self._is_fixed(node)
                else (non_link_chars, 0)
            )
        record_counts: Counter[str] = Counter()
        for child in node.children:
            if child.tag not in _PROSE_TAGS and len(child.children) > 1:
                record_counts[child.label] += child.count / node.count
        scores = [
            (*self._measure(child), record_counts[child.label])
            for child in node.children
            if not child.furniture
        ]
        return sum(content / max(n, 1) for content, _, n in scores), sum(
            static for _, static, _ in scores
        )

    def _step_inside(
        self, container: Node, wrapper_node: Node
    ) -> tuple[Node, Node] | None:
        """Return the child that contains the whole article and its wrapper node, or None if there is none."""
        if container.tag == "article":
            return None
        candidates = {
            child: node
            for child, node in self._parts(container, wrapper_node)
            if not child.furniture
        }
        scores = {child: self._measure(node) for child, node in candidates.items()}
        variable = [
            child for child, (content, static) in scores.items() if static <= content
        ]
        with_headline = [child for child in variable if HEADLINE in child.landmarks]
        with_landmark = [
            child
            for child in with_headline or candidates
            if child.landmarks & {"article", "main"}
        ]
        if len(with_landmark) == 1:
            return with_landmark[0], candidates[with_landmark[0]]

        weights = {
            child: content / candidates[child].count
            for child, (content, _) in scores.items()
        }
        weights |= {child: _HEADLINE_WEIGHT * weights[child] for child in with_headline}
        best, *others = sorted(weights, key=weights.get, reverse=True) or [None]
        if best is None or best.tag in _PROSE_TAGS or candidates[best].repeats_from:
            return None
        if others and weights[best] <= _DOMINANCE_RATIO * weights[others[0]]:
            return None
        # Unless the best child has the headline, prose siblings and siblings with its label are part of the article too.
        siblings = (
            other
            for other in variable
            if other is not best and weights[other] and other.tag != TEXT
        )
        if best not in with_headline and (
            with_headline
            or any(
                other.tag in _PROSE_TAGS or other.label == best.label
                for other in siblings
            )
        ):
            return None
        return best, candidates[best]

    def _without_replies(
        self, pairs: list[tuple[Node, Node]]
    ) -> list[tuple[Node, Node]]:
        """Drop trailing comment threads, and the heading above them, from the article container's children.

        Records are treated as article content if more text follows them, or if no headline and text precede them.
        """
        if self._threads.isdisjoint(node for _, node in pairs):
            return pairs

        def is_body(child: Node, node: Node) -> bool:
            content, static = self._measure(node)
            return content > static and not (
                child.furniture or child.tag in HEADINGS or node in self._threads
            )

        body_end = max(
            (i + 1 for i, pair in enumerate(pairs) if is_body(*pair)), default=0
        )
        thread_start = next(
            (i for i in range(body_end, len(pairs)) if pairs[i][1] in self._threads),
            None,
        )
        if thread_start is None or not any(
            HEADLINE in child.landmarks for child, _ in pairs[:body_end]
        ):
            return pairs
        return pairs[
            : (
                thread_start - 1
                if pairs[thread_start - 1][0].tag in HEADINGS
                else thread_start
            )
        ]

    def _blocks(
        self, container: Node, pairs: Iterable[tuple[Node, Node]]
    ) -> Iterator[tuple[Node, Node, str]]:
        """Yield (element, slot, text) for each text block in document order, skipping boilerplate and menus."""
        stack = [(container, *pair) for pair in pairs][::-1]
        while stack:
            element, child, node = stack.pop()
            if child.tag != TEXT:
                stack += (
                    []
                    if child.furniture
                    else [(child, *pair) for pair in reversed(self._parts(child, node))]
                )
            elif (
                element.tag in _PROSE_TAGS
                or node.link_chars <= _MENU_LINK_SHARE * node.chars
            ):
                yield element, node, child.text

    def _without_notices(
        self, blocks: list[tuple[Node, Node, str]]
    ) -> list[tuple[Node, Node, str]]:
        """Drop static text, except text blocks that precede variable text or share a label with a variable block."""
        variable_indices = [
            i for i, (_, slot, _) in enumerate(blocks) if not self._is_fixed(slot)
        ]
        last_variable = max(variable_indices, default=0)
        variable_labels = {blocks[i][0].label for i in variable_indices}
        return [
            (element, slot, text)
            for i, (element, slot, text) in enumerate(blocks)
            if not self._is_fixed(slot)
            or element.tag in _TEXT_BLOCK_TAGS
            and (i < last_variable or element.label in variable_labels)
        ]

    def _find_threads(self) -> Iterator[Node]:
        """Yield comments (repeated records with a byline) and the containers that have no other content."""
        for container in walk(self._wrapper):
            label_counts = Counter(child.label for child in container.children)
            repeated = (
                child
                for child in container.children
                if child.repeats_from or label_counts[child.label] > 1
            )
            comments = set(filter(self._is_signed, repeated))
            yield from comments
            if comments and all(
                child in comments or child.furniture or child.tag in HEADINGS
                for child in container.children
            ):
                yield container

    def _is_signed(self, record: Node) -> bool:
        """Return whether every occurrence of a record has a byline: a short variable slot next to a much longer one.

        A short paragraph counts as a byline only in optional records, which some pages lack.
        """
        if record.tag in _PROSE_TAGS or not _EDITORIAL_TAGS.isdisjoint(
            node.tag for node in walk(record)
        ):
            return False
        text_slots = [
            (parent, node)
            for parent in walk(record)
            for node in parent.children
            if node.tag == TEXT
        ]
        avg_lengths = {
            (parent, slot): slot.chars / slot.count
            for parent, slot in text_slots
            if not self._is_fixed(slot)
        }
        max_length = min(_MAX_BYLINE_CHARS, max(avg_lengths.values(), default=0) / 3)
        short_slots = (
            pair for pair, length in avg_lengths.items() if length <= max_length
        )
        return any(
            slot.count >= record.count and (record.optional or parent.tag != "p")
            for parent, slot in short_slots
        )
