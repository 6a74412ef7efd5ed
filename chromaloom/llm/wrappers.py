"""Wrapper induction: infer a union-free regular expression for a site's pages (Crescenzi et al. 2001).

The first page is the initial wrapper. Each further page, or another wrapper, is aligned with it, and
every mismatch generalises the wrapper:

- mismatched texts become a slot, and mismatched class names at the same position become a wildcard;
- mismatched tags become a repeated group if the extra nodes repeat the preceding ones;
- any other mismatched tags become optional.

Nodes are never pruned, however rare they are and however large the wrapper grows.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice
from operator import attrgetter

from chromaloom.llm.html_tokens import ROOT, TEXT, Node

# Number of samples merged sequentially in each batch.
_RUN = 256

_SERIALIZED_FIELDS = (
    "tag",
    "label",
    "furniture",
    "wildcard",
    "count",
    "chars",
    "link_chars",
    "digest",
    "optional",
)


def generalise(wrapper: Node, sample: Node) -> Node:
    """Update `wrapper` in place to also match `sample`, taking ownership of the sample's nodes.

    Uses an explicit stack, so tree depth is not bound by the recursion limit.
    """
    stack = [_align(wrapper, sample)]
    while stack:
        if (pair := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(_align(*pair))
    return wrapper


def _align(wrapper: Node, sample: Node) -> Iterator[tuple[Node, Node]]:
    """Generalise one tree level. The caller must generalise each yielded pair before resuming the generator."""
    wrapper.count += sample.count
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.optional |= sample.optional
    wrapper.repeats_from |= sample.repeats_from
    if wrapper.digest != sample.digest:
        wrapper.digest = None

    wrapper_nodes = wrapper.children
    sample_nodes = sample.children
    if _get_labels(wrapper_nodes) == _get_labels(sample_nodes):
        yield from zip(wrapper_nodes, sample_nodes)
        return
    _assign_wildcard_labels(wrapper_nodes, sample_nodes)
    mismatched = _find_mismatched_labels(wrapper_nodes, sample_nodes)
    wrapper_nodes, sample_nodes = (
        yield from _merge_tandem_repeats(wrapper_nodes, mismatched)
    ), (yield from _merge_tandem_repeats(sample_nodes, mismatched))
    wrapper.children = []
    for wrapper_index, sample_index in _align_labels(
        _get_labels(wrapper_nodes), _get_labels(sample_nodes)
    ):
        node = (
            sample_nodes[sample_index]
            if wrapper_index is None
            else wrapper_nodes[wrapper_index]
        )
        if wrapper_index is None or sample_index is None:
            node.optional = True
        else:
            yield node, sample_nodes[sample_index]
        wrapper.children.append(node)


def _assign_wildcard_labels(
    wrapper_nodes: Sequence[Node], sample_nodes: Sequence[Node]
) -> None:
    """Assign a wildcard label to elements that follow the same label on both sides and differ only in class names."""
    shared_labels = set(_get_labels(wrapper_nodes)) & set(_get_labels(sample_nodes))

    def group_unmatched(nodes: Sequence[Node]) -> dict[tuple, dict[str, list[Node]]]:
        groups, last_shared_label = {}, None
        for node in nodes:
            if node.label in shared_labels:
                last_shared_label = node.label
            elif node.wildcard:
                groups.setdefault((last_shared_label, node.wildcard), {}).setdefault(
                    node.label, []
                ).append(node)
        return groups

    wrapper_unmatched = group_unmatched(wrapper_nodes)
    for key, sample_groups in group_unmatched(sample_nodes).items():
        for wrapper_group, sample_group in zip(
            wrapper_unmatched.get(key, {}).values(), sample_groups.values()
        ):
            for node in (*wrapper_group, *sample_group):
                node.label = node.wildcard


def fold(samples: Iterable[Node]) -> Node:
    """Merge one or more samples into a single wrapper.

    Batches of samples are merged pairwise (a tree reduce), which avoids aligning every page with
    an ever-growing wrapper.
    """
    samples = iter(samples)
    partial_wrappers: list[Node] = []
    for batch_number, first in enumerate(samples, start=1):
        wrapper = reduce(generalise, islice(samples, _RUN - 1), first)
        while len(partial_wrappers) >= batch_number.bit_count():
            wrapper = generalise(partial_wrappers.pop(), wrapper)
        partial_wrappers.append(wrapper)
    return reduce(generalise, partial_wrappers)


def places_by_label(wrapper: Node) -> dict[str, list[int]]:
    """Map each label to the positions of the children with that label."""
    positions: dict[str, list[int]] = {}
    for position, child in enumerate(wrapper.children):
        positions.setdefault(child.label, []).append(position)
    return positions


def match(
    wrapper: Node,
    element: Node,
    places_of: Callable[[Node], dict[str, list[int]]] = places_by_label,
) -> list[Node]:
    """Return the matching wrapper node for each child of `element`, or the child itself if there is none.

    A child is relabelled in place if the wrapper has only its wildcard label. With a cached
    `places_of`, wrapper nodes that occur only on other pages add no cost.
    """
    children = element.children
    if len(wrapper.children) == len(children) and _get_labels(
        wrapper.children
    ) == _get_labels(children):
        return wrapper.children
    label_positions = places_of(wrapper)
    for child in children:
        if child.label not in label_positions and child.wildcard in label_positions:
            child.label = child.wildcard
    positions = sorted(
        chain.from_iterable(
            label_positions.get(label, ()) for label in set(_get_labels(children))
        )
    )
    candidates = [wrapper.children[position] for position in positions]
    by_label = {node.label: node for node in candidates}
    matches = [by_label.get(child.label, child) for child in children]
    columns, _ = _collapse_tandem_repeats(
        _get_labels(children), _find_mismatched_labels(candidates, children)
    )
    for candidate_index, column_index in _align_labels(
        _get_labels(candidates),
        [children[column[0]].label for column in columns],
        positions,
    ):
        if candidate_index is not None and column_index is not None:
            for index in columns[column_index]:
                matches[index] = candidates[candidate_index]
    return matches


def _get_labels(nodes: Sequence[Node]) -> list[str]:
    return [node.label for node in nodes]


def _find_mismatched_labels(
    wrapper_nodes: Sequence[Node], sample_nodes: Sequence[Node]
) -> set[str]:
    """Return the labels whose counts differ between the two sides, or that are already marked as repeating."""
    wrapper_counts = Counter(_get_labels(wrapper_nodes))
    sample_counts = Counter(_get_labels(sample_nodes))
    repeating = {
        node.label for node in (*wrapper_nodes, *sample_nodes) if node.repeats_from
    }
    return repeating | {
        label
        for label in wrapper_counts | sample_counts
        if wrapper_counts[label] != sample_counts[label]
    }


def _collapse_tandem_repeats(
    labels: Sequence[str], mismatched: set[str]
) -> tuple[list[list[int]], list[tuple[int, str]]]:
    """Collapse each tandem repeat that contains a mismatched label into its first copy.

    Returns the input indices at each output position, and each collapsed group's last index and first label.
    """
    collapsed: list[str] = []
    columns: list[list[int]] = []
    groups = []
    # Positions of the mismatched labels in `collapsed`, overall and by label.
    mismatch_positions: list[int] = []
    label_positions: dict[str, list[int]] = defaultdict(list)
    for index, label in enumerate(labels):
        if label in mismatched:
            mismatch_positions.append(len(collapsed))
            label_positions[label].append(len(collapsed))
        collapsed.append(label)
        columns.append([index])
        # A repeat's second copy contains the last mismatched label, and its first copy an earlier occurrence of it.
        for earlier_position in (
            reversed(label_positions[collapsed[mismatch_positions[-1]]])
            if mismatch_positions
            else ()
        ):
            period = mismatch_positions[-1] - earlier_position
            if 2 * period > len(collapsed):
                break
            is_candidate = (
                period >= len(collapsed) - mismatch_positions[-1]
                and label == collapsed[-1 - period]
            )
            if is_candidate and collapsed[-period:] == collapsed[-2 * period : -period]:
                for first, second in zip(
                    columns[-2 * period : -period], columns[-period:]
                ):
                    first.extend(second)
                groups.append((index, collapsed[-period]))
                while mismatch_positions[-1] >= len(collapsed) - period:
                    label_positions[collapsed[mismatch_positions.pop()]].pop()
                del collapsed[-period:], columns[-period:]
                break
    return columns, groups


def _merge_tandem_repeats(
    nodes: Sequence[Node], mismatched: set[str]
) -> Generator[tuple[Node, Node], None, list[Node]]:
    columns, groups = _collapse_tandem_repeats(_get_labels(nodes), mismatched)
    for last_index, first_label in groups:
        nodes[last_index].repeats_from |= {first_label}
    yield from (
        (nodes[first], nodes[index]) for first, *rest in columns for index in rest
    )
    return [nodes[column[0]] for column in columns]


def _align_labels(
    left: Sequence[str], right: Sequence[str], left_positions: Sequence[int] = ()
) -> Iterator[tuple[int | None, int | None]]:
    """Greedily align two label sequences. On a mismatch, advance the side that reaches a match sooner.

    If `left` is a subsequence of a longer sequence, `left_positions` gives its labels' original positions.
    """
    positions = left_positions or range(len(left)), range(len(right))
    lookahead: list[dict[str, deque[int]]] = [defaultdict(deque), defaultdict(deque)]
    for indices_by_label, labels in zip(lookahead, (left, right)):
        for index, label in enumerate(labels):
            indices_by_label[label].append(index)

    def distance_to_next(side: int, label: str, start: int) -> float:
        indices = lookahead[side][label]
        while indices and indices[0] < start:
            indices.popleft()
        return (
            positions[side][indices[0]] - positions[side][start]
            if indices
            else float("inf")
        )

    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
        elif j == len(right) or (
            i < len(left)
            and distance_to_next(0, right[j], i) < distance_to_next(1, left[i], j)
        ):
            yield i, None
            i += 1
        else:
            yield None, j
            j += 1


def walk(node: Node) -> Iterator[Node]:
    """Yield the node and all its descendants, depth first."""
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack.extend(node.children)


def to_json(wrapper: Node) -> str:
    """Serialize the wrapper as a flat post-order list of nodes, so deep trees do not hit the recursion limit."""
    nodes = reversed(list(walk(wrapper)))
    records = [
        [
            len(node.children),
            sorted(node.repeats_from),
            *attrgetter(*_SERIALIZED_FIELDS)(node),
        ]
        for node in nodes
    ]
    return json.dumps(records, separators=(",", ":"))


def from_json(text: str) -> Node:
    stack: list[Node] = []
    for n_children, repeats_from, *values in json.loads(text):
        children = [stack.pop() for _ in range(n_children)][::-1]
        stack.append(
            Node(
                children=children,
                repeats_from=frozenset(repeats_from),
                **dict(zip(_SERIALIZED_FIELDS, values)),
            )
        )
    return stack[0]


def format_wrapper(wrapper: Node) -> str:
    """Render a wrapper as a readable pattern, such as `<h1>#slot</h1>(<p>#slot</p>)+(<aside>#fixed</aside>)?`."""
    rendered: dict[Node, str] = {}
    for node in reversed(list(walk(wrapper))):
        parts = [
            f"({rendered.pop(child)})?" if child.optional else rendered.pop(child)
            for child in node.children
        ]
        for last, child in enumerate(node.children):
            for label in child.repeats_from:
                first = next(
                    (i for i in range(last, -1, -1) if node.children[i].label == label),
                    last,
                )
                parts[first] = f"({parts[first]}"
                parts[last] += ")+"
        special_cases = {
            TEXT: "#slot" if node.digest is None else "#fixed",
            ROOT: "".join(parts),
        }
        rendered[node] = special_cases.get(
            node.tag, f"<{node.tag}>{''.join(parts)}</{node.tag}>"
        )
    return rendered[wrapper]
