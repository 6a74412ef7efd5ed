"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Both sides are normalized to templates and split into windows, which are joined on their hash. Matches
that place the item at the same offset in the document form an alignment. An alignment counts only if
its slot values map consistently: each item value maps to one document value, and distinct values stay
distinct. Where an item is mostly slots, its windows are extended to include enough literal words.

Boilerplate shared by many items, such as an instruction, identifies none of them and is not searched.
An item with only boilerplate is matched in full. Each document window therefore joins to only a few items.

A Bloom filter of the benchmark's windows is applied during the corpus scan, so only candidate
matches are emitted. It can produce false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chromaloom.llm.batches import (
    blocks,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from chromaloom.llm.frames import (
    matching,
    sanitize_text,
    store,
    select_texts,
    exclude_documents,
)
from chromaloom.llm.templates import WORD_BITS, Template, Tokens
from chromaloom.utils.sql import aggregate, assign, over, union

# The Bloom filter has one 64-bit word per window, clamped to these powers of two (512 KiB to 64 MiB).
_FILTER_ADDRESS_BITS = (16, 23)
_FILTER_SHIFTS = (0, 6, 12, 18)
_ITEM = ["item", "item_id", "reading"]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item."""

    # At least half of a window's elements must be literals. Items with fewer literal tokens match only verbatim.
    window: int = 8
    # Matched windows must cover either this many of the item's tokens or this fraction of them.
    min_tokens: int = 13
    min_share: float = 0.8
    # Items with fewer tokens are treated as common phrases and must match the entire document.
    min_quoted_tokens: int = 3
    # Windows shared by more items than this are treated as boilerplate, such as instructions.
    max_items_per_window: int = 10
    # Minimum ratio of distinct values on either side to distinct substitutions. A one-to-one mapping scores 1.
    min_consistency: float = 0.8
    # Alignments up to this many inserted or deleted elements apart are merged into one passage.
    max_drift: int = 16


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return (doc_id, item_id, matched_tokens, coverage, reparameterised) for each item found in a document.

    `benchmark` has `item_id` and `text`. Items with identical text are reported under their minimum id, as is
    a variant of items that differ only in slot values. `coverage` is relative to the item's searched tokens.
    """
    item_texts = aggregate(
        benchmark.select("item_id", sanitize_text("text").alias("text")),
        ["text"],
        item_id="min(item_id)",
    )
    plain_word_bitmap = _build_plain_word_bitmap(item_texts)
    item_windows = store(
        _filter_common_windows(
            store(_build_item_windows(item_texts, plain_word_bitmap, rule)), rule
        )
    )
    doc_windows = _find_candidate_windows(
        documents, item_windows, plain_word_bitmap, rule
    )
    matches = matching(
        doc_windows,
        item_windows,
        "template",
        "doc_id, position",
        "64 + 8 * (size(item_slots) + size(tokens))",
    )
    valid_matches = matches.filter(
        f"fills_text OR n_searched >= {rule.min_quoted_tokens}"
    )
    alignments = aggregate(
        assign(valid_matches, shift="position - item_position"),
        ["doc_id", *_ITEM, "n_searched", "n_own", "shift"],
        covered="array_distinct(flatten(collect_set(tokens)))",
        filled="filter(array_distinct(flatten(collect_set(arrays_zip(item_slots, slots)))), s -> s.item_slots != 0)",
    )
    n_distinct_expr = "least(size(array_distinct(filled.item_slots)), size(array_distinct(filled.slots)))"
    consistent_alignments = alignments.filter(
        f"{n_distinct_expr} >= {rule.min_consistency} * size(filled)"
    )

    drift_window = over(
        ["doc_id", "item", "reading"],
        "shift",
        f"RANGE BETWEEN CURRENT ROW AND {rule.max_drift} FOLLOWING",
    )
    passages = assign(
        consistent_alignments,
        covered=f"array_distinct(flatten(collect_list(covered) {drift_window}))",
    )
    coverage_predicate = f"{{}} >= least({rule.min_tokens}, {rule.min_share} * {{}})"
    matched_passages = passages.filter(
        coverage_predicate.format("size(covered)", "n_searched")
    )
    best_matches = aggregate(
        matched_passages.filter(
            coverage_predicate.format(
                "size(filter(covered, token -> token >= 0))", "n_own"
            )
        ),
        ["doc_id", "item", "item_id"],
        best="max(struct(size(covered) AS size, reading = 0 AS literal, size(covered) / n_searched AS coverage))",
    )
    return best_matches.selectExpr(
        "doc_id",
        "item_id",
        "best.size AS matched_tokens",
        "best.coverage",
        "NOT best.literal AS reparameterised",
    )


def find_unsearchable_items(benchmark: DataFrame) -> DataFrame:
    """Return the `item_id` of each item that has no tokens and so can never match a document."""

    def select_empty_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            block.filter(Tokens(block["text"]).words.lengths == 0)
            for block in blocks(batches)
        )

    items = benchmark.select("item_id", sanitize_text("text").alias("text"))
    return items.mapInArrow(select_empty_items, items.schema).select("item_id")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match's `find_leaks` columns for every row.

    Matches are ranked by highest coverage, then verbatim first, then most matched tokens, then lowest item id.
    Matching ignores case, punctuation and whitespace. Null and empty texts on either side never match,
    nor do rows with a null id. Long texts are not truncated. Duplicate rows each get the same result.
    Other columns are ignored. With an empty benchmark no document is flagged, and an empty corpus
    gives an empty result.
    """
    match_struct = "struct(item_id, matched_tokens, coverage, reparameterised)"
    leaks_per_document = aggregate(
        find_leaks(documents, benchmark, rule),
        ["doc_id"],
        n_items="count(*)",
        best=f"min_by({match_struct}, struct(-coverage, reparameterised, -matched_tokens, {match_struct}))",
    )
    return (
        documents.select("doc_id")
        .join(leaks_per_document, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.matched_tokens, 0) AS matched_tokens",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the documents that contain no benchmark item, keeping all columns."""
    return exclude_documents(documents, find_leaks(documents, benchmark, rule))


def _build_bitmap(rows: DataFrame, address: str, bits: str, n_words: int) -> np.ndarray:
    bitmasks = aggregate(
        assign(rows, address=address), ["address"], bits=f"bit_or({bits})"
    ).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[bitmasks["address"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _build_plain_word_bitmap(items: DataFrame) -> np.ndarray:
    def hash_plain_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"bit": Tokens(block["text"]).plain_words()})
            for block in blocks(batches)
        )

    return _build_bitmap(
        items.mapInArrow(hash_plain_words, "bit long"),
        "bit >> 6",
        "shiftleft(1L, int(bit & 63))",
        2**WORD_BITS // 64,
    )


def _build_item_windows(
    item_texts: DataFrame, plain_word_bitmap: np.ndarray, rule: LeakRule
) -> DataFrame:
    """Return each item's windows per `reading`, with the `tokens` they cover. `is_whole` marks the full-text window."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for template in Tokens(block["text"]).readings(plain_word_bitmap):
                starts, stops, is_full_text = _select_window_bounds(
                    template, rule.window
                )
                rows = template.rows_of(starts)
                text_starts, token_starts, token_stops = template.first_tokens[
                    [template.offsets[rows], starts, stops]
                ]
                columns = {
                    name: block[name].take(rows) for name in ("item", "item_id")
                } | {
                    "reading": np.full(len(rows), template.reading),
                    "is_whole": is_full_text,
                    "width": stops - starts,
                    "head": template.hashes(
                        starts, np.minimum(stops, starts + rule.window)
                    ).view(np.int64),
                    "tokens": to_list_array(
                        concat_ranges(
                            token_starts - text_starts, token_stops - token_starts
                        ),
                        token_stops - token_starts,
                    ),
                    "opens_with_slot": template.is_slot[starts]
                    & (starts == template.offsets[rows]),
                    "ends_with_slot": template.is_slot[stops - 1]
                    & (stops == template.offsets[rows + 1]),
                }
                yield pa.record_batch(columns | template.describe(starts, stops))

    schema = (
        f"item long, item_id {item_texts.schema['item_id'].dataType.simpleString()}, reading long, is_whole boolean, "
        "width long, head long, tokens array<long>, opens_with_slot boolean, ends_with_slot boolean, "
        "template long, position long, slots array<long>"
    )
    # A slot at an item's boundary may absorb adjacent document words, so its value is set to 0 and not compared.
    is_boundary_slot = (
        "i = 0 AND opens_with_slot OR i = size(slots) - 1 AND ends_with_slot"
    )
    return (
        assign(item_texts, item="xxhash64(text)")
        .mapInArrow(extract_windows, schema)
        .selectExpr(
            *_ITEM,
            *("is_whole", "width", "head", "tokens", "template"),
            "position AS item_position",
            f"transform(slots, (value, i) -> if({is_boundary_slot}, 0L, value)) AS item_slots",
        )
    )


def _select_window_bounds(
    template: Template, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and stops of the windows with enough literals, and a mask of the full-text windows."""
    min_literals = width - width // 2
    literal_positions = np.flatnonzero(~template.is_slot)
    literals_before = lengths_to_offsets(~template.is_slot)
    text_starts = template.offsets[:-1]
    text_stops = template.offsets[1:]
    fixed_starts = concat_ranges(
        text_starts, np.maximum(text_stops - text_starts - width + 1, 0)
    )
    fixed_starts = fixed_starts[
        literals_before[fixed_starts + width] - literals_before[fixed_starts]
        >= min_literals
    ]

    # Literals too sparse for a fixed-width window get an extended one. A text's first and last extend to its boundaries.
    first_literals = concat_ranges(
        literals_before[text_starts],
        np.maximum(np.diff(literals_before[template.offsets]) - min_literals + 1, 0),
    )
    rows = template.rows_of(literal_positions[first_literals])
    starts = np.where(
        first_literals == literals_before[text_starts[rows]],
        text_starts[rows],
        literal_positions[first_literals],
    )
    stops = np.where(
        first_literals + min_literals == literals_before[text_stops[rows]],
        text_stops[rows],
        literal_positions[first_literals + min_literals - 1] + 1,
    )
    is_extended = stops - starts > width

    has_full_window = np.diff(literals_before[template.offsets]) >= (
        min_literals if template.reading else 1
    )
    starts = np.concatenate(
        [text_starts[has_full_window], fixed_starts, starts[is_extended]]
    )
    return (
        starts,
        np.concatenate(
            [text_stops[has_full_window], fixed_starts + width, stops[is_extended]]
        ),
        np.arange(len(starts)) < has_full_window.sum(),
    )


def _filter_common_windows(windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Keep the windows shared by few items, falling back to the full-text window for items that have none.

    A token that a common window also covers is not specific to the item, and is stored as its bitwise complement.
    """
    partial_windows = windows.filter("NOT is_whole")
    item_keys = ["item", "reading"]
    template_flags = aggregate(
        partial_windows,
        ["template"],
        is_common=f"count(DISTINCT item) > {rule.max_items_per_window}",
    )
    flagged_windows = partial_windows.join(template_flags, "template")
    covered_expr = "array_distinct(flatten(collect_list(tokens) FILTER (WHERE {})))"
    item_stats = aggregate(
        flagged_windows,
        item_keys,
        common=covered_expr.format("is_common"),
        searched=covered_expr.format("NOT is_common"),
    )
    item_stats = item_stats.selectExpr(
        *item_keys,
        "array_intersect(searched, common) AS shared",
        "size(searched) AS n_searched",
        "size(searched) - size(shared) AS n_own",
    )
    mark_shared_expr = (
        "transform(tokens, token -> if(array_contains(shared, token), ~token, token))"
    )
    rare_windows = assign(
        flagged_windows.filter("NOT is_common").join(item_stats, item_keys),
        tokens=mark_shared_expr,
    ).drop("is_common", "shared")

    # Deduplicate items with the same template and the same pattern of repeated slot values, keeping the lowest id.
    full_windows = windows.filter("is_whole").join(
        item_stats.filter("n_searched > 0"), item_keys, "left_anti"
    )
    with_slot_pattern = assign(
        full_windows,
        shape="transform(item_slots, value -> array_position(item_slots, value))",
    )
    ranked_windows = assign(
        with_slot_pattern,
        nth=f"row_number() {over(['template', 'shape'], 'item_id NULLS LAST, item')}",
    )
    deduplicated_windows = assign(
        ranked_windows.filter("nth = 1"),
        n_searched="size(tokens)",
        n_own="size(tokens)",
    )
    return union(rare_windows, deduplicated_windows.drop("shape", "nth"))


def _find_candidate_windows(
    documents: DataFrame,
    item_windows: DataFrame,
    plain_word_bitmap: np.ndarray,
    rule: LeakRule,
) -> DataFrame:
    """Return the document windows that pass the Bloom filter. Long windows are probed only where their prefix passes."""
    n_windows, width_rows = item_windows.selectExpr(
        "count(*)", "collect_set(struct(reading, width))"
    ).first()
    reading_widths = [tuple(row) for row in width_rows]
    address_bits = int(np.clip(n_windows.bit_length(), *_FILTER_ADDRESS_BITS))
    keys = item_windows.selectExpr(
        f"explode(if(width > {rule.window}, array(template, ~head), array(template))) AS key"
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    bloom_filter = _build_bitmap(
        keys,
        f"shiftrightunsigned(key, {64 - address_bits})",
        bitmask_expr,
        2**address_bits,
    ).view(np.uint64)

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        filter_words = bloom_filter[(hashes >> (64 - address_bits)).view(np.int64)]
        candidates = np.flatnonzero(filter_words >> (hashes & 63) & 1)
        for shift in _FILTER_SHIFTS[1:]:
            candidates = candidates[
                filter_words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    def find_candidate_starts(template: Template) -> Iterator[tuple[np.ndarray, int]]:
        def hash_all_windows(width: int) -> np.ndarray:
            return template.hashes(
                slice(max(len(template.is_slot) - width + 1, 0)), slice(width, None)
            )

        widths = [
            width for reading, width in reading_widths if reading == template.reading
        ]
        yield from (
            (probe_filter(hash_all_windows(width)), width)
            for width in widths
            if width <= rule.window
        )
        if long_widths := [width for width in widths if width > rule.window]:
            prefix_starts = probe_filter(~hash_all_windows(rule.window))
            for width in long_widths:
                starts = prefix_starts[prefix_starts + width <= len(template.is_slot)]
                yield starts[
                    probe_filter(template.hashes(starts, starts + width))
                ], width

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for template in Tokens(block["text"]).readings(plain_word_bitmap):
                for starts, width in find_candidate_starts(template):
                    starts = starts[
                        template.rows_of(starts) == template.rows_of(starts + width - 1)
                    ]
                    if len(rows := template.rows_of(starts)):
                        is_full_text = np.diff(template.offsets)[rows] == width
                        columns = {
                            "doc_id": block["doc_id"].take(rows),
                            "fills_text": is_full_text,
                        }
                        yield pa.record_batch(
                            columns | template.describe(starts, starts + width)
                        )

    schema = "doc_id long, fills_text boolean, template long, position long, slots array<long>"
    return (
        select_texts(documents)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(extract_windows, schema)
    )
