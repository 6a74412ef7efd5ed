import random
import re

import pyarrow as pa
import pytest

from chromaloom.llm import block_anchors, frames, passage_dedup
from chromaloom.llm.block_anchors import BlockLayout
from chromaloom.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_rows_with_duplicates,
)
from tests.support import rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(doc_rows, window):
    """Return the expected (doc_id, n_words, n_removed, text) rows by indexing each window's first occurrence."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in doc_rows]
    first_seen = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), (doc_id, start))
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1)
        duplicate_starts = (
            pos
            for pos in starts
            if first_seen[tuple(words[pos : pos + window])] < (doc_id, pos)
        )
        removed = {pos + offset for pos in duplicate_starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return sorted(results)


def assert_matches_brute_force(spark, doc_rows, window):
    actual = remove_repeated_passages(
        documents(spark, doc_rows), window, single_spaces=True
    ).collect()
    assert sorted(
        (r.doc_id, r.n_words, r.n_removed, r.text) for r in actual
    ) == brute_force(doc_rows, window)
    words = {doc_id: split_words(text) for doc_id, text in doc_rows}
    for row in actual:
        for start, stop, source_id, source_start in row.repeats:
            assert stop - start >= window and (source_id, source_start) < (
                row.doc_id,
                start,
            )
            assert (
                words[row.doc_id][start:stop]
                == words[source_id][source_start : source_start + stop - start]
            )


@pytest.mark.parametrize("window", [1, 2, 7, 12])
def test_finds_repeats_at_every_alignment_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(["a", "b"], k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(-50, 50), 60), texts)), window
    )


def test_passage_lengths_around_window_size_at_every_offset(spark):
    rng = random.Random(1)
    texts = []
    for offset in range(11):
        for length in (19, 20, 21, 45):
            passage = random_text(rng, length)
            texts += [
                f"{random_text(rng, offset)} {passage}",
                f"<{len(texts)}> {passage} > {random_text(rng, 3)}",
            ]
    assert_matches_brute_force(
        spark, make_rows_with_duplicates([*texts, *EDGE_CASE_TEXTS]), 20
    )


def test_skewed_anchors_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(block_anchors, "_HELD_PROBES", 50)
    monkeypatch.setattr(block_anchors, "_COPIES_IN_CORPUS", 20)
    monkeypatch.setattr(passage_dedup, "_EXCERPTS_PER_ANCHOR", 3)
    rng = random.Random(2)
    short_line = random_text(rng, 17)
    rare_line = random_text(rng, 18)
    duplicate_text = random_text(rng, 70)
    contexts = [" ".join(rng.choices("xyz", k=rng.randrange(12))) for _ in range(300)]
    texts = [
        f"{before} {short_line} {after}"
        for before, after in zip(contexts, reversed(contexts))
    ]
    texts += [f"{before} {rare_line} {before}" for before in contexts[:30]] + [
        duplicate_text
    ] * 200
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), 20)


def test_extends_match_to_full_repeat_and_preserves_whitespace(spark):
    passage = [f"w{n}" for n in range(57)]
    first = " ".join(["a", "b", "c", *passage, "d"])
    second = "\t e\n" + "  ".join(passage) + " f\n\ng "
    doc_rows = [
        (1, first),
        (2, second),
        (3, " ".join(passage)),
        (None, "  h " + " ".join(passage[5:30])),
    ]
    assert rows(remove_repeated_passages(documents(spark, doc_rows, partitions=1))) == [
        (None, 26, 25, [(1, 26, 1, 8)], "  h "),
        (1, 61, 0, [], first),
        (2, 60, 57, [(1, 58, 1, 3)], "\t e\nf\n\ng "),
        (3, 57, 57, [(0, 57, 1, 3)], ""),
    ]


def test_excerpt_count_is_bounded_for_long_single_word_run():
    layout = BlockLayout(20)
    batch = pa.record_batch({"document": [7], "text": ["ha " * 100_000]})
    (probe_results,) = block_anchors.gather_answers(
        block_anchors.answer_probes(layout.probes([batch], 4), 4)
    )
    assert (
        0
        < sum(
            map(
                len,
                layout.sites(
                    [batch.append_column("answers", probe_results["answers"])]
                ),
            )
        )
        < 30
    )


def test_probes_match_only_blocks_of_earlier_occurrence():
    layout = BlockLayout(20)
    passage = " ".join(f"w{n}" for n in range(50))
    batch = pa.record_batch(
        {
            "document": [1, 2, 3],
            "text": [passage, f"a b c {passage}", "d " + passage[3:34]],
        }
    )
    (probe_results,) = block_anchors.gather_answers(
        block_anchors.answer_probes(layout.probes([batch], 1), 1)
    )
    assert probe_results["document"].to_pylist() == [1, 2]
    (match_sites,) = layout.sites(
        [batch[:2].append_column("answers", probe_results["answers"])]
    )
    assert match_sites["starts"].to_pylist() == [
        [start, start + 3] for start in range(0, 50, 10)
    ]


def test_empty_table_and_invalid_window(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert rows(remove_repeated_passages(documents(spark, [None, ""]))) == [
        (0, 0, 0, [], ""),
        (1, 0, 0, [], ""),
    ]
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), 0)
