"""Test SimHash groups against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from chromaloom.llm import simhash
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_rows_with_duplicates,
)
from tests.support import rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    component_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and component_ids[a] != component_ids[b]:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if root == high else root for root in component_ids]
    return component_ids


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    originals = [random_text(rng, 400) for _ in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *(
            f"{rng.choice(originals)} {random_text(rng, rng.randrange(4))}"
            for _ in range(60)
        ),
    ]
    fingerprints = [fingerprint(text) for text in texts]
    component_ids = reference_components(fingerprints)
    records = make_rows_with_duplicates(texts)
    actual = rows(
        simhash.find_near_duplicate_groups(documents(spark, [*records, (None, "one")]))
    )
    assert actual == [
        (None, signed(fingerprints[3]), 3),
        *((i, signed(fingerprints[i]), component_ids[i]) for i, _ in sorted(records)),
    ]
    assert (
        component_ids[:3] == [0, 0, 0]
        and len(set(component_ids)) < len(set(fingerprints)) - 10
    )


@pytest.mark.parametrize(
    "max_distance, slice_rows", [(3, 2_000), (3, 4), (1, 2_000), (4, 2_000)]
)
def test_groups_all_pairs_within_hamming_distance_regardless_of_bit_positions(
    spark, monkeypatch, max_distance, slice_rows
):
    rng, fingerprints = random.Random(3), []
    for bit_positions in [
        range(64),
        range(32),
        range(32, 64),
        (0, 30, 31, 32, 62, 63),
    ] * 70:
        flipped_bits = rng.sample(
            bit_positions, rng.choice([max_distance, max_distance + 1])
        )
        fingerprints += [
            base := rng.getrandbits(64),
            base ^ sum(1 << bit for bit in flipped_bits),
        ]
    fingerprints += [
        base ^ sum(1 << bit for bit in rng.sample(range(24), 4)) for _ in range(150)
    ]
    fingerprints_df = create_local_df(
        spark, enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: fingerprints_df)
    groups_df = simhash.find_near_duplicate_groups(
        fingerprints_df, max_distance=max_distance, slice_rows=slice_rows
    )
    assert rows(groups_df, "doc_id", "component_id") == list(
        enumerate(reference_components(fingerprints, max_distance))
    )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark, ["a b c d", "something else entirely", "A  b\nc D", None, ""]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and rows(
        deduplicated_df, "doc_id"
    ) == [(0,), (1,), (3,)]


def test_empty_input_yields_no_groups(spark):
    assert rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
