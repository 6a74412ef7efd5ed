"""Tests for spike-in scaling factors and barcode counting."""

import random

import pytest

from chromaloom.operators import barcodes, spikein
from chromaloom.utils.sizing import create_local_df
from tests.support import pair, random_bases, rows, table

GROUP_MEMBERS = [
    ("a1", "a"),
    ("a2", "a"),
    ("b1", "b"),
    ("unspiked", "c"),
    ("absent", "c"),
]


def test_genome_factors_per_sample_and_per_group(spark):
    read_counts = [
        ("a1", 900, 100),
        ("a2", 950, 50),
        ("b1", 980, 20),
        ("unspiked", 10, 0),
        ("unlisted", 999, 1),
    ]
    counts_df = create_local_df(
        spark,
        read_counts,
        "sample_name string, reference_reads long, spikein_reads long",
    )
    members_df = create_local_df(
        spark, GROUP_MEMBERS, "sample_name string, sample_group string"
    )

    def compute_factors(key):
        factors_df = spikein.compute_genome_factors(
            spikein.sum_member_counts(counts_df, members_df, [key])
        )
        return dict(rows(factors_df, key, "norm_scaling_factor"))

    assert compute_factors("sample_name") == pytest.approx(
        {"a1": 0.2, "a2": 0.4, "b1": 1, "unspiked": None, "absent": None}
    )
    assert compute_factors("sample_group") == pytest.approx(
        {"a": 2 / 7.5, "b": 1, "c": None}
    )


def test_barcode_count_rows_are_deduplicated(spark):
    count_rows = [
        ("a1", "X", 6),
        ("a1", "Y", 4),
        ("a1", "Y", 4),
        ("a2", "X", 10),
        ("a2", "Y", 10),
        ("b1", "X", 5),
    ]
    counts_df = create_local_df(
        spark, count_rows, "sample_name string, barcode_seq string, n_reads long"
    )
    libraries_df = create_local_df(
        spark,
        [(name, 1000) for name, _ in GROUP_MEMBERS[:4]],
        "sample_name string, total_reads long",
    )
    factors_df = spikein.normalize_to_max(
        spikein.barcode_factors(spikein.sum_barcode_reads(counts_df, libraries_df))
    )
    assert rows(
        factors_df, "sample_name", "percent_spike_in_reads", "norm_scaling_factor"
    ) == [
        ("a1", 1, 0.5),
        ("a2", 2, 0.25),
        ("b1", 0.5, 1),
        ("unspiked", 0, None),
    ]


@pytest.mark.parametrize("ignore_case", [False, True])
def test_barcode_hits_match_brute_force_search(spark, ignore_case):
    rng = random.Random(4)
    barcode_seqs = ["CGCGATCGCG", "AAAAAAA", random_bases(rng, 22)]
    segments = [
        *barcode_seqs,
        barcode_seqs[0].lower(),
        "ATCGCG",
        "A",
        "é",
        "N",
        *(random_bases(rng, n) for n in range(9)),
    ]
    reads = ["".join(rng.choices(segments, k=rng.randrange(6))) for _ in range(400)] + [
        "CGCGATCGCGATCGCG"
    ]
    pairs = [
        pair(read, rng.choice([None, read[::-1]]), unit_name=str(i))
        for i, read in enumerate(reads)
    ]
    panel_df = table(
        spark,
        "barcode_panel",
        [{"barcode_seq": barcode, "target_mark": "m"} for barcode in barcode_seqs],
    )

    expected = [
        (read_pair["unit_name"], barcode, offset == mate.find(barcode))
        for read_pair in pairs
        for mate in (
            seq.upper() if ignore_case else seq
            for seq in (read_pair["seq1"], read_pair["seq2"] or "")
        )
        for barcode in barcode_seqs
        for offset in range(len(mate))
        if mate.startswith(barcode, offset)
    ]
    hits_df = barcodes.find_barcode_hits(
        table(spark, "read_pairs", pairs), panel_df, ignore_case
    )
    assert rows(hits_df, "unit_name", "barcode_seq", "is_first") == sorted(expected)
