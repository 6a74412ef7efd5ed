"""Tests for combining and comparing peak sets."""

import random

import pytest

from chromaloom.operators import peak_sets, peak_signal
from chromaloom.plans.peak_sets import filter_peaks_by_replicates
from tests.support import (
    peak,
    rows,
    run_length_encode,
    table,
    read_output_text,
    write_tables,
)

BOUNDS = ("start_pos", "end_pos")
THREE_SETS = {
    None: [(0, 100)],
    "a": [(90, 150), (95, 160), (200, 250), (210, 260)],
    "b": [(140, 170), (300, 310)],
}


def make_peaks(sample_intervals, **fields):
    return [
        peak(sample, *bounds, **fields)
        for sample, intervals in sample_intervals.items()
        for bounds in intervals
    ]


def test_replicate_filter_keeps_supported_peaks_and_peaks_overlapping_them(
    spark, tmp_path
):
    sample_intervals = {
        None: [(100, 200), (300, 400), (500, 600), (199, 205), (150, 150)],
        "a": [(190, 250), (391, 450), (300, 309), (500, 520), (550, 600), (900, 950)],
        "b": [(50, 110), (300, 400), (900, 950)],
    }
    single_replicate = make_peaks(
        {None: [(0, 50)], "a": [(0, 50), (0, 50)]},
        sample_group="lonely",
        peak_type="broad",
    )
    input_dir = write_tables(
        tmp_path / "data", peak_calls=make_peaks(sample_intervals) + single_replicate
    )
    assert rows(filter_peaks_by_replicates(spark, input_dir, tmp_path), *BOUNDS) == [
        (100, 200),
        (199, 205),
    ]

    output_dir = tmp_path / "filtered_peaks/files"
    assert read_output_text(output_dir / "peak_type=narrow/sample_group=g").startswith(
        "c\t100\t200\tp\t1\t.\t1.0\t-1\t-1\t-1\n"
    )
    assert read_output_text(output_dir / "peak_type=broad/sample_group=lonely") == ""


def test_fractional_min_overlap_is_rejected(spark):
    with pytest.raises(ValueError, match="min_overlap"):
        peak_sets.filter_by_replicates(table(spark, "peak_calls", []), min_overlap=2.5)


@pytest.mark.parametrize(
    "master_list, expected",
    [
        (
            "priority",
            [
                (0, 100, True, True, False),
                (95, 160, False, True, True),
                (200, 250, False, True, False),
                (210, 260, False, True, False),
                (300, 310, False, False, True),
            ],
        ),
        (
            "fused",
            [
                (0, 170, True, True, True),
                (200, 260, False, True, False),
                (300, 310, False, False, True),
            ],
        ),
        ("first", [(0, 100, True, True, False)]),
    ],
)
def test_detection_matrix_for_each_master_list_strategy(spark, master_list, expected):
    detections_df = peak_sets.build_detection_table(
        table(spark, "peak_calls", make_peaks(THREE_SETS)), 10, master_list
    )
    matrix_df = peak_sets.pivot_detections(detections_df)
    assert rows(matrix_df, *BOUNDS, "pooled", "replicate_1", "replicate_2") == expected


@pytest.mark.parametrize(
    "stretch, max_in_task", [(10**6, 10**6), (50, 10**6), (200, 12)]
)
def test_priority_selection_is_independent_of_partitioning(spark, stretch, max_in_task):
    rng = random.Random(5)
    sample_intervals = {
        sample: [
            (start, start + rng.choice([0, 9, 10, 25, 70]))
            for start in rng.choices(range(3000), k=40)
        ]
        for sample in (None, "a", "b", "c")
    }
    expected = set()
    for set_index, candidates in enumerate(sample_intervals.values()):
        expected |= {
            (set_index, a, b)
            for a, b in candidates
            if all(min(b, d) - max(a, c) < 10 for _, c, d in expected)
        }
    peaks_df = table(spark, "peak_calls", make_peaks(sample_intervals))
    indexed_df = peak_sets.with_set_index(peaks_df, peak_sets.index_peak_sets(peaks_df))
    assert rows(
        peak_sets.select_sites_by_priority(indexed_df, 10, stretch, max_in_task),
        "set_index",
        *BOUNDS
    ) == sorted(expected)


def test_occupancy_counts_each_group_once_per_base(spark):
    rng = random.Random(6)
    starts = rng.choices(range(300), k=40)
    peak_calls = [
        peak(None, start, start + rng.randrange(30), sample_group=rng.choice("xyz"))
        for start in starts
    ]
    groups_per_base = [
        len(
            {
                p["sample_group"]
                for p in peak_calls
                if p["start_pos"] <= pos < p["end_pos"]
            }
        )
        for pos in range(340)
    ]
    occupancy_df = peak_signal.compute_group_occupancy(
        table(spark, "peak_calls", peak_calls), tile=8
    )
    assert rows(occupancy_df, *BOUNDS, "n_groups") == [
        run for run in run_length_encode(groups_per_base) if run[2]
    ]
