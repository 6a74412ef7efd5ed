"""Tests for coverage, coverage comparison and track operators against hand-computed results."""

import random

import pytest

from chromaloom.operators import coverage, tracks
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.utils.sizing import create_local_df
from tests.support import INTERVAL_SCHEMA, record, rows, sizes, table

RUN_COLUMNS = ("start_pos", "end_pos", "score")


def track(spark, runs):
    return create_local_df(
        spark,
        [("s", "c", *run) for run in runs],
        f"sample_name string, {INTERVAL_SCHEMA}, score double",
    )


def header(spark, size):
    return table(spark, "chrom_sizes", sizes(c=size))


def approx_runs(runs):
    return [pytest.approx(run, abs=1e-6) for run in runs]


def test_coverage_counts_alignment_once_per_overlapping_bin(spark):
    intervals = [(0, 10), (5, 25), (9, 11), (40, 45)]
    alignments_df = table(
        spark,
        "alignments",
        [record(pos=start + 1, cigar=f"{end - start}M") for start, end in intervals],
    )
    runs_df = coverage.compute_binned_coverage(
        alignments_df, SAMPLE_KEY, header(spark, 45)
    )
    assert rows(runs_df, *RUN_COLUMNS) == [
        (0, 10, 3),
        (10, 20, 2),
        (20, 30, 1),
        (30, 40, 0),
        (40, 45, 1),
    ]


@pytest.mark.parametrize(
    "cigar, expected",
    [
        ("3S2M1D2=4I2X", [(0, 10, 1), (10, 45, 0)]),
        ("5M25N5M", [(0, 10, 1), (10, 30, 0), (30, 40, 1), (40, 45, 0)]),
        ("5M41N5M", [(0, 10, 1), (10, 45, 0)]),
        ("0M12D90M", [(0, 10, 0), (10, 45, 1)]),
    ],
)
def test_coverage_counts_only_aligned_blocks_within_chromosome_bounds(
    spark, cigar, expected
):
    alignments_df = table(spark, "alignments", [record(cigar=cigar)])
    assert (
        rows(
            coverage.compute_binned_coverage(
                alignments_df, SAMPLE_KEY, header(spark, 45), tile=16
            ),
            *RUN_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize(
    "operation, scores",
    [("log2", (2, 0, -2, 0)), ("ratio", (4, 1, 0.25, 1)), ("subtract", (6, 0, -3, 0))],
)
def test_compare_coverage_scales_down_higher_depth_sample(spark, operation, scores):
    read_counts = {
        ("t", 1): 14,
        ("c", 1): 1,
        ("c", 21): 3,
        ("t", 31): 4,
        ("c", 31): 2,
        ("t", 99): 182,
        ("c", 99): 94,
    }
    records = [
        record(sample_name=name, pos=pos)
        for (name, pos), n in read_counts.items()
        for _ in range(n)
    ]
    alignments_df = table(spark, "alignments", records)
    chrom_sizes_df = header(spark, 50)
    role_rows = [
        ("x", "treatment", "t"),
        ("x", "control", "c"),
        ("y", "treatment", "t"),
        ("y", "control", "none"),
    ]
    roles_df = create_local_df(
        spark, role_rows, "name string, sample_role string, sample_name string"
    )

    deltas_df = coverage.compute_coverage_deltas(
        alignments_df, SAMPLE_KEY, chrom_sizes_df, tile=7
    )
    factors_df = coverage.depth_factors(deltas_df, roles_df, ["name"])
    assert rows(factors_df, "name", "treatment_factor", "control_factor") == [
        ("x", 0.5, 1),
        ("y", None, None),
    ]
    runs_df = coverage.compare_coverage(
        deltas_df, roles_df, factors_df, ["name"], chrom_sizes_df, operation, tile=7
    )
    intervals = [(0, 10), (10, 20), (20, 30), (30, 50)]
    assert rows(runs_df, "name", *RUN_COLUMNS) == [
        ("x", *interval, score) for interval, score in zip(intervals, scores)
    ]


@pytest.mark.parametrize(
    "runs, width, expected",
    [
        (
            [(0, 30, 0.0), (30, 40, 2.0), (40, 60, 4.0)],
            None,
            [(0, 30, -0.847579), (30, 40, 0.169516), (40, 60, 1.186611)],
        ),
        (
            [(0, 25, 1e9 + 1), (25, 50, 1e9 + 3), (50, 60, 1e9 + 5)],
            None,
            [(0, 20, -1.107019), (20, 50, 0.221404), (50, 60, 1.549826)],
        ),
        (
            [(0, 30, 0.0), (30, 40, 2.0), (40, 60, 4.0)],
            40,
            [(0, 40, -0.707107), (40, 60, 0.707107)],
        ),
        (
            [(0, 10, 0.1), (10, 20, 0.1), (40, 60, 0.1)],
            None,
            [(0, 20, None), (40, 60, None)],
        ),
    ],
    ids=[
        "on the grid",
        "off the grid and far from zero",
        "given width",
        "flat with a gap",
    ],
)
def test_zscores(spark, runs, width, expected):
    standardized_df = tracks.zscore(
        track(spark, runs), SAMPLE_KEY, header(spark, 60), width, tile=15
    )
    assert rows(standardized_df, *RUN_COLUMNS) == approx_runs(expected)


def test_rebin_defaults_to_minimum_run_width(spark):
    bins_df = tracks.rebin(
        track(spark, [(2, 6, 1.0), (7, 20, 4.0)]), SAMPLE_KEY, header(spark, 10)
    )
    assert rows(bins_df, *RUN_COLUMNS, "covered_bases", "mean_score") == [
        (0, 4, 1, 2, 1),
        (4, 8, 4, 3, 2),
        (8, 10, 4, 2, 4),
    ]


@pytest.mark.parametrize("tile", [5, 10_000])
def test_collapse_runs_merges_only_adjacent_runs_with_equal_scores(spark, tile):
    rng, runs, expected = random.Random(3), [], []
    for _ in range(300):
        start = (runs[-1][1] if runs else 0) + rng.choice([0, 0, 0, 2])
        runs.append(
            (start, start + rng.choice([1, 2, 13]), rng.choice([0.0, -0.0, 1.5]))
        )
        if expected and expected[-1][1:3] == (start, runs[-1][2]):
            expected[-1] = (expected[-1][0], *runs[-1][1:], expected[-1][3] + 1)
        else:
            expected.append((*runs[-1], 1))
    assert (
        rows(
            tracks.collapse_runs(track(spark, runs), SAMPLE_KEY, tile),
            *RUN_COLUMNS,
            "n_runs",
        )
        == expected
    )


@pytest.mark.parametrize(
    "runs, problem",
    [
        ([(5, 5, 1.0)], "empty"),
        ([(0, 300_000, 1.0), (250_000, 250_001, 2.0)], "overlapping"),
    ],
)
def test_rejects_empty_or_overlapping_runs(spark, runs, problem):
    with pytest.raises(ValueError, match=problem):
        tracks.require_valid_runs(track(spark, runs), SAMPLE_KEY)
