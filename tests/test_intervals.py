"""Test tiled interval operators against brute-force results, with tiles much smaller than the intervals."""

import random

import pytest

from chromaloom.operators import crowded_tiles, intervals
from chromaloom.operators.depth import compute_depth_runs
from chromaloom.utils.sizing import create_local_df
from tests.support import (
    INTERVAL_SCHEMA,
    measured,
    rows,
    run_length_encode,
    sizes,
    table,
)

BY = ["trial"]
COLUMNS = ("trial", "chrom", "start_pos", "end_pos")


def random_intervals(seed):
    """Generate small independent trials that include empty, duplicate and very long intervals."""
    rng = random.Random(seed)
    records = []
    for trial in range(40):
        for _ in range(rng.randrange(12)):
            start = rng.randrange(100)
            end = min(start + rng.choice([0, 1, 2, 5, 7, 14, 60]), 120)
            records += [(trial, rng.choice("ab"), start, end)] * rng.choice([1, 1, 2])
    return records


LEFT = random_intervals(1)
RIGHT = random_intervals(2)


def shared(left, right):
    return (
        min(left[3], right[3]) - max(left[2], right[2]) if left[:2] == right[:2] else 0
    )


@pytest.fixture(scope="module")
def sides(spark):
    return [
        create_local_df(spark, side, f"trial int, {INTERVAL_SCHEMA}")
        for side in (LEFT, RIGHT)
    ]


@pytest.mark.parametrize(
    "tile, min_overlap, max_pairs",
    [(7, 1, None), (1000, 5, None), (30, 2, 2), (1000, 1, 9)],
)
def test_overlap_join_matches_nested_loop_join(sides, tile, min_overlap, max_pairs):
    joined_df = intervals.overlap_join(
        *sides, BY, min_overlap, tile, max_pairs_per_task=max_pairs
    )
    expected = [
        (*a, *b[2:]) for a in LEFT for b in RIGHT if shared(a, b) >= min_overlap
    ]
    assert rows(joined_df, *COLUMNS, "other_start", "other_end") == sorted(expected)


def test_dense_tile_join_cost_is_linear_in_input_and_output_rows(spark):
    # An all-pairs comparison of these rows would take ten billion steps.
    left_df, right_df = (
        spark.range(100_000).selectExpr(
            "'c' AS chrom",
            f"10 * id + {offset} AS start_pos",
            "start_pos + 8 AS end_pos",
        )
        for offset in (0, 5)
    )
    with measured(spark) as metrics:
        assert (
            intervals.overlap_join(
                left_df, right_df, tile=10**7, max_pairs_per_task=50_000
            ).count()
            == 199_999
        )
    assert metrics["Shuffle Records Written"] < 6 * 200_000


def test_overlap_join_splits_skewed_position_and_keeps_unmatched_rows(spark):
    left, right = (
        create_local_df(spark, [("c", 5, 9)] * n + [("c", n, n + 1)], INTERVAL_SCHEMA)
        for n in (400, 100)
    )
    tiled_dfs = (intervals.explode_tiles(side, 1_000) for side in (left, right))
    (strip,) = crowded_tiles.plan_strips(
        *tiled_dfs, ["chrom", "tile"], 1_000, 1_250
    ).collect()
    assert (strip.n_pairs, strip.left_parts, strip.right_parts) == (40_000, 8, 2)
    joined_df = intervals.overlap_join(
        left, right, keep_unmatched=True, max_pairs_per_task=1_250
    )
    assert rows(joined_df.groupBy("start_pos").agg({"other_start": "count"})) == [
        (5, 40_000),
        (400, 0),
    ]


@pytest.mark.parametrize("tile, min_overlap", [(7, 1), (7, 6), (1000, 3)])
def test_semi_and_anti_joins_are_complementary(sides, tile, min_overlap):
    matched = [a for a in LEFT if any(shared(a, b) >= min_overlap for b in RIGHT)]
    unmatched = [a for a in LEFT if a not in matched]
    assert rows(intervals.overlap_semi_join(*sides, BY, min_overlap, tile)) == sorted(
        matched
    )
    assert rows(intervals.overlap_anti_join(*sides, BY, min_overlap, tile)) == sorted(
        unmatched
    )
    assert rows(
        intervals.find_overlap_matches(*sides, BY, [], min_overlap, tile)
    ) == sorted(set(matched))


@pytest.mark.parametrize("tile, max_gap", [(7, 0), (7, 9), (1000, 2)])
def test_merge_intervals_matches_sweep_line_and_is_idempotent(sides, tile, max_gap):
    expected = []
    for *key, start, end in sorted(a for a in LEFT if a[2] < a[3]):
        if expected and expected[-1][:2] == key and start <= expected[-1][3] + max_gap:
            expected[-1][3] = max(expected[-1][3], end)
        else:
            expected.append([*key, start, end])
    merged_df = intervals.merge_intervals(sides[0], BY, max_gap, tile)
    assert rows(merged_df) == list(map(tuple, expected))
    assert rows(intervals.merge_intervals(merged_df, BY, max_gap, tile)) == list(
        map(tuple, expected)
    )


@pytest.mark.parametrize("tile", [1, 7, 1000])
def test_depth_runs_match_per_base_counts(spark, sides, tile):
    chrom_sizes_df = table(spark, "chrom_sizes", sizes(a=120, b=121, bare=3))
    expected = [
        (trial, chrom, *run)
        for trial in {a[0] for a in LEFT}
        for chrom, size in (("a", 120), ("b", 121), ("bare", 3))
        for chrom_intervals in [[a for a in LEFT if a[:2] == (trial, chrom)]]
        for run in run_length_encode(
            [sum(a[2] <= base < a[3] for a in chrom_intervals) for base in range(size)]
        )
    ]
    assert rows(
        compute_depth_runs(sides[0], BY, chrom_sizes_df, tile=tile), *COLUMNS, "score"
    ) == sorted(expected)


def test_last_tile_is_clipped_to_chromosome_end(spark):
    tiles_df = intervals.tile_genome(table(spark, "chrom_sizes", sizes(a=25, b=10)), 10)
    assert rows(tiles_df, *COLUMNS[1:]) == [
        ("a", 0, 10),
        ("a", 10, 20),
        ("a", 20, 25),
        ("b", 0, 10),
    ]
