"""Test peaks for differential binding between two groups of replicates.

Counts are modelled as negative binomial. Each peak's dispersion is estimated from its replicates and
shrunk towards the common dispersion across all peaks, and a Wald test is applied to the log fold
change (loosely following Robinson and Smyth 2007, and Anders and Huber 2010).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chromaloom.schemas import INTERVAL_COLUMNS
from chromaloom.utils.scans import with_running_aggregate
from chromaloom.utils.sizing import broadcast_if_small, is_in, collect_or_materialize
from chromaloom.utils.sql import aggregate, assign, over
from chromaloom.utils.workspace import materialize

CONTRAST_KEYS = ("peak_type", "baseline_group", "test_group")

# Reasons a contrast cannot be tested, in evaluation order.
_SKIP_CONDITIONS = {
    "no_peak_type": "(peak_type IN ('narrow', 'broad')) IS NOT TRUE",
    "no_baseline": "baseline_group IS NULL",
    "same_group": "baseline_group = test_group",
    "unknown_group": "n_baseline IS NULL OR n_test IS NULL",
    "no_reads": "n_baseline = 0 OR n_test = 0",
    # With one sample per group, a real change cannot be distinguished from replicate variance.
    "no_replicates": "n_baseline + n_test < 3",
}
# Shrinkage weight of the common dispersion, in residual degrees of freedom.
_PRIOR_DEGREES_OF_FREEDOM = 10
# Chebyshev fit to erfc with a relative error below 1.2e-7 (Press et al. 1992), constant term first.
_ERFC_COEFFICIENTS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)


def two_sided_p_value(z: str) -> str:
    """Return a SQL expression for the two-sided p-value of the standard normal statistic `z`."""
    t = f"(1 / (1 + abs({z}) / sqrt(8)))"
    polynomial = " + ".join(
        f"{coef}D * pow({t}, {power})" for power, coef in enumerate(_ERFC_COEFFICIENTS)
    )
    return f"least({t} * exp({polynomial} - pow({z}, 2) / 2), 1D)"


def build_default_contrasts(
    groups: DataFrame, baselines: Sequence[str] = ()
) -> DataFrame:
    """Build a contrast between each group and the baseline for its peak type.

    `groups` has `sample_group`, `peak_type`, `n_replicates` and `sheet_row`. The baseline is the group
    listed in `baselines`, or else the group with the most replicates, with ties broken by sheet order.
    """
    sort_key = (
        f"struct(NOT ({is_in('sample_group', baselines)}), -n_replicates, sheet_row)"
    )
    with_baseline = assign(
        groups,
        baseline_group=f"if(peak_type IS NULL, NULL, min_by(sample_group, {sort_key}) {over(['peak_type'])})",
        n_groups=f"count(*) {over(['peak_type'])}",
    )
    return with_baseline.filter(
        "NOT baseline_group <=> sample_group OR n_groups = 1"
    ).selectExpr(
        "peak_type",
        "nullif(baseline_group, sample_group) AS baseline_group",
        "sample_group AS test_group",
    )


def with_skip_reason(contrasts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct contrasts with their skip reason in `obstacle`, which is null if testable."""
    with_counts = contrasts.select(*CONTRAST_KEYS).distinct()
    for side in ("baseline", "test"):
        replicate_counts = groups.selectExpr(
            f"sample_group AS {side}_group", f"n_replicates AS n_{side}"
        )
        with_counts = with_counts.join(replicate_counts, f"{side}_group", "left")
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _SKIP_CONDITIONS.items()
    )
    return with_counts.selectExpr(
        *CONTRAST_KEYS, f"CASE {when_clauses} END AS obstacle"
    )


def contrast_design(contrasts: DataFrame, replicates: DataFrame) -> DataFrame:
    """Return the samples of each contrast with `is_test` and a `size_factor` with geometric mean 1.

    Size factors are based on spike-in reads, so a genome-wide loss of binding is not normalized away.
    If any sample has no spike-in reads, its whole contrast falls back to sequencing depth. `replicates`
    has one row per sample, with `sample_group`, `spikein_reads` and `reference_reads`.
    """
    contrast_groups = contrasts.selectExpr(
        "*",
        "stack(2, baseline_group, false, test_group, true) AS (sample_group, is_test)",
    )
    samples = contrast_groups.join(replicates, "sample_group")
    with_scaling_method = assign(
        samples,
        scaled_by=f"if(min(spikein_reads) {over(CONTRAST_KEYS)} > 0, 'spikein', 'depth')",
    )
    with_reads = assign(
        with_scaling_method,
        reads="if(scaled_by = 'spikein', spikein_reads, reference_reads)",
    )
    return with_reads.selectExpr(
        *CONTRAST_KEYS,
        "scaled_by",
        "sample_name",
        "is_test",
        f"reads / exp(avg(ln(reads)) {over(CONTRAST_KEYS)}) AS size_factor",
    )


def compute_differential_binding(counts: DataFrame, design: DataFrame) -> DataFrame:
    """Test every region of a count matrix in every contrast of its peak type.

    Regions with no fragments in either group are returned with null test results.
    """
    observations = counts.join(broadcast_if_small(design), ["peak_type", "sample_name"])
    region_keys = [*CONTRAST_KEYS, "scaled_by", *INTERVAL_COLUMNS]
    group_stats = aggregate(
        assign(observations, level="n_fragments / size_factor"),
        [*region_keys, "is_test"],
        degrees="count(*) - 1",
        fragments="sum(n_fragments)",
        exposure="sum(size_factor)",
        imbalance="sum(pow(size_factor, 2)) / pow(sum(size_factor), 2)",
        excess="var_samp(level) - avg(level / size_factor)",
        squared_mean="pow(avg(level), 2)",
    )
    region_stats = materialize(
        aggregate(
            assign(group_stats, log_level="ln((fragments + 0.5) / exposure)"),
            region_keys,
            n_sides="count(*)",
            has_fragments="sum(fragments) > 0",
            baseline_mean="max(if(is_test, NULL, fragments / exposure))",
            test_mean="max(if(is_test, fragments / exposure, NULL))",
            log_change="sum(if(is_test, log_level, -log_level))",
            counting_variance="sum(1 / (fragments + 0.5D))",
            imbalance="sum(imbalance)",
            degrees="sum(degrees)",
            excess="sum(degrees * excess)",
            squared_mean="sum(degrees * squared_mean)",
        ).filter("n_sides = 2")
    )

    def dispersion_expr(excess_variance: str, squared_mean: str) -> str:
        return f"greatest(try_divide({excess_variance}, {squared_mean}), 0D)"

    contrast_stats = collect_or_materialize(
        aggregate(
            region_stats,
            CONTRAST_KEYS,
            common=dispersion_expr("sum(excess)", "sum(squared_mean)"),
            n_tests="count_if(has_fragments)",
        )
    )
    region_dispersion = dispersion_expr("excess", "squared_mean")
    results = region_stats.join(
        broadcast_if_small(contrast_stats), list(CONTRAST_KEYS)
    ).selectExpr(
        *region_keys,
        "n_tests",
        "baseline_mean",
        "test_mean",
        "if(has_fragments, log_change / ln(2), NULL) AS log2_fold_change",
        f"(degrees * {region_dispersion} + {_PRIOR_DEGREES_OF_FREEDOM} * common) / (degrees + {_PRIOR_DEGREES_OF_FREEDOM}) AS dispersion",
        "log2_fold_change * ln(2) / sqrt(counting_variance + dispersion * imbalance) AS z_score",
        f"if(has_fragments, {two_sided_p_value('z_score')}, NULL) AS p_value",
    )
    return _with_q_values(materialize(results)).drop("n_tests")


def _with_q_values(results: DataFrame) -> DataFrame:
    """Add Benjamini-Hochberg q-values per contrast, without ranking a whole contrast in a single task."""
    keys = [*CONTRAST_KEYS, "n_tests", "p_value"]
    p_value_counts = aggregate(
        results.filter("p_value IS NOT NULL"), keys, n="count(*)"
    )
    bucket_expr = "floor(-200 * log1p(-ln(greatest(p_value, 1e-300))))"
    ranked = with_running_aggregate(
        p_value_counts, "sum", "n", "rank", CONTRAST_KEYS, "p_value", bucket_expr
    )
    adjusted = with_running_aggregate(
        ranked,
        "min",
        "p_value * n_tests / rank",
        "q_value",
        CONTRAST_KEYS,
        "p_value DESC",
        f"-{bucket_expr}",
    )
    return results.join(adjusted.select(*keys, "q_value"), keys, "left").select(
        *results.columns, "q_value"
    )
