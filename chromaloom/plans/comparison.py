"""Jobs that compare samples and conditions, over genome tiles and over peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaloom.operators import (
    design,
    differential,
    peak_signal,
    spikein,
    states,
    tile_matrix,
)
from chromaloom.operators.fragments import IS_FRAGMENT_SOURCE, extract_paired_fragments
from chromaloom.operators.peak_sets import pooled
from chromaloom.plans.run import Run
from chromaloom.schemas import GROUP, SAMPLE_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.tsv import write_tsv
from chromaloom.utils.sizing import (
    is_in,
    create_local_df,
    collect_or_materialize,
    filter_by_values,
)
from chromaloom.utils.sql import aggregate, assign
from chromaloom.utils.workspace import materialize


def genome_tile_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a dense matrix of read counts per sample and 10 kb tile."""
    run = Run(spark, data_dir, out_dir, settings)
    return tile_matrix.build_dense_counts(run.filtered, run.kept)


def sample_correlation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute pairwise coverage correlations to check replicates and detect sample swaps."""
    run = Run(spark, data_dir, out_dir, settings)
    return tile_matrix.compute_correlations(run.filtered, run.kept)


def sample_principal_components(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project the samples onto the first two principal components of their coverage."""
    run = Run(spark, data_dir, out_dir, settings)
    return tile_matrix.compute_principal_components(run.filtered, run.kept)


def approx_pileup_hotspots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find windows that contain a large fraction of a sample's reads, as candidates for exclusion."""
    return tile_matrix.find_hotspots(Run(spark, data_dir, out_dir, settings).filtered)


def cluster_chromatin_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster 1 kb tiles into five chromatin states and write each state's mean signal per group."""
    run = Run(spark, data_dir, out_dir, settings)
    members = design.get_group_members(run.sheet)
    tiles, profiles = states.infer_chromatin_states(
        run.filtered, members, run.kept, seed=settings.random_seed
    )
    write_tsv(profiles, run.path("chromatin_state_profiles"))
    return tiles


def fragments_in_peaks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the fraction of each sample's fragments in its group's stored pooled peaks (FRiP)."""
    run = Run(spark, data_dir, out_dir, settings)
    return peak_signal.share_in_peaks(
        extract_paired_fragments(run.filtered),
        pooled(run.table("peak_calls")),
        design.samples(run.sheet),
    )


def peak_count_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count fragments per consensus peak for every sample in the sample sheet."""
    run = Run(spark, data_dir, out_dir, settings)
    return _build_count_matrix(run, extract_paired_fragments(run.filtered), run.sheet)


def differential_binding_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test each consensus peak for differential binding between two groups, with spike-in normalization.

    By default, each group is tested against the baseline for its peak type, and untestable groups
    are reported with a skip reason. If `settings.contrasts` lists explicit (baseline, test) pairs,
    an untestable pair raises an error instead. Also writes the samples and size factors used.
    """
    run = Run(spark, data_dir, out_dir, settings)
    groups, replicates = _get_groups_and_replicates(run)
    if settings.contrasts:
        contrasts = create_local_df(
            spark, settings.contrasts, "baseline_group string, test_group string"
        )
        for side in ("baseline", "test"):
            peak_types = groups.selectExpr(
                f"sample_group AS {side}_group", f"peak_type AS {side}_type"
            )
            contrasts = contrasts.join(peak_types, f"{side}_group", "left")
        contrasts = assign(
            contrasts, peak_type="if(baseline_type != test_type, NULL, baseline_type)"
        )
    else:
        baseline_rows = groups.filter(is_in("sample_group", settings.baselines)).take(
            len(settings.baselines)
        )
        if unknown := set(settings.baselines) - {
            row.sample_group for row in baseline_rows
        }:
            raise ValueError(f"these baselines are not in the sheet: {sorted(unknown)}")
        contrasts = differential.build_default_contrasts(groups, settings.baselines)
    checked_contrasts = collect_or_materialize(
        differential.with_skip_reason(contrasts, groups)
    )
    if settings.contrasts and (
        untestable := checked_contrasts.filter("obstacle IS NOT NULL").first()
    ):
        raise ValueError(f"a contrast cannot be tested: {untestable.asDict()}")
    return _test_contrasts(run, checked_contrasts, replicates)


def listed_contrasts_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test each contrast in `group_contrasts` for differential binding and report untestable ones."""
    run = Run(spark, data_dir, out_dir, settings)
    groups, replicates = _get_groups_and_replicates(run)
    return _test_contrasts(
        run,
        collect_or_materialize(
            differential.with_skip_reason(run.table("group_contrasts"), groups)
        ),
        replicates,
    )


def _get_groups_and_replicates(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the groups with their number of sequenced replicates, and those replicates with read counts."""
    read_counts = spikein.count_reads_by_genome(
        run.unique, has_fragments=f"bool_or({IS_FRAGMENT_SOURCE})"
    )
    sequenced_samples = read_counts.filter("has_fragments AND reference_reads > 0")
    replicates = collect_or_materialize(
        design.get_group_members(run.sheet).join(sequenced_samples, "sample_name")
    )
    groups = (
        run.outputs.filter(f"level = '{design.MERGED}'")
        .selectExpr("name AS sample_group", "peak_type")
        .join(aggregate(run.sheet, GROUP, sheet_row="min(sheet_row)"), "sample_group")
        .join(
            aggregate(replicates, GROUP, n_replicates="count(*)"),
            "sample_group",
            "left",
        )
    )
    return collect_or_materialize(groups.fillna(0, ["n_replicates"])), replicates


def _test_contrasts(run: Run, contrasts: DataFrame, replicates: DataFrame) -> DataFrame:
    run.report("untested_contrasts", contrasts.filter("obstacle IS NOT NULL"))
    design_df = differential.contrast_design(
        contrasts.filter("obstacle IS NULL"), replicates
    )
    samples = write_tsv(design_df, run.path("contrast_design"))
    return differential.compute_differential_binding(
        _build_count_matrix(run, run.fragments(run.filtered), samples), samples
    )


def _build_count_matrix(
    run: Run, fragments: DataFrame, samples: DataFrame
) -> DataFrame:
    regions = peak_signal.build_consensus_regions(
        pooled(run.table("peak_calls")), run.sheet.select(*GROUP)
    )
    sample_fragments = filter_by_values(
        fragments, "sample_name", samples.select(*SAMPLE_KEY)
    )
    return peak_signal.build_count_matrix(sample_fragments, materialize(regions))
