"""Tests for approximate and model-fitting jobs against exact values and simulated ground truth."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from chromaloom import Settings
from chromaloom.operators import differential, peak_sets, reproducibility
from chromaloom.plans import comparison, fragments
from chromaloom.plans.comparison_sql import KILOBASE_TILE_COUNTS
from chromaloom.plans.peak_sets import predict_peak_reproducibility
from chromaloom.plans.peak_sets_sql import PEAK_CONFIRMATION
from chromaloom.plans.shared_sql import GROUP_MEMBERS, PAIRED_FRAGMENTS
from tests.support import (
    assert_same_rows,
    peak,
    record,
    rows,
    sheet,
    sizes,
    table,
    read_output_text,
    write_tables,
)


@pytest.fixture(scope="module")
def lengths(duck):
    lengths_by_sample = duck.sql(
        f"SELECT sample_name, list(end_pos - start_pos) FROM {PAIRED_FRAGMENTS} GROUP BY ALL"
    )
    return {name: np.array(values) for name, values in lengths_by_sample.fetchall()}


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, lengths):
    quantiles = rows(fragments.approx_fragment_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (name, pct) for name in sorted(lengths) for pct in (5, 25, 50, 75, 95)
    ]
    for name, pct, n, length in quantiles:
        assert n == len(lengths[name]) and length in lengths[name]
        assert (lengths[name] < length).sum() <= (pct + 1) * n / 100 + 1
        assert (lengths[name] <= length).sum() >= (pct - 1) * n / 100 - 1


def test_distinct_fragments_are_estimated_within_five_percent(spark, tmp_path):
    records = [record(pos=1 + i % 60_000) for i in range(90_000)] + [
        record(sample_name="tiny")
    ] * 3
    records += [
        record(sample_name="single-end", flag=0),
        record(sample_name="tiny", mapq=0, pos=5),
    ]
    data = write_tables(tmp_path, alignments=records, chrom_sizes=sizes(c=10**6))
    deep_row, tiny_row = rows(fragments.approx_library_complexity(spark, data))
    assert deep_row == (
        "s",
        90_000,
        pytest.approx(60_000, rel=0.05),
        pytest.approx(1 - deep_row[2] / 90_000),
    )
    assert tiny_row == ("tiny", 3, 1, pytest.approx(2 / 3))


def test_size_class_fit_converges_and_is_no_worse_than_fixed_thresholds(
    spark, data_dir, lengths
):
    def weighted_densities(x, weight, mean, sd):
        return (
            weight
            * np.exp(-(((x[:, None] - mean) / sd) ** 2) / 2)
            / (sd * math.sqrt(2 * math.pi))
        )

    def loglik_after_m_step(x, responsibilities):
        mean = x @ responsibilities / responsibilities.sum(0)
        sd = np.sqrt(
            (responsibilities * (x[:, None] - mean) ** 2).sum(0)
            / responsibilities.sum(0)
        ).clip(0.02)
        return np.log(
            weighted_densities(x, responsibilities.mean(0), mean, sd).sum(1)
        ).mean()

    fixed_classes = {
        name: np.digitize(values, [100, 180])[:, None] == range(3)
        for name, values in lengths.items()
    }
    fits = (
        fragments.fit_fragment_size_classes(spark, data_dir)
        .toPandas()
        .sort_values("component")
    )
    assert set(fits.sample_name) == {
        name for name in fixed_classes if fixed_classes[name].sum(0).min() >= 5
    }
    for name, fit in fits.groupby("sample_name"):
        x = np.log(lengths[name])
        joint = weighted_densities(
            x, *fit[["weight", "log_mean", "log_sd"]].to_numpy().T
        )
        loglik = np.log(joint.sum(1)).mean()
        assert (
            fit.log_mean.is_monotonic_increasing
            and fit.weight.sum() == pytest.approx(1)
        )
        assert fit.mean_loglik.tolist() == pytest.approx([loglik] * 3)
        assert loglik >= loglik_after_m_step(x, fixed_classes[name])
        assert (
            loglik_after_m_step(x, joint / joint.sum(1, keepdims=True)) - loglik < 0.001
        )


def test_size_classes_with_identical_lengths_use_minimum_stddev(spark, tmp_path):
    records = [record(tlen=tlen) for tlen in (60, -150, 300) * 5] + [
        record(sample_name="thin")
    ] * 20
    data = write_tables(tmp_path, alignments=records, chrom_sizes=sizes(c=999))
    fitted = rows(
        fragments.fit_fragment_size_classes(spark, data),
        "sample_name",
        "log_mean",
        "log_sd",
    )
    assert fitted == [
        pytest.approx(("s", math.log(length), 0.02)) for length in (60, 150, 300)
    ]


def test_principal_components_match_dense_svd(spark, data_dir, duck):
    counts = duck.sql(KILOBASE_TILE_COUNTS).df()
    counts = counts.pivot(
        index="sample_name", columns=["chrom", "start_pos"], values="n_records"
    )
    log_cpm = np.log2(1 + 1e6 * counts.div(counts.sum(axis=1), axis=0)).to_numpy()
    u, singular_values, _ = np.linalg.svd(
        log_cpm - log_cpm.mean(0), full_matrices=False
    )
    scores = (
        u
        * singular_values
        * np.sign(u[np.abs(u).argmax(0), range(len(singular_values))])
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (name, k + 1, scores[i, k], variance_ratios[k])
        for i, name in enumerate(counts.index)
        for k in (0, 1)
    ]
    assert rows(comparison.sample_principal_components(spark, data_dir)) == list(
        map(pytest.approx, expected)
    )


def test_two_samples_yield_one_component_and_constant_counts_yield_null_correlation(
    spark, tmp_path
):
    read_positions = [("b", 1), ("a", 1), ("a", 1_001), ("outside", 5_000)]
    records = [record(sample_name=name, pos=pos) for name, pos in read_positions]
    data = write_tables(tmp_path, alignments=records, chrom_sizes=sizes(c=1_500))
    (_, _, score_a, variance_ratio), (_, _, score_b, _) = rows(
        comparison.sample_principal_components(spark, data)
    )
    assert score_a > 0 and (score_b, variance_ratio) == pytest.approx((-score_a, 1))
    assert [row[3] for row in rows(comparison.sample_correlation(spark, data))] == [
        None
    ] * 3


def test_blockwise_correlation_and_iterative_pca_match_numpy_for_many_samples(
    spark, tmp_path
):
    rng = np.random.default_rng(22)
    counts = rng.poisson(0.1 + rng.random((2_001, 2)) @ rng.random((2, 70)) ** 4)
    counts[:, 0] += 1
    records = [
        record(sample_name=f"{sample:04d}", pos=1_000 * tile + 1)
        for (sample, tile), n in np.ndenumerate(counts)
        for _ in range(n)
    ]
    data = write_tables(tmp_path, alignments=records, chrom_sizes=sizes(c=70_000))

    pairs_df = comparison.sample_correlation(spark, data).selectExpr(
        "int(sample_a) AS a", "int(sample_b) AS b", "*"
    )
    correlations = (
        pairs_df.select("a", "b", "pearson_r").toPandas().sort_values(["a", "b"])
    )
    assert np.allclose(
        correlations.pearson_r, np.corrcoef(counts)[np.triu_indices(2_001, 1)]
    )

    log_cpm = np.log2(1 + 1e6 * counts / counts.sum(axis=1, keepdims=True))
    u, singular_values, _ = np.linalg.svd(
        log_cpm - log_cpm.mean(0), full_matrices=False
    )
    expected_scores = (
        u
        * singular_values
        * np.sign(u[np.abs(u).argmax(0), range(len(singular_values))])
    )
    actual_scores = [
        row[2] for row in rows(comparison.sample_principal_components(spark, data))
    ]
    assert np.allclose(actual_scores, expected_scores[:, :2].ravel(), atol=1e-6)


def test_chromatin_state_clusters_are_compact_and_ordered_by_depth(
    spark, data_dir, duck, tmp_path
):
    counts = duck.sql(
        f"SELECT * FROM ({KILOBASE_TILE_COUNTS}) JOIN {GROUP_MEMBERS} USING (sample_name)"
    ).df()
    counts = counts.pivot_table(
        "n_records", ["chrom", "start_pos"], "sample_group", "sum"
    )
    states = comparison.cluster_chromatin_states(spark, data_dir, tmp_path).toPandas()
    states = states.set_index(["chrom", "start_pos"]).sort_index()
    assert (
        states.index.equals(counts.index)
        and (states.n_records == counts.sum(axis=1)).all()
    )
    features = np.log1p(counts.to_numpy())

    def squared_distances(labels):
        return np.array(
            [((features - features[labels == k].mean(0)) ** 2).sum(1) for k in range(5)]
        )

    labels = states.chromatin_state.to_numpy() - 1
    quintiles = (
        states.n_records.to_numpy().argsort(kind="stable").argsort() * 5 // len(states)
    )
    assert set(labels) == set(range(5))
    assert states.groupby("chromatin_state").n_records.mean().is_monotonic_increasing
    assert (squared_distances(labels).argmin(0) == labels).mean() >= 0.98
    assert (
        np.choose(labels, squared_distances(labels)).sum()
        <= np.choose(quintiles, squared_distances(quintiles)).sum()
    )
    groups = duck.sql(f"SELECT DISTINCT sample_group FROM {GROUP_MEMBERS}").fetchall()
    assert len(
        read_output_text(tmp_path / "chromatin_state_profiles").splitlines()
    ) == 1 + 5 * len(groups)


def test_state_count_is_limited_by_distinct_tile_profiles(spark, tmp_path):
    units = sheet(
        {"sample_name": "s", "sample_group": "g"}, {"sample_name": "ungrouped"}
    )
    records = [record(pos=1_001), record(pos=3_001), record(sample_name="ungrouped")]
    data = write_tables(
        tmp_path, alignments=records, chrom_sizes=sizes(c=3_500), sample_sheet=units
    )
    states = rows(
        comparison.cluster_chromatin_states(spark, data), "end_pos", "chromatin_state"
    )
    assert states == [(1_000, 1), (2_000, 2), (3_000, 1), (3_500, 2)]


def test_held_out_reproducibility_is_calibrated_and_no_worse_than_peak_score(
    spark, data_dir, duck, tmp_path
):
    predictions_df = predict_peak_reproducibility(spark, data_dir, tmp_path)
    assert_same_rows(
        predictions_df.drop("probability").toArrow(),
        duck.sql(PEAK_CONFIRMATION).to_arrow_table(),
    )
    saved_predictions = spark.read.parquet(
        f"{tmp_path}/peak_reproducibility/table"
    ).toPandas()
    assert saved_predictions.probability.between(0, 1).all()
    labelled = saved_predictions.dropna(subset="confirmed")
    confirmed = labelled.confirmed.astype(bool)

    def roc_auc(scores):
        return (scores.rank()[confirmed].mean() - (confirmed.sum() + 1) / 2) / (
            ~confirmed
        ).sum()

    assert roc_auc(labelled.probability) >= roc_auc(labelled.score) - 0.02
    assert labelled.probability.mean() == pytest.approx(confirmed.mean(), abs=0.05)
    reported_auc = float(
        read_output_text(tmp_path / "peak_reproducibility/quality").split()[2]
    )
    assert reported_auc == pytest.approx(roc_auc(labelled.probability), abs=0.005)

    model = PipelineModel.load(f"{tmp_path}/peak_reproducibility/model")
    unseen_df = table(
        spark, "peak_calls", [peak("only", 0, 0, signal_value=float("nan"), score=-5)]
    )
    assert (
        0
        <= reproducibility.score_peaks(peak_sets.with_confirmation(unseen_df), model)
        .first()
        .probability
        <= 1
    )


def test_peaks_are_scored_in_a_session_that_has_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("id")).collect()
    peaks_df = table(
        spark, "peak_calls", [peak("a", 0, 50 + i, score=i) for i in range(30)]
    )
    labelled_df = peaks_df.selectExpr(
        "*", "2 AS n_replicates", "score > 20 OR score % 4 = 0 AS confirmed"
    ).coalesce(1)
    model = reproducibility.fit_model(labelled_df)
    scored = rows(
        reproducibility.score_peaks(labelled_df, model), "score", "probability"
    )
    model.save(f"{tmp_path}/model")
    reloaded = (
        PipelineModel.load(f"{tmp_path}/model")
        .transform(labelled_df)
        .orderBy("score")
        .collect()
    )
    assert [probability for _, probability in scored] == pytest.approx(
        [row.odds[1] for row in reloaded]
    )


def test_two_sided_p_value_matches_erfc(spark):
    zscores_df = spark.range(-300, 300).selectExpr("id / 10D AS z")
    for z, p in zscores_df.selectExpr(
        "z", differential.two_sided_p_value("z")
    ).collect():
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-6, abs=0)


def test_detects_simulated_differential_binding_despite_unequal_depth(spark, tmp_path):
    rng, records = random.Random(10), []
    depths = {"wt1": 1, "wt2": 2, "wt3": 1, "kd1": 3, "kd2": 2, "kd3": 2}
    for name, depth in depths.items():
        records += [record(sample_name=name, rname="spikeIn_x")] * (50 * depth)
        for site in range(60):
            mean_count = (
                40
                * depth
                * rng.lognormvariate(0, 0.1)
                / (4 if name[:2] == "kd" and site < 40 else 1)
            )
            records += [
                record(sample_name=name, pos=1_000 * site + 1)
            ] * rng.binomialvariate(10**6, mean_count / 10**6)
    peak_fields = {"call_peaks": True, "peak_type": "narrow"}
    data = write_tables(
        tmp_path,
        alignments=records,
        chrom_sizes=sizes(c=10**5),
        sample_sheet=sheet(
            *(
                {"sample_name": name, "sample_group": name[:2], **peak_fields}
                for name in [*depths, "kd4"]
            )
        ),
        peak_calls=[
            peak(None, 1_000 * site, 1_000 * site + 99, sample_group="wt")
            for site in range(61)
        ],
    )
    result_df = comparison.differential_binding_test(
        spark, data, settings=Settings(contrasts=(("wt", "kd"),))
    )
    results = result_df.toPandas().sort_values("start_pos")
    depleted = results[:40]
    unchanged = results[40:60]
    empty = results[60:]
    assert (results.scaled_by == "spikein").all() and empty.q_value.isna().tolist() == [
        True
    ]
    assert (
        depleted.q_value < 0.01
    ).all() and depleted.log2_fold_change.mean() == pytest.approx(-2, abs=0.15)
    assert (unchanged.q_value < 0.05).sum() <= 2

    ranked = results.dropna().sort_values("p_value", ascending=False)
    expected_q_values = np.minimum.accumulate(
        ranked.p_value * 60 / np.arange(60, 0, -1)
    )
    assert ranked.q_value.tolist() == pytest.approx(
        expected_q_values.tolist(), rel=1e-9, abs=0
    )

    with pytest.raises(ValueError, match="typo"):
        comparison.differential_binding_test(
            spark, data, settings=Settings(contrasts=(("wt", "typo"),))
        )


def test_every_group_is_tested_against_its_baseline_or_reported(spark, tmp_path):
    members = {
        "lone": "a",
        "wt": "bc",
        "kd": "de",
        "single_end": "fg",
        "other": "h",
        "planned": "i",
        "broad": "j",
    }
    units = [
        {
            "sample_name": name,
            "sample_group": group,
            "call_peaks": True,
            "peak_type": "narrow",
        }
        for group, names in members.items()
        for name in names
    ]
    units[-1]["peak_type"] = "broad"
    contrasts = [
        ("kd", "wt"),
        ("kd", "wt"),
        ("wt", "wt"),
        ("lone", "other"),
        ("typo", "wt"),
        ("wt", None),
    ]
    data = write_tables(
        tmp_path / "data",
        alignments=[
            record(sample_name=name, flag=0 if name in "fg" else 99)
            for name in "abbcdefghj"
        ],
        chrom_sizes=sizes(c=999),
        sample_sheet=sheet(*units, {"sample_name": "k", "sample_group": "control"}),
        peak_calls=[peak(None, 0, 99, sample_group="wt")],
        group_contrasts=[
            dict(test_group=a, baseline_group=b, peak_type="narrow")
            for a, b in contrasts
        ],
    )

    def run_job(job, subdir, **settings):
        tested = rows(
            job(spark, data, tmp_path / subdir, Settings(**settings)),
            "baseline_group",
            "test_group",
        )
        report = read_output_text(
            tmp_path / subdir / "reports/untested_contrasts"
        ).splitlines()[1:]
        return tested, sorted(tuple(line.split("\t")[2:]) for line in report)

    untested = [
        ("broad", "no_baseline"),
        ("control", "no_peak_type"),
        ("planned", "no_reads"),
    ]
    wt_contrasts = [("wt", group) for group in ("kd", "lone", "other", "single_end")]
    assert run_job(comparison.differential_binding_test, "default") == (
        wt_contrasts,
        untested,
    )
    assert run_job(
        comparison.differential_binding_test, "chosen", baselines=("lone",)
    ) == (
        [("lone", group) for group in ("kd", "single_end", "wt")],
        sorted([*untested, ("other", "no_replicates")]),
    )
    assert run_job(comparison.listed_contrasts_test, "listed") == (
        [("wt", "kd")],
        [
            ("lone", "no_replicates"),
            ("typo", "unknown_group"),
            ("wt", "no_baseline"),
            ("wt", "same_group"),
        ],
    )
    with pytest.raises(ValueError, match="no_replicates"):
        run_job(
            comparison.differential_binding_test,
            "refused",
            contrasts=(("lone", "other"),),
        )


@pytest.mark.parametrize("shift, confirmed", [(0, True), (500, False)])
def test_peak_scoring_does_not_leak_labels_from_same_chromosome(
    spark, tmp_path, shift, confirmed
):
    peak_calls = [
        peak("a", 0, 50),
        peak("b", shift, shift + 50),
        peak("c", 0, 50, chrom="other", sample_group="solo"),
    ]
    predictions_df = predict_peak_reproducibility(
        spark, write_tables(tmp_path, peak_calls=peak_calls)
    )
    expected = [
        ("a", confirmed, 0.5),
        ("b", confirmed, 0.5),
        ("c", None, float(confirmed)),
    ]
    assert rows(predictions_df, "sample_name", "confirmed", "probability") == expected
