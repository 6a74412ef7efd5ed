"""Tests for deriving the experimental design from the sample sheet and for parsing settings."""

import pytest

from chromaloom import Settings
from chromaloom.operators import design
from tests.support import rows, sheet, table


def test_pooled_peaks_use_named_controls_and_ratios_use_whole_control_group(spark):
    treatment_fields = {"sample_group": "tf", "call_peaks": True, "peak_type": "narrow"}
    units = sheet(
        {"sample_name": "tf2", "input_sample": "other", **treatment_fields},
        {
            "sample_name": "tf1",
            "unit_name": "b",
            "input_sample": None,
            **treatment_fields,
        },
        {
            "sample_name": "tf1",
            "unit_name": "a",
            "input_sample": "igg1",
            **treatment_fields,
        },
        {"sample_name": "igg1", "sample_group": "igg"},
        {"sample_name": "igg2", "sample_group": "igg"},
    )
    comparisons_df = design.get_comparisons(
        design.outputs(table(spark, "sample_sheet", units))
    )
    assert rows(
        comparisons_df.filter("sample_role = 'control'"),
        "comparison",
        "output_name",
        "sample_name",
    ) == [
        ("group_ratio", "tf", "igg1"),
        ("group_ratio", "tf", "igg2"),
        ("pooled_peaks", "tf", "igg1"),
        ("pooled_peaks", "tf", "other"),
        ("sample", "tf1", "igg1"),
        ("sample", "tf2", "other"),
    ]


def test_peaks_are_requested_only_when_all_rows_agree(spark):
    units = sheet(
        {
            "sample_name": "a",
            "sample_group": "mixed",
            "call_peaks": True,
            "peak_type": "narrow",
        },
        {
            "sample_name": "b",
            "sample_group": "mixed",
            "call_peaks": True,
            "peak_type": "broad",
        },
        {
            "sample_name": "c",
            "sample_group": "unsure",
            "call_peaks": None,
            "peak_type": "broad",
        },
    )
    requested_df = design.get_requested_outputs(
        design.outputs(table(spark, "sample_sheet", units))
    )
    assert rows(requested_df.filter("kind != 'coverage'"), "name", "kind") == [
        ("a", "narrow_peaks"),
        ("b", "broad_peaks"),
    ]


def test_local_path_takes_precedence_over_sra_accession(spark):
    units = sheet(
        {"sample_name": "both", "sra": "X1"},
        {"sample_name": "single", "fq1": None, "sra": "X2", "read_format": "SE"},
        {"sample_name": "neither", "fq1": None},
    )
    files_df = design.resolve_fastq_paths(
        table(spark, "sample_sheet", units), "archive"
    )
    expected = [("both", "a"), ("both", "b"), ("single", "archive/se/X2.fastq.gz")]
    assert rows(files_df, "sample_name", "file_path") == expected


def test_settings_are_read_from_toml():
    settings = Settings.from_toml('bin_size = 50\ncontrasts = [["wt", "kd"]]')
    assert (settings.bin_size, settings.contrasts, settings.min_mapq) == (
        50,
        (("wt", "kd"),),
        30,
    )
    assert Settings.from_toml("rebin_width = false").rebin_width is None


@pytest.mark.parametrize(
    "line",
    [
        "min_overlap = 1.5",
        "min_overlap = true",
        "bin_size = 0",
        "binsize = 5",
        'master_list = "all"',
        "q_value = 0.5",
    ],
)
def test_invalid_settings_are_rejected(line):
    with pytest.raises(ValueError, match=line.split()[0]):
        Settings.from_toml(line)
