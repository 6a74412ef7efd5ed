"""End-to-end tests for importing experiment data and running jobs from the CLI."""

import gzip
import random
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from chromaloom import cli
from chromaloom.operators.design import OUTPUT_KEYS
from chromaloom.plans.coverage import control_depth_factors
from chromaloom.plans.peak_sets import filter_peaks_by_replicates
from chromaloom.plans.peak_signal import (
    peak_signal_from_files,
    reproducible_peak_signal,
)
from chromaloom.plans.run import Run
from chromaloom.plans.tracks import zscore_tracks
from chromaloom.utils.files import list_names
from chromaloom.utils.sql import assign
from tests.support import (
    random_bases,
    record,
    reverse_complement,
    rows,
    sheet,
    sizes,
    write_tables,
)

SHEET_COLUMNS = "sample_name unit_name fq1 fq2 sra read_format call_peaks input peak_type sample_group".split()
SHARED_SITE, LONE_SITE = 5_000, 15_000
SITES = {"rep1": [SHARED_SITE, LONE_SITE], "rep2": [SHARED_SITE], "igg": []}


def write_raw_files(directory):
    """Write raw experiment inputs, including a synthetic genome and reads enriched at each sample's sites."""
    rng = random.Random(12)
    genome = random_bases(rng, 20_000)
    (directory / "genome.fa").write_text(f">chr1 invented\n{genome}\n")
    (directory / "spikein.fa").write_text(f">chr1\n{random_bases(rng, 500)}\n")
    (directory / "keep.txt").write_text("chr1\n")
    (directory / "settings.toml").write_text('track_exports = ["bedgraph", "bigwig"]\n')
    sheet_rows = [SHEET_COLUMNS]
    for name, sites in SITES.items():
        starts = rng.choices(range(19_800), k=150) + [
            site - rng.randrange(150) for site in sites * 60
        ]
        fragments = [genome[start : start + 150] for start in starts]
        paths = [directory / f"{name}_{mate}.fastq.gz" for mate in (1, 2)]
        for path, reads in zip(paths, (fragments, map(reverse_complement, fragments))):
            text = "".join(
                f"@r{i}\n{read[:50]}\n+\n{'I' * 50}\n" for i, read in enumerate(reads)
            )
            path.write_bytes(gzip.compress(text.encode()))
        design_fields = (
            ["TRUE", "igg", "narrow", "tf"] if sites else ["FALSE", "", "", ""]
        )
        sheet_rows.append([name, name, *map(str, paths), "", "PE", *design_fields])
    (directory / "sheet.tsv").write_text("\n".join(map("\t".join, sheet_rows)))


def test_depth_factors_match_hand_computed_values(spark, tmp_path):
    treatment_fields = {"call_peaks": True, "input_sample": "igg", "sample_group": "g"}
    controls = (
        {"sample_name": name, "sample_group": "blank"} for name in ("igg", "igg2")
    )
    units = sheet(
        *({"sample_name": name, **treatment_fields} for name in ("a", "b", "lost")),
        *controls,
    )
    records = [
        record(sample_name=name)
        for name, n in {"a": 8, "b": 1, "igg": 2, "igg2": 1}.items()
        for _ in range(n)
    ]
    data = write_tables(
        tmp_path, alignments=records, chrom_sizes=sizes(c=99), sample_sheet=units
    )
    assert rows(control_depth_factors(spark, data)) == [
        ("individual", "a", 8, 2, 0.25, 1),
        ("individual", "b", 1, 2, 1, 0.5),
        ("individual", "lost", 0, 2, None, None),
        ("merged", "g", 9, 3, pytest.approx(1 / 3), 1),
    ]


def import_results(directory, **changed):
    """Write and import peak and track files, with overrides from `changed`, and return the data directory."""
    format_peak = "c\t{}\t{}\tp\t9\t.\t2.5\t-1\t3\t5\n".format
    replicates = (
        f"{name}\tu\ta\tb\t\tPE\tTRUE\t\tnarrow\ttf" for name in ("r1", "r_small")
    )
    files_by_option = {
        "sheet": {"sheet.tsv": "\n".join(["\t".join(SHEET_COLUMNS), *replicates])},
        "chrom-sizes": {"genome.sizes": "c\t100"},
        "keep-chroms": {"keep.txt": "c"},
        "peaks": {
            "tf_peaks.narrowPeak": format_peak(0, 30) + format_peak(60, 90),
            "r1_peaks.narrowPeak": format_peak(0, 30) + format_peak(60, 90),
            "r_small.narrowPeak": format_peak(20, 40),
        },
        "tracks": {
            "r_small.bedGraph": "track name=x\nc\t0\t20\t3\nc\t20\t40\t2\nc\t40\t60\t1\n",
            "tf_large.bdg": "c\t0\t20\t1\n",
        },
    }
    cli_args = []
    for option, files in files_by_option.items():
        cli_args.append(f"--{option}")
        for name, text in (files | changed.get(option, {})).items():
            (directory / name).write_text(text)
            cli_args.append(str(directory / name))
    cli.main(["import", f"--data={directory}/data", *cli_args])
    return f"{directory}/data"


def test_jobs_run_on_imported_peak_and_track_files(spark, tmp_path):
    data = import_results(tmp_path)
    assert rows(
        filter_peaks_by_replicates(spark, data), "sample_group", "end_pos", "p_score"
    ) == [("tf", 30, None)]
    assert rows(zscore_tracks(spark, data), "score") == [(None,), (-1,), (0,), (1,)]
    expected_signal = [
        ("r_small", "total", "tf", "narrow", "c", 0, 30, 30, pytest.approx(2 / 3), 1),
        ("tf", "large", "tf", "narrow", "c", 0, 30, 0, None, None),
    ]
    assert rows(reproducible_peak_signal(spark, data)) == expected_signal
    files = (
        [str(path) for path in tmp_path.glob(pattern)]
        for pattern in ("*.narrowPeak", "*.b*")
    )
    assert rows(peak_signal_from_files(Run(spark, data), *files)) == expected_signal


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "option, name, text",
    [
        ("peaks", "cut.broadPeak", "c\t0\t5\n"),
        ("tracks", "nan.bdg", "c\t0\t5\tNaN\n"),
        ("tracks", "stacked.bdg", "c\t0\t5\t1\nc\t4\t9\t1\n"),
    ],
)
def test_malformed_file_raises_error_with_file_name(
    spark, tmp_path, option, name, text
):
    with pytest.raises(Exception, match=name):
        import_results(tmp_path, **{option: {name: text}})


def test_list_command_shows_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.get_jobs()) > 90 and all(
        len(line.split()) > 5 for line in lines
    )


def test_aligned_reads_can_be_imported_filtered_and_streamed(spark, tmp_path, capsys):
    sam_lines = [
        f"{name}\t0\tc\t{pos}\t42\t5M\t*\t0\t0\t*\t*"
        for name, pos in (("in", 1), ("out", 51), ("far", 91))
    ]
    files_by_option = {
        "sheet": ("sheet.tsv", "\t".join(SHEET_COLUMNS)),
        "sam": ("s.sam", "\n".join(sam_lines)),
        "chrom-sizes": ("genome.sizes", "c\t100"),
        "keep-chroms": ("keep.txt", "c"),
        "keep-regions": ("keep.bed", "c\t0\t60"),
        "exclude-regions": ("exclude.bed", "c\t50\t51"),
        "barcode-panel": ("panel.csv", "target,barcode,sequence\nUnmodified,A,ACGT"),
    }
    for name, text in files_by_option.values():
        (tmp_path / name).write_text(text)
    path_args = [f"--data={tmp_path}/data", f"--out={tmp_path}/out"]
    cli.main(
        [
            "import",
            path_args[0],
            *(
                f"--{option}={tmp_path / name}"
                for option, (name, _) in files_by_option.items()
            ),
        ]
    )

    cli.main(["run", "filter_by_regions", *path_args, f"--save={tmp_path}/kept"])
    assert rows(spark.read.parquet(f"{tmp_path}/kept")) == [("s", "in", 0, "c", 0, 5)]
    capsys.readouterr()
    cli.main(
        [
            "watch",
            "coverage",
            *path_args,
            f"--landing={tmp_path}/data/alignments.parquet",
        ]
    )
    assert capsys.readouterr().out.count("|s ") == 3
