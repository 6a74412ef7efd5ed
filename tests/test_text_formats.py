"""Tests for text format readers and writers: output file contents and input validation."""

import gzip

import pyarrow.parquet as pq
import pytest

from chromaloom.schemas import SAMPLE_KEY, TRACK_KEY
from chromaloom.sources import fasta, fastq, metadata, peak_files, sam, tracks
from chromaloom.sources.layout import write_table
from chromaloom.utils.sizing import create_local_df
from tests.support import (
    INTERVAL_SCHEMA,
    pair,
    record,
    rows,
    sizes,
    table,
    read_output_text,
)

SHEET_HEADER = "sample_name\tunit_name\tfq1\tfq2\tsra\tread_format\tcall_peaks\tinput\tpeak_type\tsample_group"
EDGE_CASE_NAMES = [
    "",
    " ",
    "007",
    "null",
    "~a",
    "a/b=c%41+",
    "29°C",
    "*[x]{y}?:#",
    'it\'s "q" \\ ${x}',
    "..",
]


def write_text_file(directory, name, text):
    content = text.encode()
    (directory / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    return str(directory / name)


def test_edge_case_partition_values_round_trip(spark, tmp_path):
    names_df = create_local_df(
        spark,
        [(name, 1) for name in [*EDGE_CASE_NAMES, None]],
        "sample_name string, n int",
    )
    assert rows(write_table(names_df, f"{tmp_path}/t", SAMPLE_KEY)) == rows(names_df)
    assert all(path.name.isascii() for path in (tmp_path / "t").iterdir())


def test_writers_refuse_to_overwrite(spark, tmp_path):
    write_text_file(tmp_path, "precious", "keep")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_reads_sample_sheet_exported_from_spreadsheet(spark, tmp_path):
    text = f"{SHEET_HEADER}\r\nb \tb1\tx\ty\t\tPE\tTRUE\tigg\tbroad\tg\r\nigg\tigg\t\t\tX1\tSE\tFALSE\t\t\t"
    assert rows(
        metadata.read_sample_sheet(spark, write_text_file(tmp_path, "sheet.tsv", text))
    ) == [
        (1, "b ", "b1", "x", "y", None, "PE", True, "igg", "broad", "g"),
        (2, "igg", "igg", None, None, "X1", "SE", False, None, None, None),
    ]


def test_sample_sheet_with_missing_column_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns sra"):
        metadata.read_sample_sheet(
            spark,
            write_text_file(tmp_path, "sheet.tsv", SHEET_HEADER.replace("sra\t", "")),
        )


def test_reads_auxiliary_metadata_files(spark, tmp_path):
    panel_path = write_text_file(
        tmp_path, "panel.csv", "\ufefftarget,barcode,sequence\r\nUnmodified,A,ACGT\r\n"
    )
    assert rows(metadata.read_barcode_panel(spark, panel_path)) == [
        ("ACGT", "Unmodified", "A")
    ]
    chrom_list_path = write_text_file(tmp_path, "keep.txt", "chr1\r\n\r\nchr2 ")
    assert rows(metadata.read_chrom_list(spark, chrom_list_path)) == [
        (None,),
        ("chr1",),
        ("chr2 ",),
    ]
    fai_path = write_text_file(
        tmp_path, "genome.fai", "z\t10\t3\t60\t61\na\t20\t9\t60\t61\n"
    )
    assert rows(metadata.read_chrom_sizes(spark, fai_path)) == [
        ("a", 1, 20),
        ("z", 0, 10),
    ]
    bed_path = write_text_file(
        tmp_path, "regions.bed", "track name=x\n# note\nc\t0\t5\tname\n\n"
    )
    assert rows(metadata.read_regions(spark, bed_path)) == [("c", 0, 5)]
    stats_path = write_text_file(
        tmp_path, "a+b_filtered c_unfiltered.idxstats", "*\t0\t0\t7\n"
    )
    assert rows(metadata.read_mapping_stats(spark, [stats_path])) == [
        ("a+b_filtered c", "unfiltered", "*", 0, 0, 7)
    ]


def test_fastq_round_trip_keeps_mates_in_sync(spark, tmp_path):
    pairs = [
        pair("ACGT", f"{i:03b}", read_index=-i, qname=f"q{i} note", qual1="@@+@")
        for i in range(8)
    ]
    fastq.write_fastq(table(spark, "read_pairs", pairs), f"{tmp_path}/fastq")
    parts = sorted((tmp_path / "fastq/sample_name=s/unit_name=u/mate=2").glob("part-*"))
    assert gzip.decompress(parts[0].read_bytes()).startswith(b"@q7 note\n111\n+\nIII\n")

    loaded_df = fastq.ingest_fastq(
        fastq.list_fastq(spark, f"{tmp_path}/fastq"), f"{tmp_path}/table"
    )
    expected = [
        (n, entry["qname"], "@@+@", entry["seq2"])
        for n, entry in enumerate(pairs[::-1])
    ]
    assert rows(loaded_df, "record_no", "qname", "qual1", "seq2") == expected


# These files are intentionally corrupt.
@pytest.mark.parametrize(
    "second_file, complaint",
    [
        ("", "unequal record counts"),
        ("@q\nAC\n+\nII\n" * 2, "unequal record counts"),
        ("@q\nAC\n+\n", "cut-off record"),
        ("@q\nAC\n+\nI", "cut-off record"),
        ("AC\n+\nII\n@q\n", "malformed record"),
    ],
)
def test_corrupt_fastq_is_rejected(spark, tmp_path, second_file, complaint):
    paths = write_text_file(tmp_path, "1.fq.gz", "@q\nAC\n+\nII\n"), write_text_file(
        tmp_path, "2.fq", second_file
    )
    with pytest.raises(Exception, match=complaint):
        fastq.read_fastq(
            create_local_df(spark, [("s", "u", 0, *paths)], fastq.MANIFEST)
        ).collect()


def test_fasta_is_wrapped_and_in_genome_order(spark, tmp_path):
    chunks = [("a", 0, "n"), ("z", 160, "C"), ("z", 0, "A" * 160)]
    chunks_df = create_local_df(
        spark, chunks, "chrom string, chunk_start long, seq string"
    )
    fasta.write_fasta(
        chunks_df,
        table(spark, "chrom_sizes", sizes(z=161, empty=0, a=1)),
        f"{tmp_path}/g",
    )
    content = gzip.decompress(
        b"".join(part.read_bytes() for part in sorted(tmp_path.glob("g/part-*")))
    )
    assert content.decode().split() == [
        ">z",
        "A" * 80,
        "A" * 80,
        "C",
        ">empty",
        ">a",
        "n",
    ]


def test_fasta_lines_keep_order_and_header_across_file_splits(spark, tmp_path):
    path = write_text_file(
        tmp_path,
        "big.fa",
        ">one x\n" + "".join(f"{i}\n" for i in range(2, 120_000)) + ">two\nA",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    lines_df = fasta.read_fasta(session, path)
    non_filler_df = lines_df.filter("defline != 'one x' OR bases != string(line_no)")
    expected = [(1, "one x", ""), (120_000, "two", ""), (120_001, "two", "A")]
    assert rows(non_filler_df, "line_no", "defline", "bases") == expected


def test_sam_has_header_and_sorted_records(spark, tmp_path):
    records = [
        record(qname="u", rname="*"),
        record(rname="a", tags=["AS:i:0", 'CO:Z:"x" ']),
        record(rname="z"),
    ]
    sam.write_sam(
        table(spark, "alignments", records),
        f"{tmp_path}/sam",
        table(spark, "chrom_sizes", sizes(z=9, a=8)),
    )
    assert read_output_text(tmp_path / "sam/sample_name=s").replace(
        "\t", "|"
    ).splitlines() == [
        "@HD|VN:1.6|SO:coordinate",
        "@SQ|SN:z|LN:9",
        "@SQ|SN:a|LN:8",
        "q|99|z|1|42|10M|=|1|10|*|*",
        'q|99|a|1|42|10M|=|1|10|*|*|AS:i:0|CO:Z:"x" ',
        "u|99|*|1|42|10M|=|1|10|*|*",
    ]


def test_malformed_sam_lines_are_quarantined(spark, tmp_path):
    # The last two lines are intentionally malformed.
    lines = [
        "@CO|note",
        "@q|0|c|5|9|1M|*|0|0|A|I|XS:i:1",
        "short|0|c",
        "q|0|c|five|9|1M|*|0|0|A|I",
    ]
    valid_df, malformed_df = sam.read_sam(
        spark,
        [write_text_file(tmp_path, "a b.sam", "\n".join(lines).replace("|", "\t"))],
    )
    assert rows(valid_df, "sample_name", "qname", "pos", "tags") == [
        ("a b", "@q", 5, ["XS:i:1"])
    ]
    assert rows(malformed_df, "reason") == [("too_few_fields",), ("unreadable_number",)]


def test_track_part_files_are_in_genome_order(spark, tmp_path):
    expected = [
        (chrom, start, start + 1, start / 7)
        for chrom in ("z", "a", "unknown")
        for start in range(500)
    ]
    runs = [(name, "total", *run) for run in expected[::-1] for name in ("s", "t")]
    runs_df = create_local_df(
        spark,
        runs,
        f"sample_name string, frag_size string, {INTERVAL_SCHEMA}, score double",
    )
    chrom_sizes_df = table(spark, "chrom_sizes", sizes(z=999, a=999))
    partition = "sample_name=s/frag_size=total"

    tracks.write_bedgraph(runs_df, f"{tmp_path}/text", TRACK_KEY, chrom_sizes_df)
    assert read_output_text(tmp_path / "text" / partition) == "".join(
        "\t".join(map(str, run)) + "\n" for run in expected
    )
    tracks.write_tracks(runs_df, f"{tmp_path}/table", TRACK_KEY, chrom_sizes_df)
    parts = [
        pq.ParquetFile(part).read()
        for part in sorted((tmp_path / "table" / partition).glob("part-*"))
    ]
    assert len(parts) > 1
    assert [
        tuple(run.values()) for part in parts for run in part.to_pylist()
    ] == expected


def test_malformed_bedgraph_line_is_rejected(spark, tmp_path):
    # The line is intentionally malformed: it has no score.
    with pytest.raises(Exception, match="cannot read score"):
        tracks.read_bedgraph(
            spark, write_text_file(tmp_path, "t.bdg", "c\t0\t5\n")
        ).collect()


def test_all_peak_formats_are_written_per_output_and_gapped_peaks_span_domain(
    spark, tmp_path
):
    score_schema = "peak_name string, score int, signal_value double, p_score double, q_score double"
    block_schema = "n_blocks int, block_starts string, block_sizes string"
    domains = [
        ("s", "c", start, start + 100, "p", 5, 2.0, 1.5, 0.5, *block_fields)
        for start, block_fields in (
            (0, (0, "", "")),
            (200, (2, "0,60", "20,40")),
            (400, (1, "10", "20")),
        )
    ]
    peaks_df = create_local_df(
        spark,
        domains,
        f"name string, {INTERVAL_SCHEMA}, {score_schema}, {block_schema}",
    )
    peak_files.write_called_peaks(
        peaks_df,
        str(tmp_path),
        "broad",
        create_local_df(spark, [("s",), ("none",)], "name string"),
    )

    gapped_blocks = [
        line.split("\t")[9:12]
        for line in read_output_text(tmp_path / "gappedPeak/name=s").splitlines()
    ]
    assert gapped_blocks == [
        ["2", "1,1", "0,99"],
        ["2", "20,40", "0,60"],
        ["3", "1,20,1", "0,10,99"],
    ]
    assert (
        read_output_text(tmp_path / "broadPeak/name=none")
        == read_output_text(tmp_path / "gappedPeak/name=none")
        == ""
    )
    assert (
        read_output_text(tmp_path / "peak_table/name=none").split()
        == peaks_df.columns[1:]
    )
    loaded_df = peak_files.read_peaks(spark, f"{tmp_path}/broadPeak", "broad", ["name"])
    assert rows(loaded_df, *peaks_df.columns[:9]) == [domain[:9] for domain in domains]
