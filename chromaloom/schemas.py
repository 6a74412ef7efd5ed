"""Declared schemas of the input tables.

Intervals (`start_pos`, `end_pos`) are 0-based and half-open. Only the SAM fields `pos` and
`pnext` are 1-based.
"""

ALIGNMENTS = (
    "sample_name string, qname string, flag int, rname string, pos bigint, mapq int, "
    "cigar string, rnext string, pnext bigint, tlen bigint, seq string, qual string, "
    "tags array<string>, landed_at timestamp"
)
READ_PAIRS = (
    "sample_name string, unit_name string, read_index bigint, qname string, "
    "seq1 string, qual1 string, seq2 string, qual2 string, sequenced_at timestamp"
)
GENOME_LINES = "line_no bigint, genome string, defline string, bases string"
SIGNAL_TRACKS = (
    "sample_name string, frag_size string, chrom string, start_pos bigint, end_pos bigint, "
    "score double"
)
PEAK_CALLS = (
    "sample_group string, sample_name string, peak_type string, chrom string, start_pos bigint, "
    "end_pos bigint, peak_name string, score int, strand string, signal_value double, "
    "p_score double, q_score double, summit_offset int"
)
SAMPLE_SHEET = (
    "sheet_row bigint, sample_name string, unit_name string, fq1 string, fq2 string, sra string, "
    "read_format string, call_peaks boolean, input_sample string, peak_type string, "
    "sample_group string"
)
CHROM_SIZES = "chrom string, chrom_order bigint, chrom_size bigint"
KEEP_CHROMS = "chrom string"
BED_REGIONS = "region_set string, chrom string, start_pos bigint, end_pos bigint"
BARCODE_PANEL = "barcode_seq string, target_mark string, barcode string"
GROUP_CONTRASTS = (
    "contrast_id bigint, test_group string, baseline_group string, peak_type string"
)

TABLE_SCHEMAS = {
    "alignments": ALIGNMENTS,
    "read_pairs": READ_PAIRS,
    "genome_lines": GENOME_LINES,
    "signal_tracks": SIGNAL_TRACKS,
    "peak_calls": PEAK_CALLS,
    "sample_sheet": SAMPLE_SHEET,
    "chrom_sizes": CHROM_SIZES,
    "keep_chroms": KEEP_CHROMS,
    "bed_regions": BED_REGIONS,
    "barcode_panel": BARCODE_PANEL,
    "group_contrasts": GROUP_CONTRASTS,
}

# Column groups commonly used as join and grouping keys.
SAMPLE_KEY = ("sample_name",)
GROUP = ("sample_group",)
UNIT_KEY = ("sample_name", "unit_name")
TRACK_KEY = ("sample_name", "frag_size")
TRACK_NO_KEY = ("track_no",)
PEAK_GROUP_KEY = ("sample_group", "peak_type")
INTERVAL_COLUMNS = ("chrom", "start_pos", "end_pos")
MATE_COLUMNS = ("seq1", "qual1", "seq2", "qual2")

# Substring that identifies spike-in genome contigs by name.
SPIKEIN_TAG = "spikeIn_"


def get_table_columns(table: str) -> list[str]:
    return [field.split()[0] for field in TABLE_SCHEMAS[table].split(", ")]
