"""Shared SQL fragments for the jobs' DuckDB reference queries.

The SQL is deliberately naive: it expands bins and bases and uses plain inequality joins, so it
independently verifies the tiling and other optimisations in the Spark code. Use it on small tables only.
"""

HAS_XS = (
    "coalesce(len(list_filter(tags, lambda tag: starts_with(tag, 'XS:'))) > 0, false)"
)

KEPT_CHROM_SIZES = (
    "(SELECT * FROM chrom_sizes WHERE chrom IN (SELECT chrom FROM keep_chroms))"
)

UNIQUE_ALIGNMENTS = (
    f"(SELECT * FROM alignments WHERE flag & 4 = 0 AND mapq >= 30 AND NOT {HAS_XS})"
)

FILTERED_ALIGNMENTS = f"(SELECT * FROM {UNIQUE_ALIGNMENTS} WHERE rname IN (SELECT chrom FROM {KEPT_CHROM_SIZES}))"

SPAN_END = "(pos - 1 + list_sum(regexp_extract_all(cigar, '([0-9]+)[MDN=X]', 1)::BIGINT[]))::BIGINT"

PAIRED_FRAGMENTS = f"""(
    SELECT sample_name, qname, mapq, rname AS chrom, least(pos, pnext) - 1 AS start_pos,
           least(pos, pnext) - 1 + abs(tlen) AS end_pos
    FROM {FILTERED_ALIGNMENTS}
    WHERE flag & (1 + 2 + 64) = 1 + 2 + 64 AND flag & (256 + 512 + 2048) = 0 AND tlen != 0
)"""

SAMPLES = """(
    SELECT sample_name, sample_group FROM sample_sheet
    QUALIFY row_number() OVER (PARTITION BY sample_name ORDER BY sheet_row) = 1
)"""

UNITS = "(SELECT DISTINCT sample_name, unit_name FROM sample_sheet)"

GROUP_MEMBERS = "(SELECT DISTINCT sample_group, sample_name FROM sample_sheet WHERE sample_group IS NOT NULL)"

POOLED_PEAKS = "(SELECT * FROM peak_calls WHERE sample_name IS NULL)"

REPLICATE_PEAKS = "(SELECT * FROM peak_calls WHERE sample_name IS NOT NULL)"


def first_sheet_rows_sql(key: str) -> str:
    """Return SQL for the first sample sheet row per sample or group, with the peak settings all its rows share."""
    return f"""(
        SELECT {key} AS name, input_sample, sample_group,
               bool_and(coalesce(call_peaks, false)) OVER mine AS call_peaks,
               if(bool_and(coalesce(peak_type, '') = 'narrow') OVER mine, 'narrow',
                  if(bool_and(coalesce(peak_type, '') = 'broad') OVER mine, 'broad', NULL)) AS peak_type
        FROM sample_sheet WHERE {key} IS NOT NULL
        WINDOW mine AS (PARTITION BY {key})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY sample_name, unit_name, sheet_row) = 1
    )"""


def overlap_length_sql(left: str, right: str) -> str:
    return f"(least({left}.end_pos, {right}.end_pos) - greatest({left}.start_pos, {right}.start_pos))"


def runs(
    intervals: str, keys: str, value_column: str, extra_aggregates: str = ""
) -> str:
    """Return SQL that merges adjacent `intervals` with equal `value_column`, also selecting `extra_aggregates`."""
    return f"""
        SELECT {keys}, chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos, {value_column} {extra_aggregates}
        FROM (
            SELECT *, sum(opens) OVER (PARTITION BY {keys}, chrom ORDER BY start_pos) AS run_no
            FROM (
                SELECT *, if(lag(end_pos) OVER along = start_pos AND lag({value_column}) OVER along = {value_column},
                             0, 1) AS opens
                FROM {intervals} WINDOW along AS (PARTITION BY {keys}, chrom ORDER BY start_pos)
            )
        )
        GROUP BY {keys}, chrom, run_no, {value_column}"""


def regions(intervals: str, keys: str, max_gap: str = "0") -> str:
    """Return SQL that assigns the same `region_no` to `intervals` that overlap or are at most `max_gap` apart."""
    window_spec = f"PARTITION BY {keys}, chrom ORDER BY start_pos, end_pos"
    return f"""(
        SELECT * EXCLUDE (opens), sum(opens) OVER ({window_spec}) AS region_no
        FROM (
            SELECT *, if(start_pos <= {max_gap} + max(end_pos) OVER (
                {window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0, 1) AS opens
            FROM {intervals}
        )
    )"""


def genome_bins_sql(chrom_sizes: str, bin_width: int) -> str:
    return f"""(
        SELECT chrom, start_pos, least(start_pos + {bin_width}, chrom_size) AS end_pos
        FROM (SELECT *, unnest(range(0, chrom_size, {bin_width})) AS start_pos FROM {chrom_sizes})
    )"""


def bin_counts_sql(
    alignments: str, keys: str, bin_width: int, chrom_sizes: str = "chrom_sizes"
) -> str:
    """Return SQL that counts the `alignments` with an aligned base in each bin per track, including empty bins."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS record_no FROM {alignments}),
        operations AS (
            SELECT {keys}, record_no, rname AS chrom, right(op, 1) AS code, op[:-2]::BIGINT AS bases,
                   pos - 1 + sum(op[:-2]::BIGINT) OVER (PARTITION BY record_no ORDER BY nth) AS reached
            FROM (
                SELECT *, unnest(ops) AS op, generate_subscripts(ops, 1) AS nth
                FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+[MDN=X]') AS ops FROM numbered)
            )
        ),
        aligned_bases AS (
            SELECT *, unnest(range((reached - bases)::BIGINT, reached::BIGINT)) AS base
            FROM operations WHERE code IN ('M', '=', 'X')
        ),
        counted AS (
            SELECT {keys}, chrom, base // {bin_width} * {bin_width} AS start_pos, count(DISTINCT record_no) AS n
            FROM aligned_bases JOIN chrom_sizes USING (chrom) WHERE base < chrom_size GROUP BY ALL
        )
        SELECT {keys}, chrom, start_pos, end_pos, coalesce(n, 0) AS score
        FROM (SELECT * FROM (SELECT DISTINCT {keys} FROM numbered), {genome_bins_sql(chrom_sizes, bin_width)})
        LEFT JOIN counted USING ({keys}, chrom, start_pos)
    )"""


def size_classes_sql(alignments: str) -> str:
    return f"""(
        SELECT *, 'total' AS frag_size FROM {alignments}
        UNION ALL SELECT *, 'small' FROM {alignments} WHERE abs(tlen) < 100
        UNION ALL SELECT *, 'large' FROM {alignments} WHERE abs(tlen) >= 180
    )"""
