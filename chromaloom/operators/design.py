"""Derive the experimental design (units, replicates and controls) from the sample sheet.

Outputs exist at two levels: per sample (`individual`) and per replicate group (`merged`).
Both are keyed by (`level`, `name`), so a single query plan can compute them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chromaloom.schemas import GROUP, SAMPLE_KEY, UNIT_KEY
from chromaloom.utils.sizing import broadcast_if_small
from chromaloom.utils.sql import aggregate, assign, over, quoted, union

INDIVIDUAL = "individual"
MERGED = "merged"
OUTPUT_KEYS = ("level", "name")


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Validate the sample sheet and return one row per sheet row and failed check."""

    def conflict_expr(by: tuple[str, ...], columns: str) -> str:
        return f"min(struct({columns})) {over(by)} != max(struct({columns})) {over(by)}"

    shared_cols = "read_format, call_peaks, peak_type"
    checks = {
        "duplicate_unit": f"sheet_row > min(sheet_row) {over(UNIT_KEY)}",
        "no_reads": "fq1 IS NULL AND sra IS NULL",
        "missing_fq2": "read_format = 'PE' AND fq1 IS NOT NULL AND fq2 IS NULL",
        "bad_read_format": "(read_format IN ('PE', 'SE')) IS NOT TRUE",
        "missing_call_peaks": "call_peaks IS NULL",
        "bad_peak_type": "call_peaks AND (peak_type IN ('narrow', 'broad')) IS NOT TRUE",
        "missing_group": "sample_group IS NULL",
        "unknown_control": "input_sample IS NOT NULL AND control_is_listed IS NULL",
        "units_disagree": conflict_expr(
            SAMPLE_KEY, f"{shared_cols}, input_sample, sample_group"
        ),
        "group_disagrees": f"sample_group IS NOT NULL AND {conflict_expr(GROUP, shared_cols)}",
    }
    known_samples = samples(sheet).selectExpr(
        "sample_name AS input_sample", "true AS control_is_listed"
    )
    checked = assign(sheet.join(known_samples, "input_sample", "left"), **checks)
    check_results = checked.unpivot(
        ["sheet_row", *UNIT_KEY], list(checks), "problem", "applies"
    )
    return check_results.filter("applies").select("sheet_row", "problem", *UNIT_KEY)


def samples(sheet: DataFrame) -> DataFrame:
    """Return the distinct samples, each with the group from its first sheet row."""
    return aggregate(sheet, SAMPLE_KEY, sample_group="min_by(sample_group, sheet_row)")


def get_units(sheet: DataFrame) -> DataFrame:
    """Return the distinct sequencing units."""
    return sheet.select(*UNIT_KEY).distinct()


def get_group_members(sheet: DataFrame) -> DataFrame:
    """Return the distinct (group, sample) pairs, excluding rows with a null group."""
    return (
        sheet.filter("sample_group IS NOT NULL").select(*GROUP, *SAMPLE_KEY).distinct()
    )


def resolve_fastq_paths(sheet: DataFrame, archive_dir: str) -> DataFrame:
    """Resolve the FASTQ path for each unit and mate. A local path takes precedence over an SRA accession."""
    deduplicated = assign(
        sheet, nth=f"row_number() {over(UNIT_KEY, 'sheet_row')}"
    ).filter("nth = 1")
    archive_literal = quoted(archive_dir)
    path_expr = f"""CASE
        WHEN mate = 2 AND read_format = 'SE' THEN NULL
        WHEN fq1 IS NOT NULL THEN if(mate = 1, fq1, fq2)
        WHEN read_format = 'SE' THEN concat({archive_literal}, '/se/', sra, '.fastq.gz')
        ELSE concat({archive_literal}, '/pe/', sra, '_', mate, '.fastq.gz')
    END"""
    mates = deduplicated.selectExpr("*", "explode(array(1, 2)) AS mate")
    return mates.selectExpr(
        *UNIT_KEY,
        "mate",
        "if(fq1 IS NULL, 'sra', 'local') AS origin",
        f"{path_expr} AS file_path",
    ).filter("file_path IS NOT NULL")


def outputs(sheet: DataFrame) -> DataFrame:
    """Aggregate the sheet's settings into one row per sample and one row per group.

    `call_peaks` and `peak_type` are set only if all rows agree. `input_sample` and `first_group`
    come from the first row ordered by sample, unit and sheet row. `peak_controls` holds that single
    control for a sample, and the distinct controls of all replicates for a group.
    """
    level_expr = f"stack(2, '{INDIVIDUAL}', sample_name, '{MERGED}', sample_group) AS (level, name)"
    first_value_template = "min_by({}, struct(sample_name, unit_name, sheet_row))"
    return aggregate(
        sheet.selectExpr("*", level_expr).filter("name IS NOT NULL"),
        OUTPUT_KEYS,
        members="sort_array(collect_set(sample_name))",
        call_peaks="bool_and(call_peaks IS TRUE)",
        peak_type="""CASE
            WHEN bool_and(call_peaks IS TRUE AND peak_type <=> 'narrow') THEN 'narrow'
            WHEN bool_and(call_peaks IS TRUE AND peak_type <=> 'broad') THEN 'broad'
        END""",
        input_sample=first_value_template.format("input_sample"),
        first_group=first_value_template.format("sample_group"),
        peak_controls=f"""if(
            level = '{MERGED}',
            sort_array(collect_set(input_sample)),
            array_compact(array({first_value_template.format("input_sample")})))""",
    )


def with_ratio_controls(outputs: DataFrame) -> DataFrame:
    """Add the denominator of each ratio track: its `control_name` and the samples in `ratio_controls`.

    A sample is divided by its control. A group is divided by the whole group containing its first
    replicate's control, which can differ from the controls used for its pooled peaks.
    """
    sample_to_group = outputs.filter(f"level = '{INDIVIDUAL}'").selectExpr(
        "name AS input_sample", "first_group AS control_group"
    )
    group_members = outputs.filter(f"level = '{MERGED}'").selectExpr(
        "name AS control_group", "members AS control_members"
    )
    control_groups = broadcast_if_small(
        sample_to_group.join(group_members, "control_group")
    )
    is_merged = f"level = '{MERGED}'"
    return assign(
        outputs.join(control_groups, "input_sample", "left"),
        control_name=f"if({is_merged}, control_group, input_sample)",
        ratio_controls=f"if({is_merged}, coalesce(control_members, array()), peak_controls)",
    ).drop("control_group", "control_members")


def members(outputs: DataFrame) -> DataFrame:
    """Explode each output into one row per pooled sample."""
    return outputs.selectExpr(*OUTPUT_KEYS, "explode(members) AS sample_name")


def explode_roles(outputs: DataFrame, controls_col: str, *extra_cols: str) -> DataFrame:
    """Return one row per output, `sample_role` and sample, reading the controls from `controls_col`."""
    return union(
        *(
            outputs.selectExpr(
                *OUTPUT_KEYS,
                *extra_cols,
                f"'{role}' AS sample_role",
                f"explode({column}) AS sample_name",
            )
            for role, column in (("treatment", "members"), ("control", controls_col))
        )
    )


def get_comparisons(outputs: DataFrame) -> DataFrame:
    """Return the treatment and control samples of every comparison requested in the sheet."""
    requested = with_ratio_controls(outputs).filter("call_peaks")
    peak_roles = assign(
        explode_roles(requested, "peak_controls"),
        comparison=f"if(level = '{MERGED}', 'pooled_peaks', 'sample')",
    )
    ratio_roles = assign(
        explode_roles(requested.filter(f"level = '{MERGED}'"), "ratio_controls"),
        comparison="'group_ratio'",
    )
    return union(peak_roles, ratio_roles).selectExpr(
        "comparison", "name AS output_name", "sample_role", "sample_name"
    )


def get_requested_outputs(outputs: DataFrame) -> DataFrame:
    """Return one row per requested track or peak set, with its `kind`, `members` and `controls`."""
    kind_expr = f"""explode(array_compact(array(
        'coverage',
        if(call_peaks AND input_sample IS NOT NULL, 'ratio', NULL),
        peak_type || '_peaks',
        if(level = '{MERGED}' AND peak_type IS NOT NULL, 'reproducible_peaks', NULL)
    ))) AS kind"""
    controls_expr = """CASE kind
        WHEN 'coverage' THEN array() WHEN 'ratio' THEN ratio_controls ELSE peak_controls
    END AS controls"""
    requested = with_ratio_controls(outputs).selectExpr("*", kind_expr)
    return requested.selectExpr(
        *OUTPUT_KEYS, "peak_type", "members", "kind", controls_expr
    )
