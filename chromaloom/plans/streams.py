"""Build streaming jobs by name from an experiment's lookup tables and settings."""

from __future__ import annotations

from chromaloom.plans.run import Run
from chromaloom.streaming import alignments, reads
from chromaloom.streaming.job import StreamJob, watch

# Maps each stream name to the input table whose files it consumes.
STREAM_INPUTS = {
    "filtered_alignments": "alignments",
    "coverage": "alignments",
    "spikein_factors": "alignments",
    "barcode_counts": "read_pairs",
    "read_yield": "read_pairs",
}


def build_stream_job(
    run: Run, name: str, landing_dir: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build the streaming job `name`, which reads Parquet files as they arrive in `landing_dir`."""
    stream_df = watch(run.spark, landing_dir, STREAM_INPUTS[name], files_per_batch)
    output_dir = run.path(f"live_{name}")
    match name:
        case "filtered_alignments":
            return alignments.append_filtered(
                stream_df, run.kept, output_dir, run.settings
            )
        case "coverage":
            return alignments.upsert_coverage(
                stream_df, run.kept, output_dir, run.settings
            )
        case "spikein_factors":
            return alignments.watch_spikein_factors(stream_df, output_dir, run.settings)
        case "barcode_counts":
            return reads.count_barcodes(
                stream_df, run.table("barcode_panel"), output_dir
            )
        case _:
            return reads.track_yield(stream_df, output_dir)
