"""Compute scaling factors from spike-in DNA.

Every sample receives the same amount of spike-in, so a higher percentage of spike-in reads means the
antibody released less chromatin. A sample's factor is the inverse of that percentage, and factors are
normalised so that the largest is 1. A sample without spike-in reads gets a null factor and does not
affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloom.schemas import SAMPLE_KEY, SPIKEIN_TAG
from chromaloom.utils.sizing import collect_or_materialize
from chromaloom.utils.sql import aggregate

_IS_SPIKEIN = f"contains(rname, '{SPIKEIN_TAG}')"


def count_reads_by_genome(records: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Count each sample's records on the reference and spike-in genomes. Supports streaming DataFrames."""
    return aggregate(
        records,
        SAMPLE_KEY,
        reference_reads=f"count_if(NOT {_IS_SPIKEIN})",
        spikein_reads=f"count_if({_IS_SPIKEIN})",
        **extra_aggregates,
    )


def sum_member_counts(
    counts: DataFrame, members: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum per-sample counts for each `by` group of `members`, treating missing samples as 0."""
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in counts.columns
        if name not in SAMPLE_KEY
    }
    return aggregate(members.join(counts, "sample_name", "left"), by, **sum_exprs)


def compute_genome_factors(counts: DataFrame) -> DataFrame:
    """Add read percentages and scaling factors computed from `reference_reads` and `spikein_reads`."""
    factors = counts.selectExpr(
        "*",
        "reference_reads + spikein_reads AS total_reads",
        "try_divide(100D * reference_reads, total_reads) AS percent_reference",
        "try_divide(100D * spikein_reads, total_reads) AS percent_spikein",
        "try_divide(1, percent_spikein) AS scaling_factor",
    )
    return normalize_to_max(factors)


def sum_barcode_reads(barcode_counts: DataFrame, library_sizes: DataFrame) -> DataFrame:
    """Sum each sample's barcode reads and join them to its library size, deduplicating both inputs first."""
    spikein_counts = aggregate(
        barcode_counts.distinct(), SAMPLE_KEY, n_spike_in_reads="sum(n_reads)"
    )
    joined = (
        library_sizes.distinct().join(spikein_counts, "sample_name", "left").fillna(0)
    )
    return joined.select(*SAMPLE_KEY, "n_spike_in_reads", "total_reads")


def barcode_factors(counts: DataFrame) -> DataFrame:
    """Add the spike-in percentage and its inverse, `scaling_factor`, from `n_spike_in_reads` and `total_reads`."""
    return counts.selectExpr(
        "*",
        "try_divide(100D * n_spike_in_reads, total_reads) AS percent_spike_in_reads",
        "try_divide(1, percent_spike_in_reads) AS scaling_factor",
    )


def normalize_to_max(factors: DataFrame) -> DataFrame:
    """Add `norm_scaling_factor`: `scaling_factor` divided by its maximum across all rows."""
    materialized = collect_or_materialize(factors)
    max_factor = materialized.selectExpr("max(scaling_factor)").scalar()
    return materialized.withColumn(
        "norm_scaling_factor", F.col("scaling_factor") / max_factor
    )
