"""Jobs that query stored alignments by region without a full scan."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chromaloom.functions import sam
from chromaloom.operators.regions import (
    compute_covering_windows,
    fetch_regions,
    prefilter_by_regions,
    summarise_regions,
)
from chromaloom.plans.ingest import resolve_bam_files
from chromaloom.plans.run import Run
from chromaloom.plans.samples import AlignedSamples
from chromaloom.schemas import SAMPLE_KEY
from chromaloom.settings import DEFAULTS, Settings
from chromaloom.sources.bam import read_bam, with_records
from chromaloom.sources.file_parts import PART_BYTES


class RegionLookup(ABC):
    """Base class for region queries over the sorted alignments of `samples`."""

    samples: DataFrame

    @abstractmethod
    def near(self, regions: DataFrame, with_content: bool = True) -> DataFrame:
        """Return a superset of the mapped records overlapping the regions, pruned as far as the storage allows."""

    def records(self, regions: DataFrame) -> DataFrame:
        """Return each record that overlaps any of the regions exactly once, with all its fields."""
        return fetch_regions(self.near(regions).drop("span_end"), regions)

    def summary(self, regions: DataFrame) -> DataFrame:
        """Return the record count and depth per sample for each distinct row of `regions`."""
        return summarise_regions(
            self.near(regions, with_content=False), regions, self.samples
        )


class StoredLookup(RegionLookup):
    """Region lookup over a run's filtered records, which are sorted and stored on first use if not already stored."""

    def __init__(self, run: Run) -> None:
        aligned_samples = AlignedSamples(run, whole_records=True).remember()
        self._stored = aligned_samples.stored_records()
        self.samples = aligned_samples.stored_samples()

    def near(self, regions: DataFrame, with_content: bool = True) -> DataFrame:
        return prefilter_by_regions(self._stored, regions)


class BamLookup(RegionLookup):
    """Region lookup over the mapped records of `<sample>.bam` files. Unindexed files require a full scan."""

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], part_bytes: int = PART_BYTES
    ) -> None:
        self._files = with_records(resolve_bam_files(spark, paths))
        self._part_bytes = part_bytes
        self.samples = self._files.select(*SAMPLE_KEY).distinct()

    def near(self, regions: DataFrame, with_content: bool = True) -> DataFrame:
        records_df = read_bam(
            self._files,
            with_content,
            self._part_bytes,
            compute_covering_windows(regions),
        )
        return prefilter_by_regions(
            records_df.filter(sam.MAPPED).selectExpr(
                "*", f"{sam.SPAN_END} AS span_end"
            ),
            regions,
        )


def look_up_regions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the record count and depth per sample and BED region. Later lookups reuse the stored records."""
    run = Run(spark, data_dir, out_dir, settings)
    return StoredLookup(run).summary(run.table("bed_regions"))
