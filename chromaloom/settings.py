"""User-configurable settings, held in one immutable object that every job accepts."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

_POSITIVE_INTEGERS = (
    "part_bytes",
    "trim_min_overlap",
    "max_seed_copies",
    "max_fragment",
    "bin_size",
    "single_end_length",
    "min_overlap",
    "min_replicates",
)
_OPTIONAL_POSITIVE_INTEGERS = ("rebin_width", "zscore_width", "genome_size")
_CHOICES = {
    "ratio_operation": ("log2", "ratio", "subtract"),
    "master_list": ("priority", "fused", "first"),
}
RESULT_FILES = ("alignments", "coverage", "zscore", "spikein")
_MULTI_CHOICES = {"track_exports": ("bedgraph", "bigwig"), "result_files": RESULT_FILES}

COVERAGE_SETTINGS = ("bin_size", "track_exports")
RATIO_SETTINGS = (*COVERAGE_SETTINGS, "ratio_operation", "pseudocount")
PEAK_SETTINGS = (
    "genome_size",
    "single_end_length",
    "keep_duplicates",
    "q_value",
    "broad_q_value",
)
# Pipeline outputs that support overrides, mapped to the settings each one can override.
_SECTIONS = {
    "sample_coverage": COVERAGE_SETTINGS,
    "group_coverage": COVERAGE_SETTINGS,
    "sample_ratio": RATIO_SETTINGS,
    "group_ratio": RATIO_SETTINGS,
    "narrow_peaks": PEAK_SETTINGS,
    "broad_peaks": PEAK_SETTINGS,
}


@dataclass(frozen=True)
class Settings:
    """Analysis options. The defaults suit paired-end short-read libraries."""

    # Reads and genome. Without `merge_lanes`, a sample with multiple units is an error.
    merge_lanes: bool = True
    use_spikein_genome: bool = True
    archive_dir: str = "data/sra"
    # Directory for a genome and index shared across experiments. By default they are stored with the outputs.
    genome_dir: str | None = None
    # Input split size in bytes for FASTQ and BAM files. Does not affect results.
    part_bytes: int = 16 * 2**20
    trim_min_overlap: int = 20
    trim_max_mismatch: float = 0.1

    # Alignment.
    allow_gaps: bool = False
    max_seed_copies: int = 100
    max_fragment: int = 5_000

    # Filtering. `quality_rule` is a SQL predicate that replaces the mapq and XS filter.
    min_mapq: int = 30
    quality_rule: str | None = None
    filter_chroms: bool = True
    small_below: int = 100
    large_from: int = 180

    # Tracks. Unset widths fall back to each track's narrowest run.
    bin_size: int = 10
    ratio_operation: str = "log2"
    pseudocount: float = 1.0
    rebin_width: int | None = 500
    zscore_width: int | None = None
    track_exports: tuple[str, ...] = ()

    # Peak calling. `genome_size` defaults to the total length of the retained chromosomes.
    genome_size: int | None = None
    single_end_length: int = 200
    keep_duplicates: bool = True
    q_value: float = 0.05
    broad_q_value: float = 0.1

    # Peak set comparison.
    min_overlap: int = 10
    min_replicates: int = 2
    master_list: str = "priority"

    # Differential binding: the baseline group for each peak type, or explicit (baseline, test) pairs.
    baselines: tuple[str, ...] = ()
    contrasts: tuple[tuple[str, str], ...] = ()

    # Full pipeline runs. `result_files` adds BAM and bigWig files by size class. `per_output` overrides
    # settings for one output type, e.g. {"group_coverage": {"bin_size": 50}}.
    result_files: tuple[str, ...] = ()
    per_output: Mapping[str, Mapping[str, Any]] | tuple = ()

    # Spike-in nucleosomes.
    target_mark: str = "H3K27me3"
    background_mark: str = "Unmodified"

    random_seed: int = 0

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(self, field.name, _freeze(getattr(self, field.name)))
        provided = [
            name
            for name in _OPTIONAL_POSITIVE_INTEGERS
            if getattr(self, name) is not None
        ]
        for name in (*_POSITIVE_INTEGERS, *provided):
            require_positive_integer(name, getattr(self, name))
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        for name, choices in _MULTI_CHOICES.items():
            if not set(getattr(self, name)) <= set(choices):
                raise ValueError(f"{name} may only hold {choices}")
        if not 0 < self.q_value <= self.broad_q_value < 1:
            raise ValueError("expected 0 < q_value <= broad_q_value < 1")
        if self.pseudocount <= 0:
            raise ValueError("pseudocount must be positive")
        for section, overrides in self.per_output:
            if section not in _SECTIONS or not dict(overrides).keys() <= set(
                _SECTIONS[section]
            ):
                raise ValueError(
                    f"per_output.{section} is not allowed as given; the choices are {_SECTIONS}"
                )
            self.for_output(section)

    def for_output(self, section: str | None) -> Settings:
        """Return the settings with the overrides for one output type applied."""
        return replace(
            self, per_output=(), **dict(dict(self.per_output).get(section, ()))
        )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML whose keys are the field names. `false` unsets an optional number."""
        values = tomllib.loads(text)
        if unknown_keys := sorted(set(values) - {field.name for field in fields(cls)}):
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        values |= {
            name: None
            for name in _OPTIONAL_POSITIVE_INTEGERS
            if values.get(name) is False
        }
        return cls(**values)

    def values(self, *names: str) -> dict[str, Any]:
        """Return the named settings as a dict, for recording an output's dependencies."""
        return {name: getattr(self, name) for name in names}


def require_positive_integer(name: str, value: Any) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")


def _freeze(value: Any) -> Any:
    """Recursively convert lists to tuples and mappings to sorted tuples of their items."""
    items = sorted(value.items()) if isinstance(value, Mapping) else value
    return tuple(map(_freeze, items)) if isinstance(items, list | tuple) else value


DEFAULTS = Settings()
