"""Classify unaligned read pairs by failure cause and find their most common k-mers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from chromaloom.functions import dna
from chromaloom.functions.dna import KMER_LENGTH
from chromaloom.schemas import UNIT_KEY
from chromaloom.utils.sizing import broadcast_if_small, collect_metadata_rows
from chromaloom.utils.sql import aggregate, assign, quoted

_PAIR_KEYS = (*UNIT_KEY, "read_index")
_BOTH_MATES = r"upper(concat_ws('\n', seq1, seq2))"


def with_failure_cause(pairs: DataFrame) -> DataFrame:
    """Add the `cause` to report if a pair fails to align, based on its trimmed mates and `placements`."""
    has_valid_mates = " AND ".join(
        f"(seq{mate} != '' AND length(seq{mate}) = length(qual{mate})) IS TRUE"
        for mate in (1, 2)
    )
    cause_by_mate_count = "array('unplaced', 'one_mate', 'discordant')[size(array_distinct(placements.mate))]"
    return assign(
        pairs, cause=f"if({has_valid_mates}, {cause_by_mate_count}, 'unusable_mate')"
    )


def with_untrimmed_mates(
    failed_pairs: DataFrame, raw_pairs: DataFrame, panel: DataFrame
) -> DataFrame:
    """Join failed pairs to their untrimmed mates.

    A barcode match on either strand sets `cause` to 'barcode', unless it is already 'unusable_mate'.
    """
    both_strands = f"explode(array(upper(barcode_seq), upper({dna.reverse_complement('barcode_seq')})))"
    barcode_pattern = "|".join(
        sorted(
            {
                re.escape(row[0])
                for row in collect_metadata_rows(panel.selectExpr(both_strands))
            }
        )
    )
    # Deduplicate raw pairs after the join, when there are few rows and duplicates are already co-located.
    mates = (
        raw_pairs.select(*_PAIR_KEYS, "qname", "seq1", "seq2")
        .join(failed_pairs.select(*_PAIR_KEYS, "cause"), list(_PAIR_KEYS))
        .distinct()
    )
    has_barcode = (
        f"{_BOTH_MATES} RLIKE {quoted(barcode_pattern)}" if barcode_pattern else "false"
    )
    return assign(
        mates, cause=f"if(cause != 'unusable_mate' AND {has_barcode}, 'barcode', cause)"
    )


def summarise_causes(failed_pairs: DataFrame, all_pairs: DataFrame) -> DataFrame:
    """Return the pair count, percentage of `all_pairs` and 20-mer found in the most pairs, per unit and cause."""
    keys = [*UNIT_KEY, "cause"]
    distinct_kmers_expr = f"array_distinct(regexp_extract_all({dna.to_base4_digits(_BOTH_MATES)}, '(?=([0-3]{{{KMER_LENGTH}}}))'))"
    kmers = assign(
        failed_pairs.selectExpr(*keys, f"explode({distinct_kmers_expr}) AS word"),
        word=dna.packed("word"),
    )
    top_kmers = aggregate(
        aggregate(kmers, [*keys, "word"], n="count(*)"),
        keys,
        top="min(struct(-n AS less, word))",
    )
    totals = broadcast_if_small(aggregate(all_pairs, UNIT_KEY, n_all="count(*)"))
    counts = aggregate(failed_pairs, keys, n_pairs="count(*)").join(
        totals, list(UNIT_KEY)
    )
    return counts.join(top_kmers, keys, "left").selectExpr(
        *keys,
        "n_pairs",
        "100D * n_pairs / n_all AS percent_of_unit",
        f"if(top IS NULL, NULL, {dna.unpack_kmer('coalesce(top.word, 0)')}) AS top_word",
        "coalesce(-top.less, 0) AS top_word_pairs",
    )
