"""Detect toxic passages as maximal scoring segments of token log-odds.

Each word stem's log-odds of occurring in toxic text are estimated from labelled documents, with a
Dirichlet prior that shrinks rare stems towards even odds (Monroe et al. 2008). A single linear scan
then finds all maximal scoring segments of a text. An extreme-value distribution, fitted to the
segments of clean documents, determines which are significant for a text of that length, so scattered
matches do not inflate a long text's score and a short toxic passage is not diluted. The evidence of
the significant passages is summed and mapped to a probability.

The stem selection thresholds are tuned by leave-one-out cross-validation on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from chromaloom.llm.batches import EncodedWords, blocks, to_list_array
from chromaloom.llm.frames import sample_labelled_texts, store, select_texts
from chromaloom.llm.segments import (
    ExtremeValueDistribution,
    fit_sigmoid,
    find_maximal_segments,
)
from chromaloom.utils.sql import aggregate

# A word's stems are its prefixes of these lengths plus the whole word, so inflected forms share stems.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
        "words": pa.string(),
    }
)
_VALIDATION_FIELDS = "choice long, toxic boolean, n_tokens long"
_SCAN_SCHEMA = pa.schema(
    {"evidence": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings and the significance threshold for passages."""

    # Maximum number of labelled documents to train on, sampled by a hash of the id.
    max_training_rows: int = 40_000
    # Pseudocount added to each stem, split between the labels in proportion to their total counts.
    prior_weight: float = 1.0
    # Search grid for the corresponding `ScoringParams` fields. Earlier values win ties.
    min_log_odds: tuple[float, ...] = (3.5, 2.5, 1.5)
    min_support: tuple[float, ...] = (8.0, 4.0)
    halving_support: tuple[float, ...] = (8.0, 32.0)
    max_p_value: float = 0.05


@dataclass(frozen=True)
class ScoringParams:
    """Parameters for converting a stem's occurrence counts to a score."""

    # Thresholds for selecting a stem. Support is its log-likelihood ratio against even odds.
    min_log_odds: float
    min_support: float
    # Support at which log-odds are halved. The shrinkage offsets the bias of selecting from very many stems.
    halving_support: float
    prior_weight: float
    toxic_share: float
    # Pooled log-odds of the tokens with no selected stem. Estimated after the other parameters.
    harmless_log_odds: float = 0.0

    def log_odds(self, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        total = np.maximum(n_toxic + n_clean, 1)
        scaled_toxic = n_toxic / self.toxic_share
        scaled_clean = n_clean / (1 - self.toxic_share)
        support = n_toxic * np.log(
            np.maximum(scaled_toxic, 1) / total
        ) + n_clean * np.log(np.maximum(scaled_clean, 1) / total)
        log_odds = np.log(
            (scaled_toxic + self.prior_weight) / (scaled_clean + self.prior_weight)
        )
        is_selected = (support >= self.min_support) & (log_odds >= self.min_log_odds)
        return np.where(
            is_selected,
            log_odds * support / (support + self.halving_support),
            self.harmless_log_odds,
        )


@dataclass(frozen=True)
class Lexicon:
    """Table of candidate toxic stems (`stem`, `n_toxic`, `n_clean`), bounded in size by the training sample.

    A stem is counted once per distinct word containing it in each document, so different forms add to
    the count but repeating a word does not. Whole-word stems end in a space.
    """

    uses: pa.Table

    def scores(
        self,
        tokens: EncodedWords,
        param_grid: Sequence[ScoringParams],
        training_labels: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield the log-odds of each token's highest-scoring stem for each parameter set.

        If `training_labels` is given, each text is scored with its own counts excluded (leave-one-out).
        """
        lexicon_indices = pc.index_in(
            _extract_stems(tokens.vocabulary), self.uses["stem"].combine_chunks()
        )
        stems_by_word = _to_word_matrix(lexicon_indices)
        matched_tokens = np.flatnonzero((stems_by_word >= 0).any(axis=1)[tokens.codes])
        key_codes, row_word_keys = pd.factorize(
            tokens.rows[matched_tokens] << 32 | tokens.codes[matched_tokens]
        )
        key_indices, rows, stems = _find_stem_occurrences(row_word_keys, stems_by_word)
        n_toxic, n_clean = (
            self.uses[name].to_numpy()[stems] for name in ("n_toxic", "n_clean")
        )
        if training_labels is not None:
            row_stem_codes, _ = pd.factorize(rows << 32 | stems)
            doc_counts = np.bincount(row_stem_codes)[row_stem_codes]
            n_toxic = n_toxic - doc_counts * training_labels[rows]
            n_clean = n_clean - doc_counts * ~training_labels[rows]
        for params in param_grid:
            word_scores, scores = (
                np.full(size, params.harmless_log_odds)
                for size in (len(row_word_keys), len(tokens.codes))
            )
            np.maximum.at(word_scores, key_indices, params.log_odds(n_toxic, n_clean))
            scores[matched_tokens] = word_scores[key_codes]
            yield scores


@dataclass(frozen=True)
class ToxicityModel:
    """Token scoring, the null distribution of segment scores, and the sigmoid mapping evidence to probability."""

    lexicon: Lexicon
    weighing: ScoringParams
    max_p_value: float
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model to `labels.toxic`, skipping null labels and deduplicating identical texts.

    Everything except the lexicon is fitted on leave-one-out scores: each labelled text is scanned with
    its own counts subtracted from the lexicon. The scoring parameters with the lowest log loss are kept.
    Unless both classes are present, the model scores every text with the smoothed fraction of toxic
    labels, which is 0.5 if there are no labels at all.
    """
    labelled = sample_labelled_texts(
        documents, labels, "toxic", settings.max_training_rows
    )
    train_df = store(
        aggregate(labelled, ["text"], doc_id="min(doc_id)", toxic="max(label) > 0")
    )
    lexicon, param_grid = _fit_lexicon(train_df, settings)
    param_grid = _estimate_neutral_log_odds(train_df, lexicon, param_grid)
    segments = _left_out_segments(train_df, lexicon, param_grid)
    fits = [
        _calibrate(segments.filter(pc.field("choice") == i), settings.max_p_value)
        for i in range(len(param_grid))
    ]
    best_params, (_, null_dist, *sigmoid_coefs) = min(
        zip(param_grid, fits), key=lambda trial: round(trial[1][0], 6)
    )
    is_selected = (
        best_params.log_odds(
            *(lexicon.uses[name].to_numpy() for name in ("n_toxic", "n_clean"))
        )
        > 0
    )
    return ToxicityModel(
        Lexicon(lexicon.uses.filter(is_selected)),
        best_params,
        settings.max_p_value,
        null_dist,
        *sigmoid_coefs,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, evidence, passages) for every row, where `score` is the toxicity probability.

    `passages` lists all significant passages in order, each with its half-open token range and its
    words. Tokens are lower-cased runs of letters and digits. `evidence` is the sum of the passages'
    negative log p-values, or that of the best segment if none is significant.

    Scores depend only on the text, so identical texts score the same. Null or empty texts have zero
    evidence and the lowest score, and long texts are not truncated. Duplicate rows are each scored.
    Other columns are ignored, and an empty input gives an empty result.
    """
    scanned = _scan_texts(select_texts(documents), model)
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.log1p("evidence")))
    return scanned.select("doc_id", score.alias("score"), "evidence", "passages")


def _tokenize(texts: pa.Array) -> EncodedWords:
    raw_words = EncodedWords.of(texts)
    return raw_words.rewritten(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )


def _extract_stems(words: pa.Array) -> pa.Array:
    """Return the whole words followed by their prefixes of each stem length, null where a word is too short."""
    whole_words = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type)
    )
    lengths = pc.utf8_length(words)
    prefixes = (
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
        for n in STEM_LENGTHS
    )
    return pa.concat_arrays([whole_words, *prefixes])


def _to_word_matrix(numbers: pa.Array) -> np.ndarray:
    """Reshape indices aligned with the `_extract_stems` output to one row per word, with -1 for nulls."""
    return numbers.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T


def _find_stem_occurrences(
    row_word_keys: np.ndarray, stems_by_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key index, row and stem of each stem occurrence, given distinct `row << 32 | word` keys."""
    stems = stems_by_word[row_word_keys & (2**32 - 1)]
    key_indices, _ = np.nonzero(stems >= 0)
    return key_indices, row_word_keys[key_indices] >> 32, stems[stems >= 0]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        tokens = _tokenize(block["text"])
        encoded_stems = _extract_stems(tokens.vocabulary).dictionary_encode()
        _, rows, stems = _find_stem_occurrences(
            pd.unique(tokens.rows << 32 | tokens.codes),
            _to_word_matrix(encoded_stems.indices),
        )
        row_stem_keys, counts = np.unique(rows << 32 | stems, return_counts=True)
        rows, stems = np.divmod(row_stem_keys, 2**32)
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
        n_toxic, n_clean, max_clean = np.zeros(
            (3, len(encoded_stems.dictionary)), np.int64
        )
        np.add.at(n_toxic, stems, counts * is_toxic)
        np.add.at(n_clean, stems, counts * ~is_toxic)
        np.maximum.at(max_clean, stems, counts * ~is_toxic)
        yield pa.record_batch(
            {
                "stem": encoded_stems.dictionary,
                "n_toxic": n_toxic,
                "n_clean": n_clean,
                "most_clean": max_clean,
            }
        )


def _fit_lexicon(
    train_df: DataFrame, settings: ToxicitySettings
) -> tuple[Lexicon, list[ScoringParams]]:
    """Build the candidate lexicon and the parameter grid.

    A stem is kept if any parameter set selects it, or would select it with one clean text left out.
    """
    partial_counts = train_df.mapInArrow(
        _count_stems, "stem string, n_toxic long, n_clean long, most_clean long"
    )
    agg_exprs = {
        "n_toxic": "sum(n_toxic)",
        "n_clean": "sum(n_clean)",
        "least_clean": "sum(n_clean) - max(most_clean)",
    }
    counts = store(aggregate(partial_counts, ["stem"], **agg_exprs))
    toxic_share = (
        counts.selectExpr("(sum(n_toxic) + 1) / (sum(n_toxic + n_clean) + 2)").first()[
            0
        ]
        or 0.5
    )
    search_space = settings.min_log_odds, settings.min_support, settings.halving_support
    loosest_params = ScoringParams(
        *map(min, search_space), settings.prior_weight, toxic_share
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                loosest_params.log_odds(
                    batch["n_toxic"].to_numpy(), batch["least_clean"].to_numpy()
                )
                > 0
            )

    candidates = (
        counts.where("n_toxic > 0")
        .mapInArrow(filter_candidates, counts.schema)
        .drop("least_clean")
        .toArrow()
    )
    return Lexicon(candidates.combine_chunks()), [
        ScoringParams(*values, settings.prior_weight, toxic_share)
        for values in product(*search_space)
    ]


def _left_out_scores(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    param_grid: Sequence[ScoringParams],
) -> Iterator[tuple[dict, EncodedWords, np.ndarray]]:
    """Yield per-text columns, tokens and leave-one-out token scores for each block and parameter set.

    The `choice` column holds the index into `param_grid`.
    """
    for block in blocks(batches):
        tokens = _tokenize(block["text"])
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
        for param_index, scores in enumerate(
            lexicon.scores(tokens, param_grid, is_toxic)
        ):
            yield {
                "choice": np.full(len(block), param_index),
                "toxic": is_toxic,
                "n_tokens": tokens.lengths,
            }, tokens, scores


def _estimate_neutral_log_odds(
    train_df: DataFrame, lexicon: Lexicon, param_grid: Sequence[ScoringParams]
) -> list[ScoringParams]:
    """Estimate the log-odds of neutral tokens, capped just below zero so they always lower a passage's score."""

    def count_neutral_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns, tokens, scores in _left_out_scores(batches, lexicon, param_grid):
            yield pa.record_batch(
                columns | {"n_harmless": tokens.sum_per_text(scores <= 0)}
            )

    counts = train_df.mapInArrow(
        count_neutral_tokens, f"{_VALIDATION_FIELDS}, n_harmless double"
    )
    means = aggregate(
        counts, ["choice", "toxic"], share="avg((n_harmless + 1) / (n_tokens + 1))"
    )
    neutral_rates = {
        (param_index, is_toxic): rate for param_index, is_toxic, rate in means.collect()
    }
    estimates = (
        np.log(neutral_rates.get((i, True), 1) / neutral_rates.get((i, False), 1))
        for i in range(len(param_grid))
    )
    return [
        replace(params, harmless_log_odds=min(round(log_odds, 9), -1e-4))
        for params, log_odds in zip(param_grid, estimates)
    ]


def _left_out_segments(
    train_df: DataFrame, lexicon: Lexicon, param_grid: Sequence[ScoringParams]
) -> pa.Table:
    """Collect the leave-one-out segment scores (`totals`) for each labelled text and parameter set."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, tokens, scores in _left_out_scores(batches, lexicon, param_grid):
            n_segments = np.zeros(len(tokens.lengths), np.int64)
            totals = []
            for row in np.unique(tokens.rows[scores > 0]):
                segments = find_maximal_segments(
                    scores[tokens.offsets[row] : tokens.offsets[row + 1]]
                )
                n_segments[row] = len(segments)
                totals += (total for _, _, total in segments)
            yield pa.record_batch(
                columns | {"totals": to_list_array(np.array(totals, float), n_segments)}
            )

    return train_df.mapInArrow(
        scan_partition, f"{_VALIDATION_FIELDS}, totals array<double>"
    ).toArrow()


def _calibrate(
    texts: pa.Table, max_p_value: float
) -> tuple[float, ExtremeValueDistribution, float, float]:
    """Fit the null distribution and sigmoid to the labelled texts. Return (log loss, distribution, intercept, slope)."""
    is_toxic = texts["toxic"].to_numpy()
    n_tokens = texts["n_tokens"].to_numpy()
    totals_per_text = texts["totals"].combine_chunks()
    rows = pc.list_parent_indices(totals_per_text).to_numpy()
    totals = totals_per_text.flatten().to_numpy()
    null_dist = ExtremeValueDistribution.fit(
        n_tokens[~is_toxic].sum(),
        (~is_toxic[rows]).sum(),
        totals[~is_toxic[rows]].sum(),
    )
    evidence = np.log1p(
        _compute_evidence(
            null_dist.surprise(totals, n_tokens[rows]), rows, len(texts), max_p_value
        )
    )
    intercept, slope = fit_sigmoid(evidence, is_toxic)
    loss = np.logaddexp(
        0, np.where(is_toxic, -1, 1) * (intercept + slope * evidence)
    ).sum()
    return float(loss), null_dist, intercept, slope


def _compute_evidence(
    neg_log_p: np.ndarray, rows: np.ndarray, n_texts: int, max_p_value: float
) -> np.ndarray:
    """Sum the negative log p-values of each text's significant segments, falling back to its best segment."""
    evidence = np.bincount(
        rows, neg_log_p * (neg_log_p >= -np.log(max_p_value)), n_texts
    ).astype(float)
    np.maximum.at(evidence, rows, neg_log_p)
    return evidence


def _scan_texts(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with `evidence` and `passages`."""

    def scan_text(vocabulary: pa.Array, codes: np.ndarray, scores: np.ndarray) -> dict:
        if not (segments := find_maximal_segments(scores)):
            return {"evidence": 0.0, "passages": []}
        neg_log_p = model.law.surprise(
            np.array([total for _, _, total in segments]), len(codes)
        )
        passages = []
        for index in np.flatnonzero(neg_log_p >= -np.log(model.max_p_value)):
            start, stop, total = segments[index]
            words = " ".join(
                vocabulary.take(codes[start:stop]).to_numpy(zero_copy_only=False)
            )
            passages.append((start, stop, total, np.exp(-neg_log_p[index]), words))
        (evidence,) = _compute_evidence(
            neg_log_p, np.zeros(len(segments), np.int64), 1, model.max_p_value
        )
        return {"evidence": evidence, "passages": passages}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens = _tokenize(block["text"])
            (scores,) = model.lexicon.scores(tokens, [model.weighing])
            per_text = (
                np.split(values, tokens.offsets[1:-1])
                for values in (tokens.codes, scores)
            )
            results = pa.RecordBatch.from_pylist(
                [scan_text(tokens.vocabulary, *args) for args in zip(*per_text)],
                _SCAN_SCHEMA,
            )
            passthrough = block.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *results.columns],
                [*passthrough.schema.names, *_SCAN_SCHEMA.names],
            )

    return texts.mapInArrow(
        scan_partition,
        StructType([*texts.drop("text").schema, *from_arrow_schema(_SCAN_SCHEMA)]),
    )
