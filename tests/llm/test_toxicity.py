"""Test maximal segments against a reference implementation and the toxicity model on injected synthetic insults."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chromaloom.llm import toxicity
from chromaloom.llm.segments import (
    ExtremeValueDistribution,
    fit_sigmoid,
    find_maximal_segments,
)
from chromaloom.llm.toxicity import score_toxicity, train_toxicity_model
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_rows_with_duplicates,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grunkle", "grunkles", "grunkled", "snarf", "blorg"]


def reference_maximal_segments(scores, low, high):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, low, a),
            (a, b, total),
            *reference_maximal_segments(scores, b, high),
        ]
        if total > 0
        else []
    )


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 4), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_extreme_value_distribution_has_expected_false_positive_rate():
    rng = np.random.default_rng(15)
    word_scores = np.where(
        rng.random((2_000, 500)) < 0.01, rng.exponential(2, (2_000, 500)), -1
    )
    segment_scores = [
        np.array([score for _, _, score in find_maximal_segments(row)])
        for row in word_scores
    ]
    distribution = ExtremeValueDistribution.fit(
        word_scores.size, sum(map(len, segment_scores)), sum(map(sum, segment_scores))
    )
    false_positives = [
        (distribution.surprise(scores, 500) > -np.log(0.05)).any()
        for scores in segment_scores
    ]
    assert np.mean(false_positives) == pytest.approx(0.05, abs=0.015)


def test_fit_sigmoid_recovers_parameters_and_keeps_slope_non_negative():
    rng = np.random.default_rng(16)
    x = 4 * rng.random(20_000)
    is_positive = rng.random(20_000) < 1 / (1 + np.exp(3 - 2 * x))
    assert fit_sigmoid(x, is_positive) == pytest.approx((-3, 2), abs=0.15)
    assert fit_sigmoid(x, ~is_positive)[1] == 0


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    texts = [
        " ".join(
            f"{random_text(rng, 20)} {rng.choice(INSULTS) if i % 6 == 0 else ''}"
            for _ in range(5)
        )
        for i in range(240)
    ]
    labels = [(i, int(i % 6 == 0)) for i in range(240)] + [
        (240, 1),
        (241, 0),
        (242, None),
        (249, 0),
    ]
    return train_toxicity_model(
        documents(spark, make_rows_with_duplicates(texts + EDGE_CASE_TEXTS)),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_detects_all_toxic_passages_in_long_text_including_unseen_word_forms(
    spark, model
):
    rng = random.Random(18)
    text = f"{random_text(rng, 9_000)} SNARF, you blorg!! {random_text(rng, 9_000)} Grunkling snarfs {random_text(rng, 9_000)}"
    (result,) = score_toxicity(documents(spark, [text]), model).collect()
    assert [
        (passage.start, passage.stop, passage.words) for passage in result.passages
    ] == [
        (9_000, 9_003, "snarf you blorg"),
        (18_003, 18_005, "grunkling snarfs"),
    ]
    assert result.score > 0.8


def test_log_odds_leave_one_out_scores_and_probabilities_match_python_reference(spark):
    rng = random.Random(28)
    examples = [
        (
            f"{random_text(rng, 30)} {' '.join(rng.sample(INSULTS, 2)) * (n % 4 == 0)}",
            n % 4 == 0,
        )
        for n in range(120)
    ]
    labels_df = create_local_df(
        spark,
        [(n, int(is_toxic)) for n, (_, is_toxic) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    fitted_model = train_toxicity_model(
        documents(spark, [text for text, _ in examples]), labels_df
    )
    params = fitted_model.weighing

    def get_stems(word):
        return [f"{word} ", *(word[:n] for n in range(3, 9) if n <= len(word))]

    def score_words(text, train_examples):
        counts = Counter(
            (stem, is_toxic)
            for train_text, is_toxic in train_examples
            for word in set(train_text.split())
            for stem in get_stems(word)
        )

        def compute_log_odds(stem):
            scaled_toxic = counts[stem, True] / params.toxic_share
            scaled_clean = counts[stem, False] / (1 - params.toxic_share)
            class_counts = (
                (counts[stem, True], scaled_toxic),
                (counts[stem, False], scaled_clean),
            )
            support = sum(
                n * math.log(scaled / (counts[stem, True] + counts[stem, False]))
                for n, scaled in class_counts
                if n
            )
            raw_log_odds = math.log((scaled_toxic + 1) / (scaled_clean + 1))
            meets_thresholds = (
                support >= params.min_support and raw_log_odds >= params.min_log_odds
            )
            return (
                raw_log_odds * support / (support + params.halving_support)
                if meets_thresholds
                else params.harmless_log_odds
            )

        return [
            max(map(compute_log_odds, get_stems(word)))
            for word in re.findall(r"\w+", text)
        ]

    (leave_one_out_scores,) = fitted_model.lexicon.scores(
        toxicity._tokenize(pa.array([examples[0][0]])), [params], np.array([True])
    )
    assert leave_one_out_scores.tolist() == pytest.approx(
        score_words(examples[0][0], examples[1:])
    )
    assert params.harmless_log_odds == pytest.approx(math.log(31 / 33), rel=0.2)

    text = f"snarf {random_text(rng, 3)} blorg {random_text(rng, 150)} grunkled"
    segment_scores = [
        score
        for _, _, score in reference_maximal_segments(
            score_words(text, examples), 0, 156
        )
    ]
    p_values = [
        -math.expm1(
            -fitted_model.law.rate * 156 * math.exp(-fitted_model.law.decay * score)
        )
        for score in segment_scores
    ]
    evidence = max(
        -math.log(min(p_values)),
        sum(-math.log(p_value) for p_value in p_values if p_value <= 0.05),
    )
    probability = 1 / (
        1
        + math.exp(-fitted_model.intercept - fitted_model.slope * math.log1p(evidence))
    )
    assert rows(score_toxicity(documents(spark, [text]), fitted_model), "score") == [
        (pytest.approx(probability),)
    ]


def test_non_toxic_and_edge_case_texts_get_minimum_score(spark, model):
    records = make_rows_with_duplicates(
        [*EDGE_CASE_TEXTS, random_text(random.Random(19), 300)]
    )
    actual = rows(score_toxicity(documents(spark, records), model))
    assert (
        actual == [(doc_id, actual[0][1], 0, []) for doc_id, _ in sorted(records)]
        and 0 < actual[0][1] < 0.05
    )


def test_handles_empty_labels_and_empty_corpus(spark, model):
    assert rows(score_toxicity(documents(spark, []), model)) == []
    docs_df = documents(spark, ["snarf", None])
    untrained_model = train_toxicity_model(
        docs_df, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert rows(score_toxicity(docs_df, untrained_model), "score") == [(0.5,), (0.5,)]
