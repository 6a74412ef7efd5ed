"""Test the class model against a reference implementation and exchange clustering against known word classes."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from chromaloom.llm import bigram_tiles, class_model, frames
from chromaloom.llm.class_model import END, score_texts, train_class_model
from chromaloom.llm.exchange import find_best_classes, exchange_block, log_likelihood
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_rows_with_duplicates
from tests.support import rows

# A synthetic language that cycles through three word classes in a fixed order.
WORD_CLASSES = [
    [f"{prefix}{index}" for index in range(8)] for prefix in ("det", "noun", "verb")
]


def random_sentences(rng, count):
    return " ".join(rng.choice(word_class) for word_class in WORD_CLASSES * count)


def tokens(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), END]


def test_find_best_classes_matches_brute_force():
    rng = np.random.default_rng(10)
    sequence = rng.integers(12, size=300)
    first, second = np.roll(sequence, 1), sequence

    def count_class_bigrams(classes):
        return (
            np.bincount(classes[first] * 4 + classes[second], minlength=16)
            .reshape(4, 4)
            .astype(float)
        )

    classes = np.array([0, *rng.integers(1, 4, size=11)])
    for symbol in range(1, 12):
        is_first = first == symbol
        is_second = second == symbol
        next_counts = np.bincount(classes[second[is_first & ~is_second]], minlength=4)
        prev_counts = np.bincount(classes[first[is_second & ~is_first]], minlength=4)
        scores = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(12) == symbol, k, classes))
            )
            for k in (1, 2, 3)
        ]
        self_counts = np.array([(is_first & is_second).sum()])
        best = find_best_classes(
            count_class_bigrams(classes),
            classes[[symbol]],
            next_counts[None],
            prev_counts[None],
            self_counts,
        )
        assert best == [1 + np.argmax(scores)]


@pytest.mark.parametrize("seed", range(5))
def test_exchange_block_matches_sequential_reassignment(seed):
    rng = np.random.default_rng(seed)
    sequence = rng.integers(30, size=900)
    bigrams = (
        np.bincount(np.roll(sequence, 1) * 30 + sequence, minlength=900)
        .reshape(30, 30)
        .astype(float)
    )
    initial_classes = np.array([0, *rng.integers(1, 5, size=29)])

    def count_class_bigrams(classes):
        return np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]

    expected = initial_classes.copy()
    for symbol in range(1, 20):
        scores = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(30) == symbol, k, expected))
            )
            for k in range(1, 5)
        ]
        expected[symbol] = 1 + np.argmax(scores)
    contexts = np.stack(
        [bigrams @ np.eye(5)[initial_classes], bigrams.T @ np.eye(5)[initial_classes]],
        axis=1,
    )
    actual = exchange_block(
        count_class_bigrams(initial_classes),
        initial_classes[:20],
        contexts[:20],
        bigrams[:20, :20],
    )
    assert actual.tolist() == expected[:20].tolist()


def test_likelihood_never_decreases_and_scores_are_independent_of_memory_limits(
    spark, monkeypatch
):
    # Blocks this small make conflicting updates, which forces some rounds to be rolled back.
    monkeypatch.setattr(bigram_tiles, "BLOCK_SYMBOLS", 2)
    rng = random.Random(21)
    corpus = documents(
        spark,
        [
            f"{random_sentences(rng, rng.randrange(30))} rare{n} {'long' * 20}"
            for n in range(40)
        ],
    )

    def train_and_score():
        model = train_class_model(corpus, n_classes=4, n_endings=4, rounds=4)
        return model.likelihoods, rows(score_texts(corpus, model))

    likelihoods, scores = train_and_score()
    assert likelihoods == sorted(likelihoods) and likelihoods[0] < likelihoods[-1]
    monkeypatch.setattr(class_model, "_CACHED_WORDS", 9)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    for name, value in {
        "_SHARD_BLOCKS": 8,
        "_TOKENS_PER_TILE": 99,
        "_CELLS_AT_ONCE": 5,
    }.items():
        monkeypatch.setattr(bigram_tiles, name, value)
    assert train_and_score() == (likelihoods, list(map(pytest.approx, scores)))


def test_exchange_recovers_word_classes_and_scores_depend_on_word_order(spark):
    rng = random.Random(11)
    model = train_class_model(
        documents(spark, [random_sentences(rng, 20) for _ in range(40)]), n_classes=4
    )
    class_ids = [
        set(model.classes[model.symbols.of(pa.array(word_class))].tolist())
        for word_class in WORD_CLASSES
    ]
    assert sorted(map(sorted, class_ids)) == [[1], [2], [3]]
    unseen_text = random_sentences(rng, 20)
    scores_df = score_texts(
        documents(spark, [unseen_text, " ".join(reversed(unseen_text.split()))]), model
    )
    (_, unigram_score, score), (_, reversed_unigram_score, reversed_score) = rows(
        scores_df, "doc_id", "unigram_score", "score"
    )
    assert (
        reversed_score < unigram_score == pytest.approx(reversed_unigram_score)
        and score > unigram_score + 25
    )


def test_scores_match_reference_including_uncached_words(spark, monkeypatch):
    monkeypatch.setattr(class_model, "_CACHED_WORDS", 6)
    rng = random.Random(12)
    train_rows = make_rows_with_duplicates(
        [*EDGE_CASE_TEXTS, *(random_sentences(rng, 5) for _ in range(20))]
    )
    model = train_class_model(documents(spark, train_rows), n_classes=5, rounds=2)
    assert_scores_match_reference(
        spark,
        model,
        train_rows,
        [*EDGE_CASE_TEXTS, "never seen DET1 seen", random_sentences(rng, 9)],
    )


def test_frequent_words_get_distinct_symbols(spark):
    words = [f"w{index}" for index in range(6_000)]
    model = train_class_model(documents(spark, [" ".join(words)] * 20), rounds=0)
    assert len(set(model.symbols.of(pa.array(words)))) == len(words)


@pytest.mark.parametrize("cached, limit", [(6, 0), (2**18, frames.MAX_BROADCAST_BYTES)])
def test_uncached_frequent_words_are_clustered_by_context(
    spark, monkeypatch, cached, limit
):
    monkeypatch.setattr(class_model, "_CACHED_WORDS", cached)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(16)
    # All words share a suffix, and some are too long to be cached.
    word_classes = [
        [word + "x" * (3 + 12 * i) for i, word in enumerate(word_class)]
        for word_class in WORD_CLASSES
    ]
    texts = [
        " ".join(rng.choice(word_class) for word_class in word_classes * 20)
        for _ in range(40)
    ]
    texts.append(f"{word_classes[0][7]} {word_classes[0][7]} rare {'y' * 90}")
    model = train_class_model(documents(spark, texts), n_classes=5, rounds=4)
    class_ids = [
        set(get_word_classes(model, word_class).values()) for word_class in word_classes
    ]
    assert sum(map(len, class_ids)) == len(set.union(*class_ids))
    assert_scores_match_reference(
        spark,
        model,
        list(enumerate(texts)),
        [None, f"unseen {word_classes[1][7]}", *texts[-3:]],
    )


def get_word_classes(model, words):
    joined_classes = (
        {} if model.joined is None else dict(rows(model.joined, "word", "own"))
    )
    symbol_classes = model.classes[model.symbols.of(pa.array(words))].tolist()
    return {
        word: joined_classes.get(word, class_id)
        for word, class_id in zip(words, symbol_classes)
    }


def assert_scores_match_reference(spark, model, train_rows, texts):
    test_rows = make_rows_with_duplicates(texts)
    train_tokens = [token for _, text in train_rows for token in tokens(text)]
    vocabulary = sorted(
        {*train_tokens, *(token for _, text in test_rows for token in tokens(text))}
    )
    class_by_word = get_word_classes(model, vocabulary)
    word_counts = Counter(train_tokens)
    transition_counts = Counter(pairwise(map(class_by_word.get, [END, *train_tokens])))
    class_counts = Counter(map(class_by_word.get, train_tokens))
    class_vocab_sizes = Counter(map(class_by_word.get, word_counts))

    def bigram_probability(prev_word, word):
        a = class_by_word[prev_word]
        b = class_by_word[word]
        emission = (
            1
            if word == END
            else (word_counts[word] + 0.5)
            / (class_counts[b] + 0.5 * (class_vocab_sizes[b] + 1))
        )
        return (transition_counts[a, b] + 0.5) / (class_counts[a] + 0.5 * 5) * emission

    expected = []
    for doc_id, words in sorted((doc_id, tokens(text)) for doc_id, text in test_rows):
        unigram_score = sum(
            math.log10(
                (word_counts[word] + 0.5)
                / (len(train_tokens) + 0.5 * (len(word_counts) + 1))
            )
            for word in words
        )
        score = sum(
            math.log10(bigram_probability(*bigram))
            for bigram in pairwise([END, *words])
        )
        expected.append(
            (
                doc_id,
                len(words),
                sum(word in word_counts for word in words),
                unigram_score,
                score,
                10 ** (-score / len(words)),
            )
        )
    assert rows(score_texts(documents(spark, test_rows), model)) == list(
        map(pytest.approx, expected)
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_class_model(documents(spark, []), rounds=1)
    assert rows(score_texts(documents(spark, []), model)) == []
    ((_, n_tokens, n_known, _, score, _),) = rows(
        score_texts(documents(spark, ["a b"]), model)
    )
    assert (model.n_tokens, n_tokens, n_known) == (0, 3, 0) and -10 < score < 0
