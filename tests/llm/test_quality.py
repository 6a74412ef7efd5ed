"""Test text statistics against hand-computed values and decision lists against ground-truth rules."""

import random
from collections import Counter

import numpy as np

from chromaloom.llm import quality
from chromaloom.llm.decision_list import Condition, Rule, learn_rules
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_rows_with_duplicates,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n\n ": (0, 0, 0, 0, 0),
        "é🙂 #<a>\xa0b": (2, 8, 3, 0, 0),
        "x\n\nx\n x\n\nx": (4, 4, 0, 2, 4),
        "a b c d a b c": (7, 7, 0, 0, 6),
        "a b c d A b c": (7, 7, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
    }
    quality_df = quality.evaluate_quality(documents(spark, cases, partitions=1), [])
    actual = rows(
        quality_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_statistics_and_filter_flags_match_python_reference(spark):
    rng = random.Random(29)
    tokens = ["ab ", "c\n", "É# ", "<d>\t", "\n", " ", *(f"w{n} " for n in range(3))]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(140))) for _ in range(300)]
    rule = Rule(
        (Condition("symbol_share", True, 0.2), Condition("n_words", False, 80.0)), 1, 0
    )

    def compute_expected(text):
        words = text.split()
        lines = [line for line in text.split("\n") if line.strip()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeat_positions = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        n_chars, n_symbols = sum(map(len, words)), sum(map(text.count, "#<>"))
        base_failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
        passed = not (base_failed or n_symbols / n_chars > 0.2 and len(words) <= 80)
        return (
            len(words),
            n_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeat_positions),
            base_failed,
            passed,
        )

    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    actual = rows(quality.evaluate_quality(documents(spark, texts), [rule]), *columns)
    assert (
        actual == [(n, *compute_expected(text)) for n, text in enumerate(texts)]
        and len({row[-2:] for row in actual}) == 3
    )


def test_applies_base_rule_then_learned_rules_in_order(spark):
    unique_words = [f"w{i}" for i in range(60)]
    cases = {
        " ".join(unique_words[:49]): (True, None),
        " ".join(unique_words[:50]): (False, None),
        " ".join(unique_words[:45] + unique_words[:15]): (False, None),
        " ".join(unique_words[:44] + unique_words[:16]): (True, None),
        "# ".join(unique_words): (False, "symbol_share > 0.1"),
        " ".join(unique_words).upper(): (
            False,
            "capital_share > 0.2 AND n_words <= 60.0",
        ),
        "# ".join(unique_words).upper(): (False, "symbol_share > 0.1"),
    }
    rules = [
        Rule((Condition("symbol_share", True, 0.1),), 1, 0),
        Rule(
            (Condition("capital_share", True, 0.2), Condition("n_words", False, 60.0)),
            1,
            0,
        ),
    ]
    docs_df = documents(spark, cases)
    actual = rows(
        quality.evaluate_quality(docs_df, rules), "doc_id", "base_failed", "rejected_by"
    )
    assert [row[1:] for row in actual] == list(cases.values())
    filtered_df = quality.drop_low_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns and rows(
        filtered_df, "doc_id", "kept"
    ) == [(1, "extra"), (2, "extra")]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(6)
    train, test = ({name: rng.random(4_000) for name in "abcd"} for _ in range(2))

    def apply_true_rules(features):
        return (features["a"] > 0.85) | ((features["b"] <= 0.3) & (features["c"] > 0.6))

    rules = learn_rules(train, apply_true_rules(train) ^ (rng.random(4_000) < 0.05))
    predicted = np.any(
        [
            np.all([condition.holds(test) for condition in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predicted == apply_true_rules(test)).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 12


def test_learned_rules_generalize_to_unlabelled_documents(spark):
    rng = random.Random(7)
    # Deliberately corrupt two of every five texts.
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " 404 ")]
    texts = [
        transforms[i % 5](random_text(rng, rng.randrange(60, 200))) for i in range(300)
    ]
    labels = [(i, int(i % 5 < 3)) for i in range(150)] + [(150, None), (9_999, 0)]
    docs_df = documents(spark, make_rows_with_duplicates(texts + EDGE_CASE_TEXTS))
    rules = quality.learn_quality_rules(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), max_training_rows=120
    )
    retained_ids = [
        i
        for (i,) in rows(
            quality.evaluate_quality(docs_df, rules).filter("kept"), "doc_id"
        )
    ]
    assert [i for i in retained_ids if i < 300] == [
        0,
        *(i for i in range(300) if i % 5 < 3),
    ]
    assert set(retained_ids).isdisjoint(range(300, 309))


def test_empty_or_uninformative_input_yields_empty_results(spark):
    docs_df = documents(spark, [random_text(random.Random(8), 80)] * 9)
    assert (
        quality.learn_quality_rules(docs_df, create_local_df(spark, [], LABELS_SCHEMA))
        == []
    )
    assert (
        quality.learn_quality_rules(
            docs_df,
            create_local_df(spark, [(i, i % 2) for i in range(9)], LABELS_SCHEMA),
        )
        == []
    )
    assert rows(quality.evaluate_quality(documents(spark, []), [])) == []
