"""Test decontamination with verbatim and modified copies of synthetic benchmark items."""

import random
import re

import pytest

from chromaloom.llm import decontamination, frames
from chromaloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    find_unsearchable_items,
)
from chromaloom.llm.templates import NUMBER_WORDS
from chromaloom.utils.sizing import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    make_rows_with_duplicates,
)
from tests.support import rows

QUESTION_TEMPLATE = (
    "{} cycles {} {} to the old harbour while {} walks {} {} along the coast road. "
    "How much further than {} has {} travelled by the evening?"
)
QUESTION = QUESTION_TEMPLATE.format("Tom", 12, "km", "Ann", 5, "km", "Ann", "Tom")
NUMERIC_QUESTION = "Add 17 23 8 41 5 96 12 77 30 64 2 19 55 81"
BENCHMARK_ITEMS = [
    (7, QUESTION),
    (3, QUESTION),
    (8, "which river drains the northern marsh"),
    (9, NUMERIC_QUESTION),
    (10, "two words"),
    (11, None),
    (12, "Who wrote Middlemarch?"),
    (None, ""),
]
# Each case is a passage and its expected (item_id, reparameterised) match, or None if it should not be flagged.
CASES = [
    (QUESTION, (3, False)),
    (QUESTION.lower().replace(" ", "\n"), (3, False)),
    (QUESTION.upper().replace(".", " --"), (3, False)),
    (
        QUESTION_TEMPLATE.format(
            "Olga", "7.5", "miles", "Ibrahim", "three", "miles", "Ibrahim", "Olga"
        ),
        (3, True),
    ),
    (QUESTION.replace("coast road", "windy and narrow coast road"), (3, False)),
    (" ".join(QUESTION.split()[:13]), (3, False)),
    (" ".join(QUESTION.split()[:12]), None),
    # Same template, but the slot values are substituted inconsistently.
    (
        QUESTION_TEMPLATE.format(
            "Olga", 7, "miles", "Ibrahim", 3, "kg", "Pavel", "Mei"
        ),
        None,
    ),
    ("Say: which river drains the northern marsh?", (8, False)),
    ("which river drains the southern marsh", None),
    (NUMERIC_QUESTION, (9, False)),
    ("Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14", None),
    ("who WROTE Middlemarch", (12, False)),
    ("Who wrote Persuasion?", None),
    ("two words", None),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("limit", [frames.MAX_BROADCAST_BYTES, 0])
def test_flags_only_copies_and_consistent_variants(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
        for passage, _ in CASES
    ]
    doc_rows = make_rows_with_duplicates(
        [*texts, *EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} {QUESTION}"]
    )
    edge_case_matches = [
        (10, False) if text == "Two WORDS" else None for text in EDGE_CASE_TEXTS
    ]
    expected_matches = [*(match for _, match in CASES), *edge_case_matches, (3, False)]

    flagged_df = flag_contaminated(documents(spark, doc_rows), benchmark(spark))
    actual = rows(
        flagged_df, "doc_id", "contaminated", "item_id", "reparameterised", "coverage"
    )
    expected = [
        (i, bool(expected_matches[i]), *(expected_matches[i] or (None, False)))
        for i, _ in sorted(doc_rows)
    ]
    assert [row[:4] for row in actual] == expected
    assert actual[0][4] == 1 and actual[6][4] == 13 / len(QUESTION.split())


def test_detects_reparameterised_questions_with_many_slots(spark):
    race_template = "{} runs {} in {}. {} runs {} in {}. Who is faster?"
    sum_template = "what is the sum of the numbers {}"
    question = race_template.format(
        "Tom", "5 km", "20 minutes", "Ann", "8 km", "30 minutes"
    )
    variant = race_template.format(
        "Raj", "3 miles", "2 hours", "Mei", "9 miles", "4 hours"
    )
    cases = [
        (question, (1, 17, False)),
        (variant, (1, 17, True)),
        (variant.replace("runs", "swims"), (None, 0, False)),
        (
            race_template.format("Raj", "3 miles", "3 hours", "Raj", "3 kg", "3 days"),
            (None, 0, False),
        ),
        (sum_template.format("11 12 13 14 15 16 17 18 19"), (2, 16, True)),
    ]
    rng = random.Random(5)
    corpus = documents(
        spark,
        [
            f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
            for passage, _ in cases
        ],
    )
    flagged_df = flag_contaminated(
        corpus,
        benchmark(
            spark, [(1, question), (2, sum_template.format("1 2 3 4 5 6 7 8 9"))]
        ),
    )
    actual = rows(flagged_df, "doc_id", "item_id", "matched_tokens", "reparameterised")
    assert actual == [(i, *match) for i, (_, match) in enumerate(cases)]


def test_variants_with_multiword_values_match_regex_reference(spark):
    rng = random.Random(6)
    names = "Tom Ann Lee Smith Olga Raj Mei Ibrahim Pavel Okafor".split()
    tens = ["twenty", "forty", "ninety"]
    templates = [
        " ".join(
            f"{{{slot}}} {random_text(rng, rng.randrange(2, 5))}"
            for slot in (0, 2, 1, 3, 0)
        )
        + "?"
        for _ in range(25)
    ]

    def make_variant(template):
        people = [
            " ".join(rng.sample(name_pool, rng.randrange(1, 4)))
            for name_pool in (names[:5], names[5:])
        ]
        numbers = [
            rng.choice([f"{ten}-five", f"three hundred {ten}", f"{len(ten)},250"])
            for ten in tens[:2]
        ]
        return rng.choice([str, str, str.lower, str.upper])(
            template.format(*people, *numbers)
        )

    def corrupt_template(template):
        return re.sub(r"(?<=\} )\w+", "other", template)

    passages = [
        make_variant(rng.choice([str, corrupt_template])(rng.choice(templates)))
        for _ in range(300)
    ]
    texts = [
        f"{random_text(rng, 20)}. {passage} {random_text(rng, 20)}"
        for passage in passages
    ]
    name_re, number_re = (
        rf"(?:\b(?:{'|'.join(words)})\b[- ]?)+"
        for words in (names, [*NUMBER_WORDS, "[0-9,]+"])
    )
    patterns = [
        re.compile(
            template[:-1].format(name_re, name_re, number_re, number_re), re.IGNORECASE
        )
        for template in templates
    ]
    expected = [
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, pattern in enumerate(patterns)
        if pattern.search(text)
    ]

    items = [
        (n, template.format("Tom", "Ann", 5, 2)) for n, template in enumerate(templates)
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert rows(leaks_df, "doc_id", "item_id") == expected and 100 < len(expected) < 200


def test_shared_instruction_causes_no_false_positives_or_join_explosion(
    spark, monkeypatch
):
    rng, match_counts = random.Random(7), []
    instruction = "read the following question with care and then give only the letter of the best answer"
    questions = [random_text(rng, 15) for _ in range(150)] + [
        f"what is {n} times {n + 1}" for n in range(150)
    ]
    items = list(enumerate(f"{instruction}: {question}" for question in questions))
    texts = [
        f"{random_text(rng, 9)} {instruction} {random_text(rng, 1)} and so on"
        for _ in range(200)
    ]
    texts += [questions[3], items[160][1], f"{instruction} what is 777 times twelve"]

    def matching_spy(*args):
        match_counts.append((matches_df := frames.matching(*args)).count())
        return matches_df

    monkeypatch.setattr(decontamination, "matching", matching_spy)
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, items)
    ).filter("contaminated")
    expected = [(200, 3, False), (201, 160, False), (202, 150, True)]
    assert rows(flagged_df, "doc_id", "item_id", "reparameterised") == expected
    assert match_counts[0] < 2 * len(texts)


def test_storage_is_bounded_for_long_slot_sequences(spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df: stored_dfs.append(frames.store(df)) or stored_dfs[-1],
    )
    template = (
        "add up all of these lengths "
        + " ".join(f"{{{n}}} km" for n in range(2_000))
        + " and round the sum"
    )
    corpus = documents(spark, [template.format(*range(5, 2_005))])
    assert rows(
        find_leaks(corpus, benchmark(spark, [(1, template.format(*range(2_000)))]))
    ) == [(0, 1, 4_010, 1, True)]
    assert stored_dfs[-1].selectExpr("sum(size(item_slots))").first()[0] < 10 * 4_000


def test_reports_items_without_tokens_as_unsearchable(spark):
    assert rows(
        find_unsearchable_items(benchmark(spark, [*BENCHMARK_ITEMS, (13, "?!")]))
    ) == [(None,), (11,), (13,)]


def test_matches_do_not_cross_document_boundaries(spark):
    corpus = documents(
        spark, ["which river drains", "the northern marsh", QUESTION], partitions=1
    )
    clean_df = drop_contaminated(corpus, benchmark(spark))
    assert clean_df.columns == corpus.columns and rows(clean_df, "doc_id") == [
        (0,),
        (1,),
    ]


def test_empty_tables(spark):
    assert rows(flag_contaminated(documents(spark, []), benchmark(spark))) == []
    assert rows(
        flag_contaminated(documents(spark, [QUESTION]), benchmark(spark, [])),
        "contaminated",
    ) == [(False,)]
    assert rows(
        flag_contaminated(documents(spark, [None]), benchmark(spark)), "contaminated"
    ) == [(False,)]
