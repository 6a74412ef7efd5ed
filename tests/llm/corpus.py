"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from chromaloom.utils.sizing import create_local_df

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa qui ro su ta ve wo xi yu zé".split()
VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    anchor bucket component_id counts document drawers fingerprint host item kept label line lines n n_pages n_words
    page parent part pieces position row salt score shard site size slot spans start template word wrapper
""".split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "\n\nlead and trail \n",
    "nul\0byte, no\xa0break, line separator, \x1c\x85 ÄÖ İß 漢字かな 🙂🙂",
    "a" * 3_000,
    "ha " * 2_000,
    random_text(random.Random(0), 40_000),
]


def documents(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from texts or (doc_id, text) rows, with extra columns that collide with internal names."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, "dotted.name")),
    )


def make_rows_with_duplicates(texts: list) -> list[tuple]:
    """Return (doc_id, text) rows with the first and last rows duplicated."""
    rows = list(enumerate(texts))
    return [*rows, rows[0], rows[-1]]
