"""Test the corpus jobs and pipeline on the shared test tables."""

import html
import random
import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from chromaloom.llm import queries, queries_sql
from chromaloom.llm.frames import store
from chromaloom.utils.files import list_names
from chromaloom.utils.sizing import create_local_df
from chromaloom.utils.workspace import get_shared_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    make_rows_with_duplicates,
)
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_simhash import reference_components, fingerprint
from tests.llm.test_suffix_dedup import brute_force
from tests.support import assert_same_rows, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(data_dir):
    """Use the dataset variant that contains nulls, if it exists."""
    edge_case_dir = Path(data_dir).with_name("odd")
    return str(edge_case_dir) if edge_case_dir.is_dir() else data_dir


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def entries(tables):
    return tables.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    ).fetchall()


def assert_matches_sql(actual, tables, statement):
    expected = tables.sql(statement).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.site_line_dedup, queries_sql.SITE_LINE_DEDUP),
        (queries.balanced_shards, queries_sql.SHARD_ASSIGNMENTS),
        (queries.benchmark_neighbours, queries_sql.BENCHMARK_NEIGHBOURS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["lines", "shards", "search", "passages"],
)
def test_job_matches_reference_sql(spark, data_dir, tables, job, statement):
    assert_matches_sql(job(spark, data_dir).toArrow(), tables, statement)


def test_fingerprints_and_groups_match_brute_force(spark, data_dir, entries):
    ids = [doc_id for doc_id, _ in entries]
    fingerprints = [fingerprint(text) for _, text in entries]
    expected = [
        (doc_id, f"{bits:016x}", ids[root])
        for doc_id, bits, root in zip(
            ids, fingerprints, reference_components(fingerprints)
        )
    ]
    assert rows(queries.simhash_groups(spark, data_dir)) == expected


def test_token_digests_match_tiktoken(spark, data_dir, entries):
    tokenizer = build_tiktoken_encoding(queries.load_multilingual_ranks())
    encoded = (
        (doc_id, np.array(tokenizer.encode_ordinary(text), "<u4"), text.encode())
        for doc_id, text in entries
    )
    expected = [
        (doc_id, len(ids), sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    ]
    assert rows(queries.bpe_round_trip(spark, data_dir)) == expected


def test_substring_dedup_matches_brute_force(spark, data_dir, entries):
    assert rows(queries.repeated_substrings(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(entries, 100)
    ]


def test_main_text_matches_article_element(spark, data_dir, tables):
    articles_sql = "SELECT page_id, regexp_extract(coalesce(html, ''), '(?s)<article>.*</article>') FROM pages ORDER BY 1"
    assert rows(queries.page_main_text(spark, data_dir), "page_id", "text") == [
        (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()))
        for page_id, article in tables.sql(articles_sql).fetchall()
    ]


def test_quality_statistics_match_sql_and_predictions_match_labels(
    spark, data_dir, tables
):
    predictions = queries.quality_verdicts(spark, data_dir).toArrow()
    assert_matches_sql(predictions, tables, queries_sql.TEXT_STATISTICS)
    labelled = (
        predictions.to_pandas()
        .merge(tables.sql("FROM labels").df().dropna())
        .query("not base_failed")
    )
    assert (labelled.kept == labelled.quality).mean() > 0.98


def test_unigram_scores_match_sql_and_class_model_scores_higher_on_held_out_texts(
    spark, data_dir, tables
):
    scores = queries.class_model_scores(spark, data_dir).toArrow()
    train_ids = [
        i for i in scores["doc_id"].to_pylist() if zlib.crc32(str(i).encode()) % 5 != 1
    ]
    tables.register("training_ids", pa.table({"doc_id": train_ids}))
    assert_matches_sql(scores, tables, queries_sql.UNIGRAM_SCORES)
    held_out = scores.to_pandas().query("held_out")
    assert (
        len(held_out) == len(scores) - len(train_ids)
        and (held_out.score > held_out.base_score).mean() > 0.8
    )


def test_toxicity_is_accurate_on_held_out_labels(spark, data_dir, tables):
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(tables.sql("FROM labels").df().dropna())
    )
    held_out = scored.query("held_out")
    assert scored.score.between(0, 1).all()
    assert (
        2
        * (held_out.predicted & held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.8
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_dir, tables
):
    contaminated_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text) ORDER BY doc_id"
    flagged_df = queries.benchmark_leaks(spark, data_dir).where("contaminated")
    assert rows(flagged_df, "doc_id") == tables.sql(contaminated_sql).fetchall() != []


def test_each_stage_processes_previous_stage_output(spark, data_dir, tables):
    docs_df = queries.read_table(spark, data_dir, "documents")
    snapshots = [dict(rows(docs_df, "doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir))
        assert (
            docs_df.schema.simpleString()
            == create_local_df(spark, [], DOCUMENTS_SCHEMA).schema.simpleString()
        )
        assert docs_df.where("n_chars != length(text)").isEmpty()
        snapshots.append(dict(rows(docs_df, "doc_id", "text")))
    raw, filtered, cleaned, deduplicated, decontaminated = snapshots

    assert raw.items() > filtered.items() and len(filtered) > 0.75 * len(raw)
    assert filtered.keys() == cleaned.keys() and filtered != cleaned
    ids = list(cleaned)
    assert deduplicated == {
        ids[i]: cleaned[ids[i]]
        for i in reference_components([fingerprint(text) for text in cleaned.values()])
    }
    items = [text for (text,) in tables.sql("SELECT text FROM benchmark").fetchall()]
    assert deduplicated.items() > decontaminated.items() and not any(
        item in text for text in decontaminated.values() for item in items
    )
    assert all(
        any(item in raw[doc_id] for item in items)
        for doc_id in deduplicated.keys() - decontaminated.keys()
    )
    assert rows(
        corpus_pipeline.tokenize(spark, docs_df, data_dir), "doc_id", "decoded_sha256"
    ) == rows(docs_df.selectExpr("doc_id", "sha2(text, 256)"))


@pytest.mark.parametrize(
    "stage, n_rows", [*zip(dict(corpus_pipeline.STAGES).values(), (2, 12, 8, 12, 12))]
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, data_dir, stage, n_rows
):
    docs_df = with_conflicting_columns(
        create_local_df(
            spark,
            [
                (*row, None, None, None)
                for row in make_rows_with_duplicates(EDGE_CASE_TEXTS)
            ],
            DOCUMENTS_SCHEMA,
        )
    )
    result_df = stage(spark, docs_df, data_dir)
    assert len(result_df.collect()) == n_rows and (
        stage is corpus_pipeline.tokenize or result_df.columns == docs_df.columns
    )


def test_dedup_stages_keep_one_copy_when_source_is_all_duplicates(spark, data_dir):
    article = "the first paragraph of a popular article\nand its second one"
    docs_df = create_local_df(
        spark,
        [(i, article, "en", "mirror", len(article)) for i in range(30)],
        DOCUMENTS_SCHEMA,
    )
    cleaned_df = store(corpus_pipeline.strip_boilerplate(spark, docs_df, data_dir))
    assert rows(
        corpus_pipeline.drop_near_duplicates(spark, cleaned_df, data_dir),
        "doc_id",
        "text",
    ) == [(0, article)]


def test_dedup_stages_keep_one_intact_copy_of_near_duplicates(spark, data_dir):
    rng = random.Random(24)
    article = "\n".join(random_text(rng, 300) for _ in range(4))
    bodies = [
        *(f"{article}\nvisit number {n}" for n in range(3)),
        *(random_text(rng, 80) for _ in range(60)),
    ]
    docs_df = create_local_df(
        spark,
        [(n, f"menu\n{body}", "en", "site", 0) for n, body in enumerate(bodies)],
        DOCUMENTS_SCHEMA,
    )
    cleaned_df = store(corpus_pipeline.strip_boilerplate(spark, docs_df, data_dir))
    actual = rows(
        corpus_pipeline.drop_near_duplicates(spark, cleaned_df, data_dir),
        "doc_id",
        "text",
    )
    assert actual == [(n, body) for n, body in enumerate(bodies) if n not in (1, 2)]


def test_pipeline_handles_empty_corpus_and_removes_intermediate_outputs(
    spark, tmp_path
):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_local_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    names_before = list_names(spark, get_shared_dir(spark))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
    assert (
        len(list_names(spark, get_shared_dir(spark))) == len(names_before) + 1
        and (tmp_path / "documents.parquet").exists()
    )
