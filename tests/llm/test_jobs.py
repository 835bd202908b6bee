"""Tests for the built-in corpus jobs and the pipeline on typical, edge-case and empty tables."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries, recipe
from skyledger.llm.tables import SCHEMAS, read_table
from skyledger.llm.texts import vocabulary_path
from tests.builders import collect_sorted_tuples, collect_tuples
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

JOBS = [
    queries.chat_perspectives,
    queries.surrogate_documents,
    queries.nearest_embeddings,
    queries.packed_documents,
    queries.archived_pages,
    queries.near_duplicate_documents,
    queries.document_languages,
    queries.page_texts,
    queries.source_mix,
    corpus_pipeline.run,
]


def write_folder(spark, folder, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        table(spark, schema, tables.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module", autouse=True)
def surrogate_key(spark):
    spark.conf.set(recipe.SURROGATE_KEY_SETTING, "made up for the tests")
    yield
    spark.conf.unset(recipe.SURROGATE_KEY_SETTING)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_folder(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    vectors = [
        None,
        [None, 1],
        [np.nan, 0],
        [np.inf, 0],
        [0, 0],
        [-1e-9, 1 / 64],
        [-0.5, 0.99],
    ]
    return write_folder(
        spark,
        tmp_path_factory.mktemp("odd"),
        embeddings=[(10 * n - 40, vector) for n, vector in enumerate(vectors * 9)],
        pages=[
            (n, None, html)
            for n, html in enumerate([*EDGE_CASE_TEXTS, "é" * 500, "x" * 999] * 3)
        ],
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert collect_tuples(job(spark, empty_corpus)) == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (queries.nearest_embeddings, "embeddings", queries.NEAREST_EMBEDDINGS_SQL),
        (queries.archived_pages, "pages", queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["nearest_embeddings", "archived_pages"],
)
def test_job_matches_reference_sql(spark, request, folder, job, name, sql):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        connection.register(name, read_table(spark, data_dir, name).toArrow())
        assert_same_rows(job(spark, data_dir), connection.sql(sql).to_arrow_table())


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in collect_tuples(held_out_df, "lang_pred", "lang")
            ]
        )
        > 0.97
    )


def test_page_texts_match_article_element_words(spark, small_dir):
    pages = dict(
        collect_tuples(read_table(spark, small_dir, "pages"), "page_id", "html")
    )
    for page_id, _, text, n_chars in collect_tuples(
        queries.page_texts(spark, small_dir)
    ):
        article = re.sub(
            r"<.*?>|&(amp|quot)", " ", pages.pop(page_id).split("article>")[1] + ">"
        )
        assert re.findall(r"\w+", text) == re.findall(
            r"\w+", article
        ) and n_chars == len(text)
    assert not pages


def test_each_pipeline_stage_transforms_edge_case_documents(spark, tmp_path):
    # The email address is fictitious.
    pii_text = f"{generate_text(80, 90)} someone@mail.example.org"
    texts = [
        None,
        "",
        "12 34",
        pii_text,
        generate_text(400, 91),
        generate_text(400, 91) + " ka",
        generate_text(9_000, 92),
    ]
    texts += [generate_text(300, seed) for seed in range(20)] * 2
    rows = [
        (n, text, "xx", [None, "a", "b"][n % 3], None) for n, text in enumerate(texts)
    ]
    rows += [rows[3], (99, generate_text(50, 93), None, "a", 1)]
    docs_df = with_conflicting_columns(table(spark, SCHEMAS["documents"], rows))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert not stage_outputs or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage(spark, with_conflicting_columns(docs_df), "unused").write.parquet(
            str(tmp_path / name)
        )
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(collect_sorted_tuples(docs_df))
    language_filtered, deduplicated, anonymised, mixed, pieces = stage_outputs

    assert language_filtered == sorted(rows[3:])
    assert [row[0] for row in deduplicated] == [3, 4, *range(6, 27), 99]
    assert anonymised[1:] == deduplicated[1:]
    assert "someone" not in anonymised[0][1] and anonymised[0][4] == len(pii_text)
    assert set(mixed) <= set(anonymised) and max(Counter(mixed).values()) == 2

    encode = Tokenizer.from_file(vocabulary_path(recipe.TOKENIZER)).encode
    expected = []
    for doc_id, text, *_ in mixed:
        ids = np.array([*encode(text).ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    assert [piece[:5] for piece in pieces] == sorted(expected)
