"""Tests for the forward algorithm against brute force, and language ID on synthetic languages."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from skyledger.llm.language import fit_language_model, filter_by_language_score
from skyledger.llm.piece_lattice import (
    Vocabulary,
    compute_expected_counts,
    compute_log_likelihoods,
)
from skyledger.llm.texts import vocabulary_path
from tests.builders import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns

PIECES = [b"a", b"b", b"ab", b"aa", b"bab", b"abba", b"aaaaa"]
VOCABULARY = Vocabulary.of(PIECES)
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(VOCABULARY.size), 2)
WORDS = st.lists(st.text("ab", max_size=10), min_size=1, max_size=6)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "north": "sk tr ung ald ver en",
    "south": "la mi os ción ra en",
    "east": "да ни ко ст",
}


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


@settings(max_examples=100)
@given(WORDS)
def test_forward_algorithm_sums_over_all_segmentations(words):
    expected = [
        [
            math.log(
                sum(
                    row[piece_ids].prod()
                    for piece_ids in iter_segmentations(word.encode())
                )
            )
            for word in words
        ]
        for row in PROBABILITIES
    ]
    assert compute_log_likelihoods(
        pa.array(words), VOCABULARY, PROBABILITIES
    ) == approx(np.array(expected))


@settings(max_examples=100)
@given(WORDS)
def test_expected_counts_weight_segmentations_by_probability(words):
    counts = np.arange(1, len(words) + 1)
    expected = np.zeros(VOCABULARY.size)
    for word, count in zip(words, counts):
        segmentations = list(iter_segmentations(word.encode()))
        weights = np.array(
            [PROBABILITIES[0, piece_ids].prod() for piece_ids in segmentations]
        )
        for piece_ids, weight in zip(segmentations, weights):
            np.add.at(expected, piece_ids, count * weight / weights.sum())
    actual = compute_expected_counts(
        pa.array(words), counts, VOCABULARY, PROBABILITIES[0]
    )
    assert actual == approx(expected)


def test_very_long_word_does_not_underflow():
    actual = compute_log_likelihoods(pa.array(["b" * 5000]), VOCABULARY, PROBABILITIES)
    assert actual[:, 0] == approx(5000 * np.log(PROBABILITIES[:, 1]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(30, n, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(60)
    ]
    rows += [
        (None, "north"),
        ("", "west"),
        ("unlabelled", None),
        ("123", "east"),
        rows[0],
    ]
    vocabulary = Vocabulary.from_rank_file(
        vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    labelled_df = with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows))
    return fit_language_model(labelled_df, vocabulary, sample_documents=30)


def identify_languages(spark, model, texts: list) -> list[tuple]:
    return [
        tuple(prediction)
        for prediction, in collect_tuples(
            documents(spark, texts), model.identify("text")
        )
    ]


def test_identifies_unseen_texts_using_all_words(spark, model):
    assert model.languages == sorted(SYLLABLES_BY_LANGUAGE) and model.probabilities.sum(
        axis=1
    ) == approx(1)
    north, south, east = (
        generate_text(12, 99, syllables) for syllables in SYLLABLES_BY_LANGUAGE.values()
    )
    texts = [north + " 12 $$$" * 99, south.upper(), east.replace(" ", "") * 20_000]
    texts += [f"{north} " * 5_000 + f"{east} " * 20_000]
    actual = identify_languages(spark, model, texts)
    assert actual == [(lang, approx(1)) for lang in ("north", "south", "east", "east")]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [None, "", " \n", "12 - 34 \U0001f327"]
    assert identify_languages(spark, model, texts) == [("und", 0)] * 4
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, "skung aldver", "skung aldver"])
    )
    assert (
        collect_sorted_tuples(filter_by_language_score(docs_df, model))
        == collect_sorted_tuples(docs_df)[4:]
    )


def test_texts_in_unknown_languages_are_filtered_out(spark, model):
    texts = ["Καλημέρα σε όλους", "今天下雨了", "which weather would you like"]
    for lang, score in identify_languages(spark, model, texts):
        assert lang in SYLLABLES_BY_LANGUAGE and score < 0.01
    assert filter_by_language_score(documents(spark, texts), model).isEmpty()


def test_tie_resolves_to_first_language_and_scores_below_threshold(spark):
    tied_model = fit_language_model(
        table(spark, LABELLED_SCHEMA, [("abba", "y"), ("abba", "x")]), VOCABULARY
    )
    assert identify_languages(spark, tied_model, ["abba"]) == [
        ("x", approx(0.5, abs=1e-3))
    ]
    assert filter_by_language_score(documents(spark, ["abba"]), tied_model).isEmpty()


def test_model_without_training_data_keeps_all_texts_with_letters(spark):
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA, []), VOCABULARY)
    assert identify_languages(spark, empty_model, ["word"]) == [("und", 0)]
    assert collect_tuples(
        filter_by_language_score(documents(spark, ["word", "1", None]), empty_model)
    ) == [(0, "word")]
