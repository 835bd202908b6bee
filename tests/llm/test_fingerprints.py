"""Tests for locally consistent parsing and the fingerprints derived from it."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pytest import approx

from skyledger.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint,
    estimate_jaccard_similarity,
    extract_phrases,
)
from skyledger.llm.phrase_parsing import parse_levels, colour_by_coin_tossing
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def parse(texts: list[str], text_index: int) -> list[list[tuple]]:
    """Return the (phrase hash, length) pairs at each parse level of `texts[text_index]`."""
    levels = []
    for level in parse_levels(pa.array(texts, pa.string())):
        mask = np.repeat(level.texts, level.counts) == text_index
        if mask.any():
            levels.append(
                list(zip(level.names[mask].tolist(), level.lengths[mask].tolist()))
            )
    return levels


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, unique=True))
def test_coin_tossing_matches_reference_and_uses_at_most_six_colours(symbols):
    labels = symbols
    for _ in range(4):
        xor_diffs = [1] + [a ^ b for a, b in zip(labels, labels[1:])]
        bits = [(d & -d).bit_length() - 1 for d in xor_diffs]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    actual = colour_by_coin_tossing(
        np.array(symbols, np.uint64), np.arange(len(symbols)) == 0
    )
    assert actual.tolist() == labels and max(labels) < 6
    assert all(a != b for a, b in zip(labels, labels[1:]))


@settings(max_examples=200)
@given(st.lists(st.text("ab \0é\U0001f327", max_size=200), min_size=1, max_size=4))
def test_parse_levels_cover_text_and_are_independent_of_batch(texts):
    for text_index, text in enumerate(texts):
        levels = parse(texts, text_index)
        assert levels == parse([text], 0)
        assert all(sum(length for _, length in level) == len(text) for level in levels)
        assert all(
            2 * len(upper) <= len(lower) for lower, upper in zip(levels, levels[1:])
        )
        assert [len(level) for level in levels[-1:]] == [1] * bool(text)


@settings(max_examples=50)
@given(st.text(max_size=300), st.text(max_size=300), st.integers(0, 99))
def test_substring_keeps_interior_phrases_at_any_offset(prefix, suffix, seed):
    passage = generate_text(600, seed)
    for standalone, embedded in zip(
        parse([passage], 0), parse([prefix + passage + suffix], 0)
    ):
        assert set(standalone[8:-4]) <= set(embedded)


def test_phrase_hashes_do_not_collide_and_locate_shared_passage(spark):
    passage = generate_text(200, 1)
    texts = [
        generate_text(90, 2) + passage,
        passage + generate_text(50, 3),
        *EDGE_CASE_TEXTS,
    ]
    phrases_by_hash = defaultdict(set)
    doc_ids_by_hash = defaultdict(set)
    for doc_id, _, start, length, phrase_hash in collect_tuples(
        extract_phrases(with_conflicting_columns(documents(spark, texts)))
    ):
        phrases_by_hash[phrase_hash].add(texts[doc_id][start : start + length])
        doc_ids_by_hash[phrase_hash].add(doc_id)
    assert all(len(phrases) == 1 for phrases in phrases_by_hash.values())
    longest = max(
        (
            phrases_by_hash[h].pop()
            for h in doc_ids_by_hash
            if doc_ids_by_hash[h] == {0, 1}
        ),
        key=len,
    )
    assert longest in passage and len(longest) > 100


def test_fingerprints_match_only_for_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab",
        "ba",
        "a" * 9,
        generate_text(200_000),
        "x" * 1_000_000,
    ] * 2
    fingerprints_df = (
        documents(spark, texts)
        .repartition(3)
        .select("doc_id", fingerprint_to_hex(fingerprint("text")))
    )
    actual = {
        (texts[doc_id] or "", hex_digest)
        for doc_id, hex_digest in collect_tuples(fingerprints_df)
    }
    assert len(actual) == len(dict(actual)) == len(set(dict(actual).values()))
    assert dict(actual)[""] == "0" * 16


def test_estimates_jaccard_similarity_of_phrases(spark):
    a, b, c = (generate_text(1500, seed) for seed in range(3))
    pairs = [
        (a, a),
        (None, ""),
        (a, None),
        (a, b),
        (a + b, c + a),
        (a + b, "x" + a + "y" + b),
    ]
    pairs_df = table(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        [fingerprint(name, 512).alias(name) for name in pairs_df.columns]
    )
    actual = [
        value
        for value, in collect_tuples(
            fingerprints_df.select(
                estimate_jaccard_similarity(col("one"), col("other"), 512)
            )
        )
    ]
    assert actual[:3] == [1, 1, 0] and actual[3:] == approx([0, 1 / 3, 0.97], abs=0.07)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        collect_tuples(empty_df.select(fingerprint("text")))
        == collect_tuples(extract_phrases(empty_df))
        == []
    )
