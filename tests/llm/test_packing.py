"""Tests for tokenization, the cutting-stock solver and sequence packing round trips."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx
from tokenizers import Tokenizer

from skyledger.llm import tokens
from skyledger.llm.cutting_stock import plan_patterns, price_columns, solve_relaxation
from skyledger.llm.packing import assemble_sequences, pack_pieces
from skyledger.llm.texts import vocabulary_path
from tests.builders import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
FRAGMENTS = [
    *" \n\n\t\r.,'!aZ7é\xa0\x85\x1c 　雨\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> tuple:
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return tokenizer, tokens.Encoder(
        tokenizer, tokens._get_token_byte_widths(tokenizer)
    )


@settings(max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_encoding_distinct_words_matches_full_text_tokenization(
    encoder, monkeypatch, texts
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    ids, offsets = encoder[1].encode(pa.array(["skipped", *texts])[1:])
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        encoder[0].encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_knapsack_finds_best_pattern_for_each_length():
    lengths = np.array([11, 7, 5, 3])
    prices = np.array([0.52, 0.36, -0.1, 0.13])
    patterns = np.array(
        [p for p in product(range(8), repeat=4) if np.dot(p, lengths) <= 22]
    )
    best_values = [
        (patterns[patterns[:, index] > 0] @ prices).max() for index in range(4)
    ]
    columns = price_columns(lengths, prices, 22)
    assert columns @ prices == approx(best_values) and (columns @ lengths <= 22).all()


def test_column_generation_reaches_known_optimum_of_textbook_problem():
    lengths = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, counts = solve_relaxation(lengths, demand, 100)
    assert counts.sum() == approx(452.25, abs=1e-3) and counts @ patterns == approx(
        demand, abs=1e-3
    )


def test_solver_needs_nine_bins_where_first_fit_decreasing_needs_eleven():
    plan = plan_patterns({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert plan == {(51, 26, 23): 6_000, (27, 27, 23, 23): 3_000}


@settings(max_examples=150)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)))
def test_assigns_each_item_exactly_one_slot(histogram):
    slots = Counter()
    for pattern, count in plan_patterns(histogram, 60).items():
        assert sum(pattern) <= 60
        for length in pattern:
            slots[length] += count
    assert slots == histogram


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    path = vocabulary_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000),
        " a" * 99,
        *(generate_text(n % 70, n) for n in range(300)),
    ]
    pieces_df = tokens.tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts)), path, 100, end_id=1
    )
    packed_df = pack_pieces(pieces_df, 100)
    assembled = collect_tuples(assemble_sequences(packed_df, 100, pad_id=7))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, _, ids in assembled
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, lengths, _ in assembled:
        assert sequences[sequence_id][sum(lengths) :] == [7] * (100 - sum(lengths))

    restored = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    encode = Tokenizer.from_file(path).encode
    assert restored == {n: [*encode(text or "").ids, 1] for n, text in enumerate(texts)}
    assert sum(map(len, restored.values())) > 0.99 * 100 * len(sequences)


def test_packing_is_deterministic_with_duplicates_null_ids_and_extra_columns(spark):
    rows = [(None, 0, 3)] * 200 + [(n % 50, 0, n % 100 + 1) for n in range(400)]
    pieces_df = with_conflicting_columns(table(spark, PIECES_SCHEMA, rows))
    packed_df = pack_pieces(pieces_df, 100, length_classes=15)
    assert collect_sorted_tuples(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_tuples(pieces_df)
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] <= 100 - length
        token_counts[sequence_id] += length
    repacked_df = pack_pieces(pieces_df.repartition(5), 100, length_classes=15)
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, length)]), 100)
