"""Locally consistent parsing of a batch of texts, vectorised with NumPy.

The initial symbols are the text's code points. Each level collapses runs of a repeated symbol into
one symbol, so that adjacent symbols differ; reduces the symbols to six colours by deterministic
coin tossing (Cole and Vishkin, 1986); starts a phrase at each local maximum of the colours; and
hashes each phrase's symbols. The hashes are the next level's symbols, until only one remains.

A phrase boundary depends only on the five symbols before it and the one after. Equal substrings
are therefore parsed identically regardless of position, except for a few phrases per level at their
ends (Sahinalp and Vishkin, 1996).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.texts import flatten_bytes

# Each round reduces n colours to 2 * ceil(log2 n): from 2**64 to 128, 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4

# With six colours, local maxima are at most ten symbols apart; a text's first phrase adds one.
_MAX_PHRASE_LENGTH = 12


class ParseLevel(NamedTuple):
    """The phrases of one level, in text order. A text with a single phrase has reached its root."""

    texts: np.ndarray
    counts: np.ndarray
    names: np.ndarray
    lengths: np.ndarray


def parse_levels(texts: pa.Array) -> Iterator[ParseLevel]:
    """Yield parse levels from 1 up. Each text appears up to its root; empty texts are skipped."""
    data, _ = flatten_bytes(texts)
    symbols = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    counts = pc.utf8_length(texts).to_numpy()
    active_texts = np.flatnonzero(counts)
    counts = counts[active_texts]
    lengths = np.ones(len(symbols), np.int32)
    while len(active_texts):
        is_first = np.zeros(len(symbols), bool)
        is_first[np.cumsum(counts) - counts] = True
        ends = np.cumsum(lengths, dtype=np.int32)
        symbols, is_first, ends = _hash_phrases(*_hash_runs(symbols, is_first, ends))
        counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
        lengths = np.diff(ends, prepend=np.int32(0))
        yield ParseLevel(active_texts, counts, symbols, lengths)
        unfinished = counts > 1
        if not unfinished.all():
            keep_mask = np.repeat(unfinished, counts)
            symbols = symbols[keep_mask]
            lengths = lengths[keep_mask]
            active_texts = active_texts[unfinished]
            counts = counts[unfinished]


def colour_by_coin_tossing(symbols: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Assign colours 0 to 5 so that adjacent colours differ. Adjacent input symbols must differ.

    Each round labels a symbol with the index and value of the lowest bit in which it differs from
    its left neighbour. The first symbol of each text, flagged by ``is_first``, uses bit 0.
    """
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = symbols ^ np.roll(symbols, 1)
        diff_bits[is_first] = 1
        lowest_bit = diff_bits & -diff_bits
        symbols = np.bitwise_count(lowest_bit - 1) * np.uint8(2) + (
            (symbols & lowest_bit) != 0
        )
    return symbols


def _hash_runs(
    symbols: np.ndarray, is_first: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    starts = np.flatnonzero(is_first | (symbols != np.roll(symbols, 1)))
    if len(starts) == len(symbols):
        return symbols.astype(np.uint64), is_first, ends
    run_lengths = np.diff(starts, append=len(symbols))
    run_symbols = symbols[starts].astype(np.uint64)
    runs = np.flatnonzero(run_lengths > 1)
    run_symbols[runs] = _splitmix64(
        _splitmix64(run_lengths[runs].astype(np.uint64)) ^ run_symbols[runs]
    )
    return run_symbols, is_first[starts], ends[starts + run_lengths - 1]


def _hash_phrases(
    symbols: np.ndarray, is_first: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    colours = colour_by_coin_tossing(symbols, is_first)
    is_local_max = (colours > np.roll(colours, 1)) & (colours > np.roll(colours, -1))
    # No phrase starts at a text's second or last symbol, so every level at least halves the text.
    starts = np.flatnonzero(
        is_first | (is_local_max & ~np.roll(is_first, 1) & ~np.roll(is_first, -1))
    )
    sizes = np.diff(starts, append=len(symbols))
    positions = np.arange(len(symbols)) - np.repeat(starts, sizes)
    factors = _splitmix64(
        np.arange(1, _MAX_PHRASE_LENGTH + 1, dtype=np.uint64)
    ) | np.uint64(1)
    prefix_sums = np.cumsum(
        (symbols + np.uint64(1)) * factors.take(positions, mode="wrap")
    )
    last_indices = starts + sizes - 1
    return (
        _splitmix64(np.diff(prefix_sums[last_indices], prepend=np.uint64(0))),
        is_first[starts],
        ends[last_indices],
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
