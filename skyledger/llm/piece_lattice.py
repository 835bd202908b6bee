"""The forward algorithm over all segmentations of words into vocabulary pieces, with NumPy.

Pieces are byte strings with no whitespace except an optional leading space, so a text's probability
is the product of its word probabilities, and each distinct word is scored only once. The
computation is vectorised across words, one byte position per step.
"""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.texts import unflatten_bytes, flatten_bytes

# Longer pieces are dropped; this keeps scaled forward weights within the range of a double.
MAX_PIECE_LENGTH = 24

# Longer words are scored as consecutive chunks of this many bytes. Every byte is scored, but pieces
# cannot cross chunk boundaries.
MAX_CHUNK_LENGTH = 4096


class Vocabulary(NamedTuple):
    """A double-array trie of pieces, rooted at slot 0.

    A slot's child for a given byte is at ``base[slot] + byte``, if ``parent`` there is that slot.
    ``piece`` holds the id of the piece that ends at each slot, or -1.
    """

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Vocabulary":
        """Build the trie, assigning piece ids in order and appending any missing single bytes."""
        single_bytes = [bytes([byte]) for byte in range(256)]
        piece_ids = {
            piece: n for n, piece in enumerate(dict.fromkeys([*pieces, *single_bytes]))
        }
        children: dict[bytes, set[int]] = {}
        for piece in piece_ids:
            for depth, byte in enumerate(piece):
                children.setdefault(piece[:depth], set()).add(byte)
        length = 513 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in children.values()
        )
        base, parent, piece = (
            np.zeros(length, int),
            np.full(length, -1),
            np.full(length, -1),
        )
        slots, next_free_slot = {b"": 0}, 256
        for prefix, next_bytes in children.items():
            base[slots[prefix]] = start = next_free_slot - min(next_bytes)
            next_free_slot = start + max(next_bytes) + 1
            for byte in next_bytes:
                slots[prefix + single_bytes[byte]] = start + byte
                parent[start + byte] = slots[prefix]
        piece[[slots[text] for text in piece_ids]] = range(len(piece_ids))
        return cls(
            *(array.astype(np.int32) for array in (base, parent, piece)), len(piece_ids)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load lower-cased pieces of up to ``MAX_PIECE_LENGTH`` bytes from a ``.tiktoken`` file."""
        lines = Path(path).read_bytes().splitlines()
        pieces = (base64.b64decode(line.split()[0]).lower() for line in lines if line)
        return cls.of([piece for piece in pieces if 0 < len(piece) <= MAX_PIECE_LENGTH])


class _LatticeStep(NamedTuple):
    """The pieces ending at one byte position, across all words long enough to reach it."""

    words: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray
    masses: np.ndarray
    growth: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, and the word index and text index of each occurrence.

    A word is normalised to a leading space plus its lower-cased letters. Digits and symbols are
    not language-specific, so a word consisting only of those becomes empty.
    """
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(tokens.dictionary, r"[^\p{L}\p{M}]+", "")
    prefixed = pc.if_else(
        pc.equal(letters, ""), "", pc.utf8_replace_slice(letters, 0, 0, " ")
    )
    words = pc.utf8_lower(prefixed).dictionary_encode()
    word_ids = words.indices.take(tokens.indices)
    return (
        words.dictionary,
        word_ids.to_numpy(),
        pc.list_parent_indices(token_lists).to_numpy(),
    )


def compute_log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood per language and word, marginalised over all segmentations.

    ``probabilities`` has a row for each language and a column for each piece.
    """
    chunks, word_ids = _chunk_long_words(words)
    log_likelihoods = np.zeros((len(probabilities), len(chunks)))
    for step in _forward_pass(chunks, vocabulary, probabilities):
        log_likelihoods[:, : step.growth.shape[1]] += np.log(step.growth)
    return np.array(
        [np.bincount(word_ids, row, len(words)) for row in log_likelihoods], float
    )


def compute_expected_counts(
    words: pa.Array,
    counts: np.ndarray,
    vocabulary: Vocabulary,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count over all segmentations of one language's words.

    Each word's count is propagated backwards from its end. At every position it is split among the
    pieces ending there, in proportion to their forward mass, and passed to their start positions.
    """
    words, word_ids = _chunk_long_words(words)
    _, offsets = flatten_bytes(words)
    start_nodes = offsets[:-1] + np.arange(len(words))
    node_counts = np.zeros(offsets[-1] + len(words))
    node_counts[start_nodes + np.diff(offsets)] = counts[word_ids]
    expected_counts = np.zeros(vocabulary.size)
    steps = list(enumerate(_forward_pass(words, vocabulary, probabilities[None]), 1))
    for end, step in reversed(steps):
        edge_counts = (
            node_counts[start_nodes[step.words] + end]
            * step.masses[0]
            / step.growth[0, step.words]
        )
        np.add.at(expected_counts, step.pieces, edge_counts)
        node_counts[start_nodes[step.words] + step.starts] += edge_counts
    return expected_counts


def _chunk_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split overlong words; return all chunks, longest first, and each one's source word index."""
    data, offsets = flatten_bytes(words)
    word_ids = np.repeat(
        np.arange(len(words)), -(-np.diff(offsets) // MAX_CHUNK_LENGTH)
    )
    chunk_indices = np.arange(len(word_ids)) - np.searchsorted(word_ids, word_ids)
    chunk_offsets = np.append(
        offsets[word_ids] + chunk_indices * MAX_CHUNK_LENGTH, len(data)
    )
    order = np.argsort(-np.diff(chunk_offsets), kind="stable")
    return unflatten_bytes(data, chunk_offsets).take(order), word_ids[order]


def _forward_pass(
    words: pa.Array, vocabulary: Vocabulary, probabilities: np.ndarray
) -> Iterator[_LatticeStep]:
    """Run the scaled forward pass over words sorted longest first, tracking partial trie matches.

    A match's weight is the forward sum at its start divided by the sum at the current position.
    ``growth`` is the ratio of each position's sum to the previous, so long words cannot underflow.
    """
    data, offsets = flatten_bytes(words)
    active_counts = len(words) - np.cumsum(np.bincount(np.diff(offsets)))[:-1]
    word_ids = starts = slots = np.empty(0, np.int64)
    weights = np.empty((len(probabilities), 0))
    for position, num_active in enumerate(active_counts):
        word_ids = np.concatenate([word_ids, np.arange(num_active)])
        starts = np.concatenate([starts, np.full(num_active, position)])
        slots = np.concatenate([slots, np.zeros(num_active, np.int64)])
        weights = np.concatenate([weights, np.ones((len(weights), num_active))], axis=1)

        byte = data[offsets[:num_active] + position].take(word_ids, mode="clip")
        children = vocabulary.base[slots] + byte
        matches = np.flatnonzero(
            (vocabulary.parent[children] == slots) & (word_ids < num_active)
        )
        word_ids = word_ids[matches]
        starts = starts[matches]
        slots = children[matches]
        weights = weights.take(matches, axis=1)

        full_matches = np.flatnonzero(vocabulary.piece[slots] >= 0)
        matched_word_ids, pieces = (
            word_ids[full_matches],
            vocabulary.piece[slots[full_matches]],
        )
        masses = weights.take(full_matches, axis=1) * probabilities.take(pieces, axis=1)
        growth = np.array(
            [np.bincount(matched_word_ids, row, num_active) for row in masses]
        )
        yield _LatticeStep(
            matched_word_ids, starts[full_matches], pieces, masses, growth
        )
        weights /= growth.take(word_ids, axis=1)
