"""Tokenise documents and split their token ids into pieces that fit the sequence length."""

import string
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.texts import (
    unflatten_bytes,
    flatten_bytes,
    iter_chunks,
    text_or_empty,
)

# Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
ID_BYTES = 4

# Approximate size limit of the per-task cache, which holds the token ids of the first words seen.
REMEMBERED_BYTES = 32 * 2**20

_CHUNK_BYTES = 2 * 2**20
_WORDS_PER_CALL = 500


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into pieces of ``max_length`` ids.

    The result has ``id_column``, ``start``, ``length``, ``doc_tokens`` and ``ids``. The last piece
    may be shorter, and a document that fits is never split. A null or empty text yields only
    ``end_id``. Duplicate rows are separate documents, null document ids are preserved, and other
    columns are ignored. ``tokenizer_path`` is a ``tokenizers`` JSON file, read only on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _get_token_byte_widths(tokenizer))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer_broadcast.value)
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.encode(texts)
                yield _pieces(
                    batch["id"][row_offset:], ids, offsets, max_length, end_id
                )
                row_offset += len(texts)

    input_df = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    id_type = input_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return input_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


def pack_token_id(token_id: int) -> Column:
    """Return a token id as a binary literal in the format of the ``ids`` column."""
    return lit(token_id.to_bytes(ID_BYTES, "little"))


class Encoder:
    """Tokenise texts, caching ids per word if given the ``widths`` of a byte-level vocabulary."""

    def __init__(self, tokenizer: Tokenizer, widths: np.ndarray | None) -> None:
        self._tokenizer, self._widths = tokenizer, widths
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        if self._widths is None:
            encodings = (
                self._tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            ids_per_text = [np.array(encoding.ids, "<u4") for encoding in encodings]
            return np.concatenate([np.empty(0, "<u4"), *ids_per_text]), np.cumsum(
                [0, *map(len, ids_per_text)]
            )

        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        packed_ids, offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view("<u4"),
            offsets[np.searchsorted(word_offsets, text_offsets)] // ID_BYTES,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, tokenising only cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._tokenise(uncached_words)])
        if self._words.nbytes + ids.nbytes < REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenise(self, words: pa.Array) -> pa.Array:
        id_batches = [np.empty(0, "<u4")]
        word_strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        for word_batch in batched(word_strings, _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [list(word_batch)], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, "<u4"))
        ids = np.concatenate(id_batches)
        # A word's tokens end where the cumulative token byte width reaches the word's end offset.
        offsets = np.searchsorted(
            np.cumsum(self._widths[ids]), flatten_bytes(words)[1], "right"
        )
        return unflatten_bytes(ids.view(np.uint8), offsets * ID_BYTES)


def _get_token_byte_widths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte width, or None if incompatible with ``_find_word_boundaries``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    allowed_chars = set(string.ascii_letters + string.digits + "<|>_")
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(set(token.content) <= allowed_chars for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    widths[list(vocabulary.values())] = list(map(len, vocabulary))
    return widths


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer splits regardless of context.

    These are before a space followed by a visible character, between a letter and punctuation, and
    after a single line break. Bytes that may start a Unicode space do not count as visible.
    """
    is_visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (data[1:] > ord(" ")) & (data[1:] < ord("0"))
    is_boundary[2:-1] |= (
        is_visible[:-2]
        & (data[:-2] < 0x80)
        & (data[1:-1] == ord("\n"))
        & is_visible[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    ) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    terminated_ids = np.insert(ids, offsets[1:], end_id)
    packed_ids = unflatten_bytes(
        terminated_ids.view(np.uint8), np.append(0, np.cumsum(lengths)) * ID_BYTES
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            packed_ids.cast(pa.binary()),
        ],
        ["id", "start", "length", "doc_tokens", "ids"],
    )
