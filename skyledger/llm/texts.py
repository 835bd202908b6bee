"""Shared helpers for text operators: read text columns and pass them to NumPy in chunks."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def word_count(column: str) -> Column:
    """Count the words delimited by ASCII whitespace; return 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def vocabulary_path(file_name: str) -> str:
    """Return the path of a public vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder with {file_name}, or pass its path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of all values' concatenated bytes, and each value's offsets."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    has_large_offsets = pa.types.is_large_string(
        texts.type
    ) or pa.types.is_large_binary(texts.type)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most one text over ``chunk_bytes``."""
    _, offsets = flatten_bytes(texts)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes)) + 1
    for start, stop in zip([0, *split_indices], [*split_indices, len(texts)]):
        yield texts[start:stop]
    # Workers are reused across tasks and would otherwise retain this memory for all later ones.
    pa.default_memory_pool().release_unused()
