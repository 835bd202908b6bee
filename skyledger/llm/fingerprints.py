"""Compute document fingerprints using locally consistent parsing (see ``phrase_parsing``).

No shuffle is required. A task needs about 70 bytes of memory per character of its longest text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    concat,
    inline,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    try_divide,
    when,
)

from skyledger.llm.phrase_parsing import parse_levels
from skyledger.llm.texts import iter_chunks, text_or_empty

SKETCH_SIZE = 64

# Shorter phrases are too common within a language to indicate shared passages.
MIN_PHRASE_CHARS = 10

_CHUNK_BYTES = 2**17


def fingerprint(
    text: str | Column,
    sketch_size: int = SKETCH_SIZE,
    min_phrase_chars: int = MIN_PHRASE_CHARS,
) -> Column:
    """Return a struct of ``root``, the 64-bit hash of the whole text, and a bottom-k ``sketch``.

    The sketch holds the smallest distinct 31-bit hashes among the root and the phrases, at any
    level, with at least ``min_phrase_chars`` code points. Both fields depend only on the text, so
    equal texts have equal fingerprints. Null and empty texts have root 0 and an empty sketch.
    """

    @arrow_udf("struct<root: bigint, sketch: array<int>>")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _compute_sketches(chunk, sketch_size, min_phrase_chars)
                for chunk in chunks
            ]
        )

    return fingerprint_texts(text_or_empty(text))


def estimate_jaccard_similarity(
    left: Column, right: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase sets; 1 for equal texts."""
    union_sketch = F.slice(
        sort_array(array_union(left.sketch, right.sketch)), 1, sketch_size
    )
    shared_hashes = array_intersect(
        array_intersect(left.sketch, right.sketch), union_sketch
    )
    return when(left.root == right.root, 1.0).otherwise(
        try_divide(array_size(shared_hashes), array_size(union_sketch))
    )


def fingerprint_to_hex(value: Column) -> Column:
    """Encode a fingerprint as hex: 16 digits for the root, then 8 for each hash in the sketch."""
    hex_hashes = transform(value.sketch, lambda x: F.right(_to_padded_hex(x), lit(8)))
    return lower(concat(_to_padded_hex(value.root), array_join(hex_hashes, "")))


def extract_phrases(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_phrase_chars: int = MIN_PHRASE_CHARS,
) -> DataFrame:
    """Return one row per phrase: ``id_column``, ``level``, ``start``, ``length`` and ``name``.

    Offsets are zero-based and measured in code points. ``name`` is a hash identifying the phrase
    text, so joining on it finds shared passages. Null and empty texts yield no phrases, duplicate
    rows yield duplicate phrases, and other columns are ignored.
    """

    @arrow_udf("array<struct<level: int, start: int, length: int, name: bigint>>")
    def parse_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_compute_phrase_spans(chunk, min_phrase_chars) for chunk in chunks]
        )

    return docs.select(id_column, inline(parse_texts(text_or_empty(text_column))))


def _to_padded_hex(number: Column) -> Column:
    return lpad(F.hex(number), 16, "0")


def _compute_sketches(
    texts: pa.Array, sketch_size: int, min_phrase_chars: int
) -> pa.StructArray:
    index_shift = np.uint64(32)
    roots = np.zeros(len(texts), np.uint64)
    entries_by_level = [np.empty(0, np.uint64)]
    for level in parse_levels(texts):
        text_indices = np.repeat(level.texts.astype(np.uint64), level.counts)
        is_root = np.repeat(level.counts == 1, level.counts)
        roots[text_indices[is_root]] = level.names[is_root]
        selected = np.flatnonzero(is_root | (level.lengths >= min_phrase_chars))
        entries_by_level.append(
            text_indices[selected] << index_shift
            | level.names[selected] >> np.uint64(33)
        )

    entries = np.sort(np.concatenate(entries_by_level))
    entries = entries[np.diff(entries, prepend=~entries[:1]) != 0]
    text_indices = (entries >> index_shift).astype(np.int64)
    offsets = np.searchsorted(text_indices, np.arange(len(texts)))
    in_sketch = np.arange(len(entries)) - offsets[text_indices] < sketch_size
    sketches = _build_list_array(
        text_indices[in_sketch],
        pa.array(entries[in_sketch].astype(np.int32)),
        len(texts),
    )
    return pa.StructArray.from_arrays(
        [roots.view(np.int64), sketches], ["root", "sketch"]
    )


def _compute_phrase_spans(texts: pa.Array, min_phrase_chars: int) -> pa.ListArray:
    spans_by_level = [np.empty((5, 0), np.int64)]
    for level_number, level in enumerate(parse_levels(texts), 1):
        starts = np.cumsum(level.lengths) - level.lengths
        starts -= np.repeat(
            starts[np.cumsum(level.counts) - level.counts], level.counts
        )
        text_indices = np.repeat(level.texts, level.counts)
        level_numbers = np.full(len(text_indices), level_number)
        table = np.stack(
            [
                text_indices,
                level_numbers,
                starts,
                level.lengths,
                level.names.view(np.int64),
            ]
        )
        spans_by_level.append(table[:, level.lengths >= min_phrase_chars])
    table = np.hstack(spans_by_level)
    text_indices, *span_columns, hashes = table[:, np.argsort(table[0], kind="stable")]
    columns = [*(column.astype(np.int32) for column in span_columns), hashes]
    spans = pa.StructArray.from_arrays(columns, ["level", "start", "length", "name"])
    return _build_list_array(text_indices, spans, len(texts))


def _build_list_array(
    parent_indices: np.ndarray, values: pa.Array, count: int
) -> pa.ListArray:
    offsets = np.searchsorted(parent_indices, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
