"""Chunk a task's rows for NumPy, balancing vectorization speed against memory use."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

CHUNK_ROWS = 250_000


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about ``CHUNK_ROWS`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
