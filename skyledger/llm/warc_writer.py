"""Write web pages to Zstandard-compressed web archives, deduplicating payloads."""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    substring,
    unhex,
    when,
)

from skyledger.llm.warc import DICTIONARY_MAGIC, SKIPPABLE_HEADER
from skyledger.plans.lookup import LookupTable
from skyledger.sources.storage import Folder, resolve_executor_filesystem

# Below this payload size, a revisit record saves no space over a full response record.
MIN_REVISIT_BYTES = 1000

# The dictionary is trained on at most this many records, each truncated to this many bytes. These
# limits affect only the compression ratio, never the archive's contents.
DICTIONARY_SAMPLE_RECORDS = 500
DICTIONARY_SAMPLE_BYTES = 2**13
DICTIONARY_BYTES = 2**16

_RECORD_ID = "<urn:skyledger:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per page to ``folder``, which must contain no archives; return the count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is the response and the others are revisits of it. Only digests are grouped, so pages are
    written by the tasks that read them, one file per task. Files are written atomically, and a
    retried task overwrites its own output.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A page with a null id
    is always a response. Duplicate rows produce duplicate records, and other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.matching("*.warc.zst"):
        raise FileExistsError(f"{folder} already holds archives")
    payload = coalesce(html, lit("")).cast("binary")
    digest = when(length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    input_df = pages.select(
        col(id_column).alias("page"),
        make_valid_utf8(coalesce(url, lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        digest.alias("digest"),
    )
    digest_groups = input_df.filter("digest IS NOT NULL").groupBy("digest")
    duplicates_df = digest_groups.agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    ).filter("n > 1")
    joined_df = (
        LookupTable(duplicates_df.drop("n"), ["digest"]).join(input_df).drop("digest")
    )

    dictionary = _train_dictionary(input_df, captured_at)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            format_record(captured_at, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        file_name = f"part-{TaskContext.get().partitionId():05}.warc.zst"
        yield pa.record_batch(
            {"records": [_write_archive_file(records, dictionary, uri, file_name)]}
        )

    target.create()
    return (
        joined_df.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def extract_page_id(record_id_column: str) -> Column:
    """Extract the integer page id from a record id or reference written by ``write_archives``."""
    return regexp_extract(record_id_column, _RECORD_ID.format(r"(-?\d+)"), 1).try_cast(
        "long"
    )


def format_record(
    captured_at: datetime,
    page: int | None,
    url: str,
    payload: bytes,
    original: int | None = None,
) -> bytes:
    """Serialise a response record, or a revisit if another page is the payload's ``original``."""
    is_revisit = None not in (page, original) and page != original
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not is_revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID.format(quote(str(page))),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _RECORD_ID.format(quote(str(original)))
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _train_dictionary(pages: DataFrame, captured_at: datetime) -> bytes:
    """Train a Zstandard dictionary on a sample of the pages.

    Return empty bytes if there are too few pages; the files then have no dictionary frame.
    """
    truncated_payload = substring("payload", 1, DICTIONARY_SAMPLE_BYTES).alias(
        "payload"
    )
    sample = pages.select("page", "url", truncated_payload).take(
        DICTIONARY_SAMPLE_RECORDS
    )
    records = [format_record(captured_at, *page) for page in sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_archive_file(
    records: Iterator[bytes], dictionary: bytes, folder_uri: str, file_name: str
) -> int:
    first_record = next(records, None)
    if first_record is None:
        return 0
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_checksum=True,
    )
    filesystem, folder = resolve_executor_filesystem(folder_uri)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        if dictionary:
            file.write(struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(dictionary)))
            file.write(dictionary)
        for count, record in enumerate(chain([first_record], records), 1):
            file.write(compressor.compress(record))
    filesystem.move(temp_path, f"{folder}/{file_name}")
    return count
