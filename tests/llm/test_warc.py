"""Tests for Zstandard-compressed WARC files, using synthetic pages and deliberate corruption."""

import base64
import hashlib
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from skyledger.llm.warc import (
    CorruptArchiveError,
    parse_record,
    read_archives,
    read_records,
)
from skyledger.llm.warc_writer import format_record, extract_page_id, write_archives
from tests.builders import collect_sorted_tuples, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
WARC_DATE = datetime(2024, 3, 1, tzinfo=UTC)
RECORDS = [
    format_record(WARC_DATE, n, f"http://a.example/{n}", generate_text(60, n).encode())
    for n in range(60)
]
DICTIONARY = zstandard.train_dictionary(2048, RECORDS)
COMPRESSOR = zstandard.ZstdCompressor(dict_data=DICTIONARY, write_checksum=True)
FRAMES = [COMPRESSOR.compress(record) for record in RECORDS]


def make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def summarize_records(*frames: bytes, **options) -> list[str]:
    """Return the last URL segment of each record, or "error" for a corrupt record."""
    records = read_records(pa.BufferReader(b"".join(frames)), **options)
    return [record.get("target_uri", "error").rpartition("/")[2] for record in records]


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    dict_frame = make_skippable_frame(pack(DICTIONARY.as_bytes()))
    assert summarize_records(
        dict_frame, FRAMES[0], make_skippable_frame(b"index", 0x184D2A50), FRAMES[1]
    ) == ["0", "1"]


def test_corrupt_frame_does_not_affect_other_frames():
    dict_frame = make_skippable_frame(DICTIONARY.as_bytes())
    bit_flipped = FRAMES[1][:40] + bytes([FRAMES[1][40] ^ 1]) + FRAMES[1][41:]
    for corrupt_frame in (bit_flipped, FRAMES[1][:50], b"noise" * 3000):
        assert summarize_records(dict_frame, FRAMES[0], corrupt_frame, FRAMES[2]) == [
            "0",
            "error",
            "2",
        ]
    assert summarize_records(dict_frame, FRAMES[0], FRAMES[1][:5]) == ["0", "error"]
    assert (
        summarize_records(FRAMES[0]) == summarize_records(dict_frame[:-1]) == ["error"]
    )
    assert summarize_records(
        dict_frame, FRAMES[0], max_record_bytes=len(DICTIONARY)
    ) == ["0"]
    assert summarize_records(
        zstandard.compress(b"0" * 10**7), max_record_bytes=10**6
    ) == ["error"]


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        (RECORDS[0].replace(b"WARC/1.1", b"WARC/9"), "version"),
        (RECORDS[0].replace(b"WARC-Date", b"WARC-Day"), "warc-date is missing"),
        (RECORDS[0].replace(b"2024-03", b"March"), "no UTC time"),
        (RECORDS[0].replace(b"WARC-Type:", b"WARC-Type"), "no field"),
        (RECORDS[0].replace(b"WARC-Target-URI", b"Content-Length"), "repeated"),
        (RECORDS[0][:-9] + b"\r\n\r\n", "content-length"),
        (RECORDS[0] + RECORDS[1], "content-length"),
        (RECORDS[0][:-1] + b"x", "line breaks"),
        (RECORDS[0][:-5] + b"#\r\n\r\n", "block-digest"),
    ],
)
def test_malformed_record_raises_descriptive_error(record, fault):
    with pytest.raises(CorruptArchiveError, match=fault):
        parse_record(record)


def test_parses_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"note").digest()).decode()
    record = parse_record(
        "WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2024-03\r\n"
        f"WARC-Block-Digest: SHA-1:{digest}\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n".encode()
    )
    assert (record["record_type"], record["payload"]) == ("resource", b"note")


def test_round_trip_preserves_pages(spark, tmp_path, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1",
        generate_text(400_000),
        *(generate_text(40, n) for n in range(80)),
    ]
    pages = [(n, "http://a.example/\r\né", text) for n, text in enumerate(texts)]
    pages += [(n, None, "é" * 500) for n in (-1, 100, 101)]
    pages += [(n, "", "x" * 999) for n in (102, 103)]
    pages += [(None, None, "é" * 500), pages[-1]]
    archive_dir = tmp_path / "an archive, 100% é"
    pages_df = with_conflicting_columns(table(spark, SCHEMA, pages))
    assert write_archives(pages_df, str(archive_dir), WARC_DATE) == len(pages)
    assert all(
        path.read_bytes()[:4] == make_skippable_frame(b"")[:4]
        for path in archive_dir.iterdir()
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = page_id in (-1, 100)
        stored_fields = (
            ("revisit", 101, b"") if is_revisit else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *stored_fields)
        )
    columns = [
        extract_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
    ]
    actual = collect_tuples(
        read_archives(spark, str(archive_dir)),
        *columns,
        extract_page_id("refers_to"),
        "payload",
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    with pytest.raises(FileExistsError):
        write_archives(table(spark, SCHEMA, []), str(archive_dir), WARC_DATE)


def test_reads_archives_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        make_skippable_frame(DICTIONARY.as_bytes()) + b"".join(FRAMES)
    )
    (tmp_path / "b.warc.zst").write_bytes(zstandard.compress(RECORDS[0]))
    mount_key = "fs.viewfs.mounttable.archives.link./crawl"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    viewfs_rows, local_rows = (
        collect_sorted_tuples(read_archives(spark, archive_dir).drop("file"))
        for archive_dir in ("viewfs://archives/crawl", str(tmp_path))
    )
    assert viewfs_rows == local_rows and len(local_rows) == len(FRAMES) + 1


def test_corruption_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    valid_frame = zstandard.compress(RECORDS[0])
    (tmp_path / "a.warc.zst").write_bytes(valid_frame + valid_frame[:-9])
    (tmp_path / "empty.warc.zst").touch()
    lenient_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_sorted_tuples(lenient_df, "offset", "record_type") == [
        (0, "response"),
        (len(valid_frame), None),
    ]
    with pytest.raises(Exception, match="the file ends within it"):
        read_archives(spark, str(tmp_path)).collect()
