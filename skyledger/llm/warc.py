"""Read Zstandard-compressed web archives (``*.warc.zst``, as specified by the IIPC).

A file may begin with a skippable frame holding a compression dictionary, which may itself be
compressed. Each later frame is one WARC record. Spark lists the files and distributes them across
tasks. Each task streams its files, holding one batch of records in memory rather than a whole
archive. If PyArrow cannot open the filesystem, Spark loads each file whole, limiting it to 2 GB.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.storage import Folder, resolve_executor_filesystem

# A skippable frame starts with its magic number and the length of its content.
SKIPPABLE_HEADER = "<II"
_HEADER_BYTES = struct.calcsize(SKIPPABLE_HEADER)
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)

# Frames that decompress beyond this size are reported as errors to avoid exhausting task memory.
MAX_RECORD_BYTES = 2**30

_READ_BYTES = 2**12
_BATCH_BYTES = 8 * 2**20

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, date string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, "
    "http_headers string, payload binary, error string"
)
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read every ``*.warc.zst`` under ``folder`` into one ``RECORD_SCHEMA`` row per record.

    ``offset`` is where the record's frame starts. ``payload`` is the block without its HTTP
    headers. For a revisit it is empty, while ``payload_bytes`` and ``payload_digest`` (SHA-1, in
    lower-case hex) describe the referenced payload, where the headers provide them.

    Frame checksums, the version line, mandatory fields, lengths and digests are all validated. An
    error fails the job if ``strict``. Otherwise it becomes a row with only ``file``, ``offset`` and
    ``error``, and reading resumes at the next frame. Empty files and folders yield no rows, missing
    fields are null, and duplicate records are kept.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_struct_array()):
            uri = entry["file_path"].as_py()
            with _open(entry) as file:
                for record in read_records(file, max_record_bytes):
                    if strict and "error" in record:
                        raise CorruptArchiveError(
                            f"{uri} at {record['offset']}: {record['error']}"
                        )
                    rows.append(record | {"file": uri})
                    buffered_bytes += 1024 + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    content_columns = [] if _can_stream(Folder(spark, folder)) else ["content"]
    return files_df.select("_metadata.file_path", *content_columns).mapInArrow(
        read_files, RECORD_SCHEMA
    )


def read_records(
    file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield each record's ``offset`` with either its parsed columns or an ``error``."""
    decompressor = zstandard.ZstdDecompressor()
    file_size = file.size()
    reader = _FrameReader(file)
    while (offset := reader.offset) < file_size:
        try:
            magic, length = struct.unpack(SKIPPABLE_HEADER, reader.peek(_HEADER_BYTES))
            if magic in _SKIPPABLE_MAGICS:
                frame_end = offset + _HEADER_BYTES + length
                _require(frame_end <= file_size, "a skippable frame is cut off")
                if offset == 0 and magic == DICTIONARY_MAGIC:
                    reader.offset += _HEADER_BYTES
                    decompressor = _load_dictionary_decompressor(
                        reader, length, max_record_bytes
                    )
                reader.offset = frame_end
                continue
            content = reader.inflate(decompressor, max_record_bytes)
        except (CorruptArchiveError, zstandard.ZstdError, struct.error) as exc:
            yield {"offset": offset, "error": f"unreadable frame: {exc}"}
            reader.seek_frame_after(offset)
            continue
        try:
            yield parse_record(content) | {"offset": offset}
        except CorruptArchiveError as exc:
            yield {"offset": offset, "error": str(exc)}


def parse_record(content: bytes) -> dict:
    """Parse exactly one record into columns; raise ``CorruptArchiveError`` if it is malformed."""
    header, _, body = content.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    _require(version in ("WARC/1.0", "WARC/1.1"), "no WARC version line")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        _require(bool(name and colon), "a header line is no field")
        _require(
            name.lower() not in fields.keys() & _MANDATORY_FIELDS, f"{name} is repeated"
        )
        fields[name.lower()] = value.strip(" \t")
    for name in _MANDATORY_FIELDS:
        _require(bool(fields.get(name)), f"{name} is missing")
    _require(bool(_DATE.fullmatch(fields["warc-date"])), "warc-date is no UTC time")
    _require(
        _parse_int(fields["content-length"]) == len(body) - 4, "content-length is wrong"
    )
    _require(body.endswith(b"\r\n\r\n"), "the record does not end in two line breaks")

    block = payload = body[:-4]
    _check_digest(fields, "warc-block-digest", block)
    http_headers = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(b"\r\n\r\n")
        http_headers = raw_http_headers.decode("latin-1")
    if fields["warc-type"] == "revisit":
        length_match = re.search(r"(?im)^content-length:(.*)", http_headers or "")
        payload_bytes = length_match and _parse_int(length_match[1].strip())
        algorithm, digest = _parse_labelled_digest(
            fields.get("warc-payload-digest", "")
        )
        sha1 = digest.hex() if algorithm == "sha1" else None
    else:
        if "warc-truncated" not in fields:
            _check_digest(fields, "warc-payload-digest", payload)
        payload_bytes = len(payload)
        sha1 = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": sha1,
        "payload_bytes": payload_bytes,
        "http_headers": http_headers,
        "payload": payload,
    }


def _can_stream(folder: Folder) -> bool:
    """Return whether PyArrow can access ``folder`` directly.

    PyArrow supports fewer filesystems than Spark and has none of Spark's mounts or credentials.
    """
    try:
        filesystem, path = resolve_executor_filesystem(folder.uri)
        filesystem.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _open(entry: pa.StructScalar) -> pa.NativeFile:
    if "content" in entry:
        return pa.BufferReader(entry["content"].as_buffer())
    filesystem, path = resolve_executor_filesystem(entry["file_path"].as_py())
    return filesystem.open_input_file(path)


class _FrameReader:
    """Buffered Zstandard frame reader that tracks its offset in a file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.offset = 0
        self._file = file
        self._buffer = b""
        self._buffer_start = 0

    def peek(self, count: int) -> bytes:
        start = self.offset - self._buffer_start
        if start < 0 or start + count > len(self._buffer):
            self._buffer = self._file.read_at(max(count, 2**20), self.offset)
            self._buffer_start, start = self.offset, 0
        return self._buffer[start : start + count]

    def inflate(
        self, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> bytes:
        """Decompress the frame at the current offset and advance to its end."""
        frame = decompressor.decompressobj()
        content = bytearray()
        while not frame.eof:
            chunk = self.peek(_READ_BYTES)
            _require(bool(chunk), "the file ends within it")
            content += frame.decompress(chunk)
            _require(len(content) <= max_bytes, f"it holds more than {max_bytes} bytes")
            self.offset += len(chunk) - len(frame.unused_data)
        return bytes(content)

    def seek_frame_after(self, offset: int) -> None:
        self.offset = offset + 1
        while zstandard.FRAME_HEADER not in (chunk := self.peek(_READ_BYTES)):
            if len(chunk) < _READ_BYTES:
                self.offset += len(chunk)
                return
            self.offset += len(chunk) - len(zstandard.FRAME_HEADER)
        self.offset += chunk.index(zstandard.FRAME_HEADER)


def _load_dictionary_decompressor(
    reader: _FrameReader, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    _require(length <= max_bytes, "the dictionary is too large")
    content = reader.peek(length)
    if content.startswith(zstandard.FRAME_HEADER):
        content = reader.inflate(zstandard.ZstdDecompressor(), max_bytes)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _parse_labelled_digest(field: str) -> tuple[str | None, bytes]:
    """Parse a hex or Base32 ``algorithm:value`` digest; the algorithm is None if unsupported."""
    label, _, value = field.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None, b""
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as exc:
        raise CorruptArchiveError("a digest is neither hex nor base 32") from exc


def _check_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    algorithm, digest = _parse_labelled_digest(fields.get(name, ""))
    if algorithm:
        _require(
            hashlib.new(algorithm, content).digest() == digest, f"{name} does not match"
        )


def _parse_int(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptArchiveError(message)
