"""Path layout and file name encoding for the local archive.

Files are stored at ``<year>/<origin>/<name>``. The origin directory encodes the source archive's
URL, so identical names from different archives do not collide and a file's URL can be recovered
from its path. The *plain* layout uses ``<year>/<name>``, and the path serves as the URL.

An origin or name that is not a valid path segment, usually because it is too long, is replaced by
its SHA-256 digest. The sidecar file ``long-names/<digest>`` stores the original text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_url_decode,
    when,
)

from skyledger.plans.lookup import LookupTable

YEAR_FOLDER_PATTERN = r"-?[0-9]{1,9}"
LONG_NAMES_DIR = "long-names"
TEMP_FILE_PREFIX = ".draft-"

# Relative paths to exclude: incomplete writes and anything in a hidden directory.
EXCLUDED_PATH_PATTERN = r"/\.draft-|\._COPYING_$|/[._][^/]*/"

# Relative paths of archive files that Spark's built-in sources treat as hidden.
HIDDEN_PATH_PATTERN = "/[._]"

_MAX_NAME_BYTES = 255

# Characters that are unsafe in file names, and leading characters that mark a file as hidden.
_ESCAPED_CHARS = "%/:\0"
_ESCAPED_LEADING_CHARS = "._"

# Prefixes for a digest and for a full-URL origin, used when the URL does not end in <year>/<name>.
_DIGEST_MARKER = "%~"
_FULL_URL_MARKER = "%-"


def location_from_origin(url: Column, year: Column, name: Column) -> Column:
    """Build a struct of the root-relative ``path`` and the ``long_names`` replaced by digests."""
    suffix = concat(year.cast("string"), lit("/"), name)
    base_url = left(url, length(url) - length(suffix))
    full_url_origin = concat(lit(_FULL_URL_MARKER), _escape(url))
    origin = when(url.endswith(suffix) & (url != suffix), _escape(base_url)).otherwise(
        full_url_origin
    )
    return _place(year, array(origin, _escape(name)))


def plain_location(year: Column, name: Column) -> Column:
    """Build the ``path`` and ``long_names`` struct for a file in the plain layout."""
    return _place(year, array(name))


def with_origin(files_df: DataFrame, long_names: LookupTable | None) -> DataFrame:
    """Add ``url``, ``file_year`` and ``file_name`` columns parsed from the relative ``path``.

    ``long_names`` maps each ``digest`` to its original ``text``, if the archive has hashed names.
    """
    segments = split("path", "/")
    parsed_df = files_df.withColumns(
        {"origin": segments[1], "last": element_at(segments, -1)}
    )
    for segment_col in ("origin", "last") if long_names else ():
        keyed_df = parsed_df.withColumn(
            "digest", regexp_extract(segment_col, rf"\A{_DIGEST_MARKER}(.*)", 1)
        )
        parsed_df = long_names.join(keyed_df).withColumn(
            segment_col, coalesce("text", segment_col)
        )
        parsed_df = parsed_df.drop("digest", "text")

    year = segments[0]
    origin = col("origin")
    basename = col("last")
    has_origin = size(segments) == 3
    name = when(has_origin, _unescape(basename)).otherwise(basename)
    escaped_url = substr(origin, lit(len(_FULL_URL_MARKER) + 1))
    url = (
        when(~has_origin, col("path"))
        .when(origin.startswith(_FULL_URL_MARKER), _unescape(escaped_url))
        .otherwise(concat(_unescape(origin), year, lit("/"), name))
    )
    columns = {"url": url, "file_year": year.cast("int"), "file_name": name}
    return parsed_df.withColumns(columns).drop("origin", "last")


def is_plain_path(path_col: str) -> Column:
    return array_size(split(path_col, "/")) == 2


def _place(year: Column, segments: Column) -> Column:
    def needs_hashing(segment: Column) -> Column:
        reserved_pattern = rf"[/\x00]|\A\.{{0,2}}\z|\A{_DIGEST_MARKER}|\A\{TEMP_FILE_PREFIX}|\._COPYING_$"
        return (octet_length(segment) > _MAX_NAME_BYTES) | segment.rlike(
            reserved_pattern
        )

    def encode_segment(segment: Column) -> Column:
        return when(
            needs_hashing(segment), concat(lit(_DIGEST_MARKER), sha2(segment, 256))
        ).otherwise(segment)

    path = concat_ws("/", year.cast("string"), transform(segments, encode_segment))
    return struct(
        path.alias("path"), F.filter(segments, needs_hashing).alias("long_names")
    )


def _percent_encode(character: str) -> str:
    return f"%{ord(character):02X}"


def _escape(text: Column) -> Column:
    for character in _ESCAPED_CHARS:
        text = replace(text, lit(character), lit(_percent_encode(character)))
    for character in _ESCAPED_LEADING_CHARS:
        text = regexp_replace(text, rf"\A[{character}]", _percent_encode(character))
    return text


def _unescape(text: Column) -> Column:
    # Escape plus signs first, since URL decoding would convert them to spaces.
    return coalesce(
        try_url_decode(replace(text, lit("+"), lit(_percent_encode("+")))), text
    )
