"""Column expressions for parsing the raw text of station CSV files.

Spark's CSV reader is permissive: it pads short lines and ignores stray quotes. Lines are matched
strictly here so that those truncated by an interrupted download can be detected.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from skyledger.functions.parsing import anchor_pattern
from skyledger.schema import STANDARD_HEADER

_LINE_END = r"\r?\n"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_FIELD_TEXT = rf'\G"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'


def first_line(body: Column) -> Column:
    """Return the text before the first LF or CRLF."""
    return split(body, _LINE_END, 2)[0]


def split_lines(body: Column) -> Column:
    """Split text on LF or CRLF. Normalising to LF first avoids a regex split."""
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def has_standard_header(body: Column) -> Column:
    """Check whether the file's first line is exactly the standard header."""
    return body.startswith(STANDARD_HEADER) & body.rlike(
        rf"\A{re.escape(STANDARD_HEADER)}(?:{_LINE_END}|\z)"
    )


def classify_header(body: Column, is_valid_header: Column) -> Column:
    """Return ``empty`` for an empty file, ``sound`` for a valid header, else ``bad_header``."""
    return (
        when(body == "", "empty").when(is_valid_header, "sound").otherwise("bad_header")
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it is malformed."""
    # Fast path: nearly all lines quote every field and contain no embedded quotes.
    is_simple_quoted = line.rlike(anchor_pattern(r'"[^"]*+(?:","[^"]*+)*+"'))
    fast_path_fields = split(substring(line, 2, length(line) - 2), '","')

    # A line never contains LF, so LF is a safe temporary delimiter while unescaping quotes.
    is_well_formed = line.rlike(anchor_pattern(rf"{_FIELD}(?:,{_FIELD})*+"))
    joined_fields = array_join(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_TEXT)), "\n"
    )
    fallback_fields = split(replace(joined_fields, lit('""'), lit('"')), "\n")
    return when(is_simple_quoted, fast_path_fields).when(
        is_well_formed, fallback_fields
    )
