"""Column expressions for parsing the flat HTML tables in web server directory listings."""

from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    contains,
    conv,
    decode,
    format_string,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    split_part,
    substring_index,
    transform,
    unhex,
    when,
)

# Matches the rest of a tag after its name. Quoted attribute values may contain ">".
_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
_COMMENT_SCRIPT_OR_STYLE = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>]).*?</\1\s*>"
_ROW_START = rf"(?i)<tr(?=[\s/>]){_TAG_REST}"
_ROW_END = r"(?i)</tr\s*>"
_LINK = rf"(?is)<a(?=[\s/>]){_TAG_REST}(.*?)(?:</a\s*>|\z)"
_ANY_TAG = rf"</?[a-zA-Z]{_TAG_REST}"

# Character references. Legacy entity names may omit the semicolon; match the longest name first.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if name[-1] != ";"), key=len, reverse=True
)
_NUMERIC_ENTITY = r"\A&#(?:[0-9]++|[xX][0-9a-fA-F]++);?"
_NAMED_ENTITY_PATTERNS = (
    r"\A&[0-9a-zA-Z]{1,32}+;",
    rf"\A&(?:{'|'.join(_LEGACY_ENTITY_NAMES)})",
)

# HTML decodes references 128 to 159 as Windows-1252, and 0 as the replacement character.
_CP1252_ENTITIES = {
    f"#{code}": bytes([code]).decode("cp1252", "ignore") for code in range(128, 160)
}
_HTML_ENTITIES = (
    html5
    | {name: text for name, text in _CP1252_ENTITIES.items() if text}
    | {"#0": "\ufffd"}
)
_ENTITY_LOOKUP = "".join(f"\1&{name}\2{text}" for name, text in _HTML_ENTITIES.items())


def table_rows(page: Column) -> Column:
    """Split a page into one fragment per ``tr`` element, each extending to the next ``tr``."""
    fragments = split(regexp_replace(page, _COMMENT_SCRIPT_OR_STYLE, ""), _ROW_START)
    return F.slice(fragments, 2, size(fragments))


def extract_first_link_html(row: Column) -> Column:
    """Return the inner HTML of the first ``a`` element in a ``table_rows`` fragment, or null."""
    cells = split(row, _ROW_END, 2)[0]
    return get(regexp_extract_all(cells, lit(_LINK)), 0)


def extract_visible_text(markup: Column) -> Column:
    """Strip tags and decode entities, preserving whitespace."""
    fragments = split(regexp_replace(markup, _ANY_TAG, ""), "(?=&)")
    return array_join(transform(fragments, _decode_leading_entity), "")


def _decode_leading_entity(piece: Column) -> Column:
    def try_decode(pattern: str, decoder: Callable[[Column], Column]) -> Column:
        reference = regexp_substr(piece, lit(pattern))
        return concat(decoder(reference), regexp_replace(piece, pattern, ""))

    candidates = [
        try_decode(_NUMERIC_ENTITY, _decode_numeric_entity),
        *(
            try_decode(pattern, _decode_named_entity)
            for pattern in _NAMED_ENTITY_PATTERNS
        ),
    ]
    return when(piece.startswith("&"), coalesce(*candidates, piece)).otherwise(piece)


def _decode_named_entity(reference: Column) -> Column:
    lookup_key = concat(lit("\1"), reference, lit("\2"))
    text = substring_index(split_part(lit(_ENTITY_LOOKUP), lookup_key, lit(2)), "\1", 1)
    return when(contains(lit(_ENTITY_LOOKUP), lookup_key), text)


def _decode_numeric_entity(reference: Column) -> Column:
    decimal_code = regexp_extract(reference, "#([0-9]*)", 1).try_cast("long")
    hex_code = conv(regexp_extract(reference, r"(?i)x0*(\w{1,8})", 1), 16, 10).cast(
        "long"
    )
    code_point = coalesce(decimal_code, hex_code)
    is_valid = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark so that a literal U+FEFF is not consumed as one.
    utf32_bytes = unhex(
        format_string("0000FEFF%08X", when(is_valid, code_point).otherwise(0xFFFD))
    )
    character = coalesce(
        _decode_named_entity(concat(lit("&#"), code_point)),
        decode(utf32_bytes, "UTF-32"),
    )
    return when(reference.isNotNull(), character)
