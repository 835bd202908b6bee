"""Strict parsing of numbers and dates from archive text.

Spark's casts are too permissive for this data. They parse the flagged reading ``45.0D`` as a number
and the truncated date ``1934-06`` as 1 June, so text is validated against a regex first.
"""

import math
import re
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StringType

# A string of these characters is a plain decimal if and only if it casts to a double. Checking the
# character set is a third cheaper than matching the full grammar.
NUMBER_CHARACTERS = r" *[0-9.eE+-]+ *"
YEAR = r"(?!0000)[0-9]{4}"
ISO_DATE = rf" *{YEAR}-[0-9][0-9]-[0-9][0-9] *"


def anchor_pattern(pattern: str) -> str:
    """Anchor a Spark regex to the whole string; ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def parse_iso_date(column: str) -> Column:
    """Parse optionally space-padded ``yyyy-MM-dd`` text, returning null for invalid dates."""
    text = col(column)
    return when(text.rlike(anchor_pattern(ISO_DATE)), text.try_cast("date"))


def parse_numeric_columns(
    df: DataFrame, sentinels: Mapping[str, float | None]
) -> DataFrame:
    """Cast the columns named in ``sentinels`` to finite doubles.

    Strings that are not plain decimals become null, as does the column's missing-value sentinel, if
    any. Negative zero is normalised to zero. Casting and validation are separate projections
    because Spark would otherwise evaluate the regex for every reference to the value.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    cast_exprs, validation_exprs = {}, {}
    for name, sentinel in sentinels.items():
        if name not in column_types:
            raise ValueError(f"no column {name!r} among {', '.join(column_types)}")
        quoted_name = "`" + name.replace("`", "``") + "`"
        cast_sql = f"try_cast({quoted_name} AS double)"
        if isinstance(column_types[name], StringType):
            cast_sql = f"if({quoted_name} RLIKE r'{anchor_pattern(NUMBER_CHARACTERS)}', {cast_sql}, NULL)"
        is_valid_sql = f"abs({quoted_name}) < double('inf')"
        if sentinel is not None:
            is_valid_sql += f" AND {quoted_name} != double('{float(sentinel)!r}')"
        cast_exprs[name] = expr(cast_sql)
        validation_exprs[name] = expr(f"if({is_valid_sql}, {quoted_name} + 0D, NULL)")
    return df.withColumns(cast_exprs).withColumns(validation_exprs)


def parse_number(typed: str | float) -> float:
    """Parse an argument by the same rules as numeric columns, raising ``ValueError`` if invalid."""
    with suppress(ValueError):
        if re.fullmatch(NUMBER_CHARACTERS, str(typed)) and math.isfinite(float(typed)):
            return float(typed)
    raise ValueError(f"{typed!r} is not a number")
