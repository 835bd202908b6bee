"""Parse station files into rows, tracking rejected files and malformed lines.

``files`` has one row per file: its ``body`` and any identifying columns, which are passed through.
*Lines* have those columns, ``line_number``, the raw text as ``line``, and either the 18 string
columns or a ``problem``. Line 1 is the header; a rejected file has only that line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    when,
    year,
)

from skyledger.functions.csv_text import (
    split_lines,
    first_line,
    classify_header,
    has_standard_header,
    split_fields,
)
from skyledger.operators.selection import to_readings, with_dates
from skyledger.plans.reuse import pushdown_barrier
from skyledger.schema import HEADER_NAMES, MEASURES, STATION_DAY_KEYS, TEXT_COLUMNS

LINE_COLUMNS = ("line_number", "problem", "line")


def split_into_lines(files: DataFrame, by_name: bool = False) -> DataFrame:
    """Split files into lines, rejecting files whose header is not exactly the standard one.

    With ``by_name``, columns are resolved by name from each file's header, in any order. The
    header must include ``DATE`` and have no duplicates. Unknown columns are ignored and missing
    columns are null.
    """
    body = col("body")
    has_valid_header = col("verdict") == "sound"
    raw_lines = when(has_valid_header, split_lines(body)).otherwise(
        array(first_line(body))
    )
    lines = (
        _with_header_layout(files, by_name)
        .select("*", posexplode(raw_lines).alias("index", "line"))
        .filter("index = 0 OR line != ''")
        .withColumn("fields", split_fields(col("line")))
    )
    file_columns = files.drop("body").columns
    is_well_formed = has_valid_header & (size("fields") == col("width"))
    validated = lines.select(
        *file_columns,
        (col("index") + 1).alias("line_number"),
        when(is_well_formed, None)
        .when(has_valid_header, "broken_line")
        .otherwise(col("verdict"))
        .alias("problem"),
        "line",
        when(is_well_formed, col("fields")).alias("fields"),
        "places",
    )
    data_columns = [
        expr(f"nullif(get(fields, places[{index}]), '')").alias(name)
        for index, name in enumerate(TEXT_COLUMNS)
    ]
    return pushdown_barrier(validated).select(
        *file_columns, *LINE_COLUMNS, *data_columns
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into readings, flagging null dates. Keep raw text only for rejected lines."""
    date_error = when(expr("line_number > 1 AND obs_date IS NULL"), "undated_line")
    # Without the barrier, codegen fuses splitting and parsing into a method too large for the JVM
    # to compile.
    raw_df = pushdown_barrier(
        lines.select(*_file_columns(lines), *LINE_COLUMNS, *STATION_DAY_KEYS, *MEASURES)
    )
    parsed = to_readings(raw_df).withColumn("problem", coalesce("problem", date_error))
    return parsed.withColumn("line", when(col("problem").isNotNull(), col("line")))


def accepted(lines: DataFrame) -> DataFrame:
    """Return the valid data rows, without headers or line metadata."""
    return lines.filter("line_number > 1 AND problem IS NULL").drop(*LINE_COLUMNS)


def get_accepted_files(lines: DataFrame) -> DataFrame:
    """Return the files with a valid header, including header-only files."""
    return lines.filter("line_number = 1 AND problem IS NULL").select(
        *_file_columns(lines)
    )


def rejected(lines: DataFrame) -> DataFrame:
    """Return rejected files and lines with their file columns, line number, problem and text."""
    return lines.filter(col("problem").isNotNull()).select(
        *_file_columns(lines), *LINE_COLUMNS
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return the header ``verdict`` per ``url``, with data quality counts if the header is valid.

    ``n_misfiled`` counts well-formed lines dated in a year other than ``file_year``.
    """
    is_header = col("line_number") == 1
    is_well_formed = ~is_header & col("problem").isNull()
    checks = {
        "n_rows": is_well_formed,
        "n_broken": col("problem").isNotNull(),
        "n_undated": is_well_formed & col("obs_date").isNull(),
        "n_misfiled": year("obs_date") != col("file_year"),
    }
    lines = with_dates(split_into_lines(files.select("url", "file_year", "body")))
    header_status = coalesce(when(is_header, col("problem")), lit("sound")).alias(
        "verdict"
    )
    counts = lines.groupBy("url", header_status).agg(
        *[count_if(c).alias(n) for n, c in checks.items()]
    )
    return counts.withColumns(
        {n: when(col("verdict") == "sound", col(n)) for n in checks}
    )


def _file_columns(lines: DataFrame) -> list[str]:
    return lines.columns[: lines.columns.index("line_number")]


def _with_header_layout(files: DataFrame, by_name: bool) -> DataFrame:
    """Add each header's ``verdict``, ``width`` and indexes of the expected columns (``places``)."""
    body, names = col("body"), col("names")
    if by_name:
        with_header = files.withColumn("names", split_fields(first_line(body)))
        has_date = array_contains(names, HEADER_NAMES["obs_date"])
        is_valid = has_date & (array_distinct(names) == names)
    else:
        with_header = files.withColumn("names", lit(list(HEADER_NAMES.values())))
        is_valid = has_standard_header(body)
    indexes = [
        expr(f"int(array_position(names, '{name}')) - 1")
        for name in HEADER_NAMES.values()
    ]
    return with_header.withColumns(
        {
            "verdict": classify_header(body, is_valid),
            "width": size(names),
            "places": array(indexes),
        }
    )
