"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries.

They favour a direct implementation of each definition over performance. Where possible, they use
a different approach from the Spark code so that comparing results is an independent check.
"""

from skyledger.schema import MEASURES, MISSING_CODES, STANDARD_HEADER, TEXT_COLUMNS

MEASURE_COLUMNS = ", ".join(MEASURES)
MEASURE_LIST = str(list(MEASURES))
MEASURE_NAMES = f"(SELECT unnest({MEASURE_LIST}) AS measure)"
CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def number(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) + 0.0 END"""


def day(text: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
         AND trim({text}) >= '0001' THEN try_cast(trim({text}) AS DATE) END"""


def cast_columns(source: str) -> str:
    """Cast the date and twelve measures of ``source``, nulling missing-value sentinels."""
    measure_exprs = [
        f"nullif({number(name)}, {sentinel}) AS {name}"
        for name, sentinel in MISSING_CODES.items()
    ]
    return f"(SELECT * REPLACE ({day('obs_date')} AS obs_date, {', '.join(measure_exprs)}) FROM {source})"


def with_calendar(source: str) -> str:
    return f"(SELECT *, year(obs_date)::INT AS year, month(obs_date)::INT AS month FROM {source})"


def unpivot_measures(source: str) -> str:
    """Unpivot the measure columns into ``measure`` and ``value`` rows, keeping nulls."""
    return f"(FROM {source} UNPIVOT INCLUDE NULLS (value FOR measure IN ({MEASURE_COLUMNS})))"


def statistics(source: str, group_keys: str, value: str = "value") -> str:
    """Compute summary statistics per group, using central moments for skewness and kurtosis."""
    return f"""
        SELECT {group_keys}, count(v) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max,
               CASE WHEN min(v) < max(v) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
               CASE WHEN min(v) < max(v) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis,
               stddev_samp(v) AS stddev
        FROM (SELECT {group_keys}, {value} AS v, v - avg(v) OVER (PARTITION BY {group_keys}) AS d FROM {source})
        GROUP BY {group_keys}"""


def line(x: str, y: str) -> str:
    """Build the linear regression aggregates ``n``, ``intercept`` and ``slope``."""
    has_x_variance = (
        f"min({x}) FILTER ({y} IS NOT NULL) < max({x}) FILTER ({y} IS NOT NULL)"
    )
    return f"""count({x} + {y}) AS n,
        CASE WHEN {has_x_variance} THEN regr_intercept({y}, {x}) END AS intercept,
        CASE WHEN {has_x_variance} THEN regr_slope({y}, {x}) END AS slope"""


def bin_edges(source: str, value: str, group_key: str = "0") -> str:
    """Compute ``bin``, ``bin_lo`` and ``bin_hi`` for 50 equal-width bins of ``value`` per group."""
    return f"""(
        SELECT key, i::INT AS bin, lo + i * ((hi - lo) / 50) AS bin_lo,
               if(i = 49, hi, lo + (i + 1) * ((hi - lo) / 50)) AS bin_hi
        FROM (SELECT {group_key} AS key, if(min({value}) = max({value}), 0.5, 0) AS margin,
                     min({value}) - margin AS lo, max({value}) + margin AS hi,
                     unnest(range(50)) AS i
              FROM {source} WHERE {value} IS NOT NULL GROUP BY key))"""


def in_bin(value: str, bins: str) -> str:
    return (
        f"({value} >= {bins}.bin_lo AND ({value} < {bins}.bin_hi OR {bins}.bin = 49))"
    )


def with_bounds(source: str) -> str:
    """Add ``form``, ``begin_date`` and ``end_date`` columns parsed from ``interval_text``."""
    date_pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    return f"""(
        SELECT * EXCLUDE (written, spelled, first_bound, last_bound),
               CASE WHEN interval_text IS NULL THEN 'all'
                    WHEN year(first_bound) > 0 AND year(last_bound) > 0 THEN written
                    ELSE 'invalid' END AS form,
               if(form = written, first_bound, NULL) AS begin_date,
               if(form = written, last_bound, NULL) AS end_date
        FROM (SELECT *,
                CASE WHEN regexp_full_match(interval_text, ' *[0-9]{{4}}-[0-9]{{4}} *') THEN 'years'
                     WHEN regexp_full_match(interval_text, ' *{date_pattern}-{date_pattern} *')
                     THEN 'dates' END AS written,
                CASE written WHEN 'dates' THEN trim(interval_text)
                     WHEN 'years' THEN '1/1/' || replace(trim(interval_text), '-', '-31/12/')
                     END AS spelled,
                try_strptime(split_part(spelled, '-', 1), '%d/%m/%Y')::DATE AS first_bound,
                try_strptime(split_part(spelled, '-', 2), '%d/%m/%Y')::DATE AS last_bound
              FROM {source}))"""


def numbered_lines(files: str) -> str:
    """Explode each file into one row per ``line``, with its ``line_number`` and file ``header``."""
    return rf"""(
        SELECT * EXCLUDE (body, lines), lines[1] AS header, unnest(lines) AS line,
               generate_subscripts(lines, 1)::INT AS line_number
        FROM (SELECT *, string_split(replace(body, e'\r\n', e'\n'), e'\n') AS lines
              FROM {files}))"""


def csv_fields(text: str) -> str:
    """Parse a CSV line into unquoted fields, or null if the line is malformed."""
    return f"""CASE WHEN regexp_full_match({text}, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*') THEN [
        if(f[1] = '"', replace(f[2:-3], '""', '"'), f[1:-2])
        FOR f IN regexp_extract_all({text} || ',', '{CSV_FIELD_PATTERN},')] END"""


def standard_header_lines(files: str) -> str:
    """Parse non-empty data lines of files with the standard header into the 18 string columns.

    ``whole`` flags well-formed lines with the expected field count.
    """
    columns = [
        f"nullif(fields[{i}], '') AS {name}"
        for i, name in enumerate(TEXT_COLUMNS, start=1)
    ]
    return f"""(
        SELECT *, coalesce(len(fields) = {len(columns)}, false) AS whole, {', '.join(columns)}
        FROM (SELECT *, {csv_fields('line')} AS fields FROM {numbered_lines(files)}
              WHERE header = '{STANDARD_HEADER}' AND line_number > 1 AND line <> ''))"""


def file_readings(files: str) -> str:
    """Cast well-formed rows from files with the standard header and add calendar columns."""
    return with_calendar(
        cast_columns(f"(FROM {standard_header_lines(files)} WHERE whole)")
    )


DATED_OBSERVATIONS = (
    f"(SELECT * REPLACE ({day('obs_date')} AS obs_date) FROM observations)"
)
READINGS = with_calendar(cast_columns("observations"))
MEASURE_VALUES = unpivot_measures(READINGS)
PAIRS = f"(SELECT *, temp_mean AS x, dewp AS y FROM {READINGS} WHERE x + y IS NOT NULL)"
MEASURE_PAIRS = f"""(
    FROM (SELECT obs_date, predictor, x,
                 unnest({MEASURE_LIST}) AS target, unnest([{MEASURE_COLUMNS}]) AS y
          FROM (SELECT *, unnest({MEASURE_LIST}) AS predictor, unnest([{MEASURE_COLUMNS}]) AS x
                FROM {READINGS}))
    WHERE x + y IS NOT NULL)"""
STATION_TEMPERATURES = f"""(
    SELECT station, obs_date, year, month, temp_mean AS value FROM {READINGS}
    WHERE station IS NOT NULL AND obs_date IS NOT NULL AND temp_mean IS NOT NULL)"""
DELIVERIES = with_calendar(cast_columns("(SELECT DISTINCT * FROM observation_feed)"))
LATEST_DELIVERIES = f"""(
    FROM {DELIVERIES} WHERE station IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, obs_date ORDER BY received_at DESC, delivery_id DESC) = 1)"""
FETCHED = """(
    SELECT url, min(attempt) AS attempt, arg_min(body, attempt) AS body FROM file_responses
    WHERE http_status = 200 AND attempt BETWEEN 1 AND 3 GROUP BY url)"""
