"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, and the malformed text is intentional.
"""

import random
from datetime import date, datetime, timedelta

from skyledger.schema import MEASURES, MISSING_CODES, STANDARD_HEADER
from tests.builders import (
    make_csv_line,
    make_delivery,
    make_listing_page,
    make_station_file,
)

EDGE_CASE_NUMBERS = [
    None,
    "",
    "   ",
    "-0.0",
    "0",
    "+1.5",
    ".5",
    "5.",
    "1.2e+01",
    " 12 ",
    "9999.90",
]
INVALID_NUMBERS = [
    "NaN",
    "-Infinity",
    "1e999",
    "1,5",
    "1.5D",
    "0x10",
    "\t5",
    "5\n",
    "１２",
    "-",
    ".",
]
EDGE_CASE_DATES = [
    " 1930-03-03 ",
    "0001-01-01",
    "1582-10-10",
    "1932-02-29",
    "9999-12-31",
]
INVALID_DATES = [
    None,
    "",
    "1930-02-30",
    "1930-3-3",
    "1930-03",
    "0000-01-01",
    "1930-03-03T",
    "19300303",
]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "a",
    "A",
    "é",
    "e\u0301",
    "\U0001f327",
    "Ａ",
    'x "y", z',
    "\\",
]
EDGE_CASE_TEXTS = [
    *EDGE_CASE_LABELS,
    "two\nlines",
    "cr\rlf\r\n",
    '"',
    '""',
    "#",
    " pad ",
    "\\N",
    "null",
]
INTERVALS = [
    *[
        None,
        "1929-1937",
        " 1930-1930 ",
        "1931-1929",
        "0001-9999",
        "1950-1960",
        "1/1/1929-3/3/1930",
    ],
    *[
        "29/02/1932-29/02/1932",
        "3/3/1930-1/1/1929",
        "31/12/1929-09/01/1937",
        "10/10/1582-1/1/1930",
    ],
    *[
        "",
        "1930",
        "1930 - 1931",
        "0000-1931",
        "1929-3/3/1930",
        "31/2/1930-1/3/1930",
        "1930-1931\n",
    ],
]
ROOT = "https://a.example/daily/"
MIRROR = "https://b.example:8080/" + "d%20a+b/" * 40
LONG_NAME = "é" * 300


def make_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "observations": _make_observations(rng),
        "observation_feed": _make_feed(rng),
        **_make_archive_tables(),
        **_make_request_tables(rng),
    }


def _make_daily_summary(rng: random.Random) -> dict:
    obs_date = date(rng.choice([1929, 1930, 1933, 1937]), 1, 1) + timedelta(
        rng.randrange(-9, 70)
    )
    row = {
        "station": rng.choice(["001", "002", "003"] * 8 + EDGE_CASE_LABELS),
        "obs_date": rng.choice([obs_date] * 60 + EDGE_CASE_DATES + INVALID_DATES),
    }
    for measure in MEASURES:
        typical_value = f"{rng.gauss(1013 if measure == 'slp' else 30, 9):6.1f}"
        row[measure] = rng.choice(
            [typical_value] * 50
            + [MISSING_CODES[measure]]
            + EDGE_CASE_NUMBERS
            + INVALID_NUMBERS
        )
    return row | {"gust": "999.9", "sndp": rng.choice(["0.7", None])}


def _make_observations(rng: random.Random) -> list[dict]:
    latitudes = [
        "90",
        "-90",
        "90.1",
        "-0.0",
        "-0.1",
        "9.99",
        "10",
        " 45.5",
        "north",
        None,
    ]
    rows = [
        _make_daily_summary(rng)
        | {
            "latitude": rng.choice(latitudes),
            "station_name": rng.choice(EDGE_CASE_TEXTS),
        }
        for _ in range(400)
    ]
    stuck_rows = [
        {
            "station": "stuck",
            "obs_date": f"1930-01-{day:02}",
            "temp_mean": "0.1",
            "dewp": dewp,
        }
        for day, dewp in zip(range(1, 29), [None, 3, 4, 5] * 7)
    ]
    stuck_rows += [
        stuck_rows[10] | {"temp_mean": "0.2"},
        stuck_rows[0] | {"obs_date": "1930-01-30"},
    ]
    baseline = [
        {"station": "spike", "obs_date": "1929-07-01", "temp_mean": t}
        for t in [50, 51] * 9
    ]
    duplicates = [
        {"station": "001", "obs_date": "1930-03-03", "temp_mean": "31.5", "dewp": "20"}
    ] * 200
    return (
        rows
        + rows[:20]
        + stuck_rows
        + baseline
        + [baseline[0] | {"temp_mean": 150}]
        + duplicates
        + [{}, {}]
    )


def _make_feed(rng: random.Random) -> list[dict]:
    # Hour 218.5 falls in New York's daylight saving time gap.
    hours = [0, 1, 1, 23.99, 24, 218.5, 600]
    summaries = [_make_daily_summary(rng) for _ in range(120)]
    summaries += [
        _make_daily_summary(rng) | {"station": "001", "obs_date": "1930-03-03"}
        for _ in range(9)
    ]
    summaries += [summaries[0] | {"temp_mean": t} for t in (-500, 150, 150.1)]
    ids = rng.sample(range(-50, 1000), len(summaries))
    rows = [
        make_delivery(i, rng.choice(hours), None, None) | row
        for i, row in zip(ids, summaries)
    ]
    return rows + rows[:10] + rows[5:6] * 60


def _make_archive_tables() -> dict[str, list[dict]]:
    valid_csv = make_station_file(
        "001", {"1930-01-01": 30.5, "1930-01-02": 9999.9, "1929-12-31": 28}
    )
    revised_csv = make_station_file("001", {"1930-01-01": 31.5, "1930-02-02": 33})
    line = make_csv_line(
        station="002", obs_date=" 1930-05-05", station_name='É "X", 北', temp_mean=" 1"
    )
    malformed_lines = [" ", line + ",", line[:-3], line[:-1]]
    unquoted_lines = [
        prefix + "," * 16
        for prefix in (",", "002,1930-05-06", '0"2,1930-05-07', '"0"2,1930')
    ]
    quote_line = make_csv_line(
        station='"', obs_date="1930-05-08", latitude=",", sndp='""'
    )
    comma_line = make_csv_line(
        station=",", obs_date="1930-05-08", latitude=",", longitude=",", sndp=","
    )
    long_line = make_csv_line(
        obs_date="1930-05-09", station_name="a\rb\u2028" + '","' * 9_000
    )
    ragged_csv = "\r\n".join(
        [
            STANDARD_HEADER,
            line,
            line,
            "",
            *malformed_lines,
            STANDARD_HEADER,
            *unquoted_lines,
            quote_line,
            comma_line,
            long_line,
        ]
    )
    swapped_header_csv = valid_csv.replace('"STATION","DATE"', '"DATE","STATION"')
    stored_files = {
        "same.csv": valid_csv,
        "revised.csv": valid_csv,
        "cut.csv": valid_csv[:-20],
        "gone.csv": valid_csv,
        "emptied.csv": make_station_file("009", {"1925-01-01": 1}),
        "spoiled.csv": valid_csv,
        "empty.csv": "",
        "blank.csv": "\n" + valid_csv,
        "header.csv": STANDARD_HEADER,
        "cr.csv": STANDARD_HEADER + "\r",
        "marked.csv": "\ufeff" + valid_csv,
        "_ragged.csv.gz": ragged_csv,
        ".swapped: 100%.csv": swapped_header_csv,
        "few.csv": 'TEMP,"DATE",REMARK\n5,1930-01-01,\n6,1930-01-02\n',
        "twice.csv": 'DATE,"DATE"\n1930-01-01,1930-01-02\n',
        "[a]*{b} é+&.csv": valid_csv,
        LONG_NAME: valid_csv[:-1],
    }
    responses_by_file = {
        "same.csv": [(200, valid_csv), (200, revised_csv)],
        "revised.csv": [(503, "busy"), (None, ""), (200, revised_csv)],
        "cut.csv": [(500, "oops"), (404, "no"), (None, ""), (200, valid_csv)],
        "emptied.csv": [(200, STANDARD_HEADER)],
        "spoiled.csv": [(200, "<html>é</html>")],
        "empty.csv": [(None, ""), (200, ragged_csv)],
        "header.csv": [(200, "")],
        " névé: 5%25.csv ": [(200, valid_csv)],
        "_new.csv": [(200, revised_csv)],
        LONG_NAME: [(200, revised_csv)],
        "silent.csv": [(None, "")],
    }
    listed_names = [
        *responses_by_file,
        "same.csv",
        "dead.csv",
        "",
        "../up.csv",
        "a/b",
        "a\\b",
        "<b>a</b>&amp;b",
    ]
    pages = {
        f"{ROOT}1928/": make_listing_page("early.csv"),
        f"{ROOT}1929/": "<html><a href='/'>No table here</a></html>",
        f"{ROOT}1930/": make_listing_page(*listed_names),
        f"{MIRROR}1930/": make_listing_page("same.csv"),
        f"{MIRROR}1931/": "",
    }
    responses = [
        {
            "url": f"{ROOT}1930/{name}",
            "attempt": attempt,
            "http_status": status,
            "body": body,
        }
        for name, attempts in responses_by_file.items()
        for attempt, (status, body) in enumerate(attempts, start=1)
    ]
    responses += [
        {
            "url": f"{MIRROR}1930/same.csv",
            "attempt": 2,
            "http_status": 200,
            "body": revised_csv,
        },
        {
            "url": f"{MIRROR}1930/unlisted.csv",
            "attempt": 1,
            "http_status": 200,
            "body": valid_csv,
        },
        {
            "url": f"{ROOT}1930/dead.csv",
            "attempt": 0,
            "http_status": 200,
            "body": valid_csv,
        },
    ]
    files = [(f"{ROOT}1930/{name}", name, body) for name, body in stored_files.items()]
    files += [
        (f"{MIRROR}1930/same.csv", "same.csv", valid_csv),
        ("urn:elsewhere", "same.csv", revised_csv),
    ]
    start_time = datetime(2024, 3, 10, 1, 50)
    roots = [ROOT, MIRROR, ROOT]
    return {
        "archive_roots": [
            {"root_id": i, "base_url": url} for i, url in enumerate(roots)
        ],
        "listing_pages": [
            {"url": url, "list_year": int(url[-5:-1]), "html": html}
            for url, html in pages.items()
        ],
        "file_responses": [
            row
            | {
                "answered_at": start_time
                + timedelta(minutes=5 * (i - i % 2), seconds=i // 6 / 8)
            }
            for i, row in enumerate(responses)
        ],
        "station_files": [
            {"url": url, "file_year": 1930, "file_name": name, "body": body}
            for url, name, body in files
        ],
    }


def _make_request_tables(rng: random.Random) -> dict[str, list[dict]]:
    measure_names = [*MEASURES, None, "TEMP_MEAN", " dewp"]
    dates = (
        ["1929-01-20", "1930-02-01", "1933-01-15", "1937-02-01"] * 5
        + EDGE_CASE_DATES
        + INVALID_DATES
    )
    step_kinds = ["set", "reset", "RESET", None] + ["narrow"] * 5
    return {
        "interval_requests": [
            {
                "interval_id": i,
                "interval_text": text,
                "measure_name": rng.choice(measure_names),
            }
            for i, text in enumerate(INTERVALS * 5)
        ],
        "prediction_requests": [
            {
                "request_id": i,
                "interval_id": rng.choice([None, -1, *range(len(INTERVALS))]),
                "target_name": rng.choice(measure_names),
                "predictor_name": rng.choice(measure_names),
                "value_text": rng.choice(EDGE_CASE_NUMBERS * 3 + INVALID_NUMBERS),
            }
            for i in range(300)
        ],
        "session_steps": [
            {
                "step_id": i,
                "session_id": rng.choice([1, 1, 1, 2, 3, i]),
                "step_kind": rng.choice(step_kinds),
                "interval_text": rng.choice(INTERVALS),
                "begin_text": rng.choice(dates),
                "end_text": rng.choice(dates),
            }
            for i in rng.sample(range(-1000, 1000), 300)
        ],
    }
