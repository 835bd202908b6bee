"""Column definitions for daily weather summaries."""

# Maps internal column names to archive CSV header names, in file order.
HEADER_NAMES = {
    "station": "STATION",
    "obs_date": "DATE",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "elevation": "ELEVATION",
    "station_name": "NAME",
    "temp_mean": "TEMP",
    "dewp": "DEWP",
    "slp": "SLP",
    "stp": "STP",
    "visib": "VISIB",
    "wdsp": "WDSP",
    "mxspd": "MXSPD",
    "gust": "GUST",
    "temp_max": "MAX",
    "temp_min": "MIN",
    "prcp": "PRCP",
    "sndp": "SNDP",
}

# Missing-value sentinel for each of the twelve measures.
MISSING_CODES = {
    "temp_mean": 9999.9,
    "dewp": 9999.9,
    "slp": 9999.9,
    "stp": 9999.9,
    "visib": 999.9,
    "wdsp": 999.9,
    "mxspd": 999.9,
    "gust": 999.9,
    "temp_max": 9999.9,
    "temp_min": 9999.9,
    "prcp": 99.99,
    "sndp": 999.9,
}

STATION_DAY_KEYS = ("station", "obs_date")
TEXT_COLUMNS = tuple(HEADER_NAMES)
MEASURES = tuple(MISSING_CODES)
STANDARD_HEADER = ",".join(f'"{name}"' for name in HEADER_NAMES.values())


def require_measures(*names: str) -> None:
    """Raise ``ValueError`` unless every name is one of the twelve measures."""
    for name in names:
        if name not in MEASURES:
            raise ValueError(
                f"unknown measure {name!r}; choose from {', '.join(MEASURES)}"
            )
