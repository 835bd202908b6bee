"""Builders for small test inputs. All stations, files and URLs in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.selection import to_readings
from skyledger.schema import STANDARD_HEADER, TEXT_COLUMNS
from skyledger.sources.datasets import SCHEMAS, dataset_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named dataset's schema.

    Missing columns are null, and values in string columns are converted to strings.
    """
    types = dict(column.split() for column in SCHEMAS[name].split(", "))
    coerced_rows = [
        {
            key: str(v) if types[key] == "string" and v is not None else v
            for key, v in row.items()
        }
        for row in rows
    ]
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in types.items()})
    return pa.Table.from_pylist(coerced_rows, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every dataset to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            dataset_path(str(folder), name),
        )
    return str(folder)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_observations(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a DataFrame of text observations from equal-length lists of column values."""
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return make_dataframe(spark, "observations", rows)


def make_readings(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return to_readings(make_observations(spark, **columns))


def make_delivery(
    delivery_id: int,
    offset_hours: float,
    station: str | None,
    day: str | None,
    **values,
) -> dict:
    """Build a feed row received ``offset_hours`` after the start of March 2024."""
    received_at = datetime(2024, 3, 1) + timedelta(hours=offset_hours)
    metadata = {"delivery_id": delivery_id, "received_at": received_at}
    return metadata | {"station": station, "obs_date": day} | values


def make_csv_line(**fields) -> str:
    """Build a complete CSV line in the standard column order; omitted fields are empty."""
    escaped_values = (
        str(fields.get(name, "")).replace('"', '""') for name in TEXT_COLUMNS
    )
    return ",".join(f'"{value}"' for value in escaped_values)


def make_station_file(station: str, temperatures: Mapping[str, float]) -> str:
    """Build the contents of a valid, complete station file with one temperature per day."""
    lines = [
        make_csv_line(station=station, obs_date=d, temp_mean=t)
        for d, t in temperatures.items()
    ]
    return "\n".join([STANDARD_HEADER, *lines, ""])


def make_listing_page(*names: str) -> str:
    """Build an HTML directory listing with the standard three header rows."""
    header = '<tr><th><a href="?n">Name</a></th></tr><tr><th><hr></th></tr><tr><td><a>Up</a></tr>'
    rows = "".join(f'<tr><td><a href="get">{name}</a></td></tr>\n' for name in names)
    return f'<html><a href="/">Home</a><table>{header}{rows}<tr><th><hr></th></tr></table></html>'


def write_tree(root: Path, files: Mapping[str, str]) -> str:
    """Write each file to its relative path under ``root``."""
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content.encode())
    return str(root)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_tuples(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
