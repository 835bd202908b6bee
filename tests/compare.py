"""Helpers for comparing Spark results with DuckDB results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.sources.datasets import SCHEMAS, dataset_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order; floats may differ by `tolerance`."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, e) for a, e in pairs if a[name] != e[name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        pc.round(column, 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
