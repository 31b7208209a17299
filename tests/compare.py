"""Helpers for comparing results, ignoring row order and within floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.sources.landing import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against a directory of landing tables."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows. Null and NaN are treated as distinct."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= np.equal(actual_col.is_null(), expected_col.is_null())
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, the first being\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_timestamp = pa.timestamp("us", "UTC")
    schema = pa.schema(
        (field.name, utc_timestamp if getattr(field.type, "tz", None) else field.type)
        for field in table.schema
    )
    floats_last = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(schema).sort_by(
        [(field.name, "ascending") for field in floats_last]
    )
