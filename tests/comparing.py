"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, atol: float = 1e-9
) -> None:
    """Assert that schemas and rows match, comparing doubles with rtol 1e-9 and ``atol``."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(expected_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                atol,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        if not matches.all():
            first_diff = int(np.argmin(matches))
            rows = (
                actual.slice(first_diff, 1).to_pylist(),
                expected.slice(first_diff, 1).to_pylist(),
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows: {rows[0]} != {rows[1]}"
            )


def _field_signature(field: pa.Field) -> tuple[str, str]:
    is_list = pa.types.is_list(field.type)
    return field.name, f"{field.type.value_type}[]" if is_list else str(field.type)


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    return table.sort_by(sort_keys)
