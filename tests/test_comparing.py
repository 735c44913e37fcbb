"""Test that assert_same_rows, which many other tests rely on, detects mismatches."""

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows

EXPECTED = pa.table({"key": ["a", "b"], "figure": [1.0, None]})


def test_ignores_row_order_and_rounding_error():
    assert_same_rows(
        pa.table({"key": ["b", "a"], "figure": [None, 1 + 1e-12]}), EXPECTED
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"key": ["a", "c"], "figure": [1.0, None]},
        {"key": ["a", "b"], "figure": [1.000001, None]},
        {"key": ["a", "b"], "figure": [1.0, float("nan")]},
        {"key": ["a", "b"], "figure": [1, None]},
        {"key": ["a"], "figure": [1.0]},
        {"figure": [1.0, None], "key": ["a", "b"]},
    ],
)
def test_raises_on_data_or_schema_mismatch(columns):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns), EXPECTED)
