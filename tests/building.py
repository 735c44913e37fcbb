"""Helpers for building small input tables. All names and values in the tests are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from demandloom.literals import create_local_df
from demandloom.operators.trees import TreeSettings
from demandloom.schemas import PANEL_COLUMNS, PANEL_SCHEMA, TABLE_SCHEMAS

HEADER = ",".join(PANEL_COLUMNS)
NOON = datetime(2025, 3, 5, 12)

# A few boosting rounds with a high learning rate are enough to fit the data in seconds.
FAST_SETTINGS = TreeSettings(rounds=8, learning_rate=0.25, max_depth=4)
FAST_MODELS = {
    "trees_a": FAST_SETTINGS,
    "trees_b": replace(FAST_SETTINGS, row_fraction=1.0, min_leaf_rows=20),
}

_ARROW_TYPES = {
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def month(offset: int, year: int = 2018) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def panel_row(
    day, brand="A", region="r", sales=1, price=100, promotion=0, discount="low"
):
    holiday = int(day is not None and day.month in (3, 4, 12))
    return (day, brand, region, sales, price, promotion, holiday, discount)


def series_rows(sales, brand="A", region="r", start=0, skip=()):
    """Build one monthly row per sales value from month ``start``, omitting indices in ``skip``."""
    return [
        panel_row(
            month(start + index), brand, region, None if value is None else int(value)
        )
        for index, value in enumerate(sales)
        if index not in skip
    ]


def request_row(request_id, body, content_type="application/json", received_at=NOON):
    """Build a scoring request row. A list ``body`` is serialized as the feature matrix."""
    payload = json.dumps({"features": body}) if isinstance(body, list) else body
    return (request_id, received_at, "caller", content_type, payload)


def make_panel_df(spark, rows):
    return create_local_df(spark, rows, PANEL_SCHEMA)


def make_table_df(spark, name, rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables) -> str:
    """Append one Parquet part file to each named table in ``folder``."""
    for name, rows in tables.items():
        fields = [field.split(" ") for field in TABLE_SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_path)
    return str(folder)


def values(df, *columns):
    """Collect ``columns`` from ``df`` as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
