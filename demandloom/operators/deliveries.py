"""Validation and parsing of delivered CSV files, held one per row in the ``content`` column.

Senders may reorder or add columns, so each file is parsed using its own header.
Fields are never quoted, and text is read verbatim.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
)

from demandloom.schemas import PANEL_COLUMNS, PANEL_KEY, PANEL_TYPES, PANEL_VALUES

_MONTH_START_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-01\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
_INTEGER_COLUMNS = [
    name for name, dtype in PANEL_TYPES.items() if dtype in ("int", "bigint")
]

# Statuses of files from which no record can be read.
UNREADABLE_STATUSES = ("empty", "bad_schema")


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``records``, ``ragged_records`` and ``missing_columns``.

    The status is the first that applies: ``empty`` (no header), ``bad_schema`` (a panel column
    is missing), ``count_mismatch`` (record count differs from the declared count), else ``ok``.
    """
    lines, header = col("lines"), col("header")
    is_empty = size(lines) == 0
    missing_cols = when(is_empty, lit(PANEL_COLUMNS)).otherwise(
        array_except(lit(PANEL_COLUMNS), header)
    )
    ragged_lines = F.filter(lines, lambda line: size(_fields(line)) != size(header))
    stats_df = _with_lines(files).withColumns(
        {
            "records": greatest(size(lines) - 1, lit(0)).cast("bigint"),
            "ragged_records": size(ragged_lines).cast("bigint"),
            "missing_columns": array_join(missing_cols, ","),
        }
    )
    status = (
        when(is_empty, "empty")
        .when(col("missing_columns") != "", "bad_schema")
        .when(col("declared_rows") != col("records"), "count_mismatch")
        .otherwise("ok")
    )
    return stats_df.withColumn("status", status).drop("lines", "header")


def parse_records(files: DataFrame) -> DataFrame:
    """Parse readable files into one row per record: ``file_id``, ``record_no`` and panel columns.

    Invalid records have a rejection ``reason`` and their raw ``line``; both are null otherwise.
    """
    positions = [
        array_position("header", name).cast("int").alias(name) for name in PANEL_COLUMNS
    ]
    records = _with_lines(files).select(
        "file_id",
        size("header").alias("width"),
        struct(*positions).alias("position"),
        posexplode(F.slice("lines", 2, size("lines"))).alias("index", "line"),
    )
    raw_df = records.withColumn("fields", _fields(col("line"))).withColumns(
        {
            name: nullif(get("fields", col("position")[name] - 1), lit(""))
            for name in PANEL_COLUMNS
        }
    )
    return raw_df.withColumn("reason", _rejection_reason()).select(
        "file_id",
        (col("index") + 1).alias("record_no"),
        *(col(name).try_cast(dtype).alias(name) for name, dtype in PANEL_TYPES.items()),
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("line"),
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.filter(col("reason").isNull()).drop("reason", "line")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    rejected_df = records.filter(col("reason").isNotNull())
    return rejected_df.select("file_id", "record_no", "reason", "line")


def deduplicate_by_arrival(records: DataFrame) -> DataFrame:
    """Keep the first record to arrive for each series and month, with its ``file_id``."""
    first_record = F.min(struct("file_id", "record_no", *PANEL_VALUES)).alias("first")
    deduplicated_df = (
        records.groupBy(*PANEL_KEY).agg(first_record).select(*PANEL_KEY, "first.*")
    )
    return deduplicated_df.select(*PANEL_COLUMNS, "file_id")


def _fields(line: Column) -> Column:
    return split(line, ",")


def _with_lines(files: DataFrame) -> DataFrame:
    lines = array_remove(split(coalesce("content", lit("")), "\r?\n"), "")
    return files.withColumn("lines", lines).withColumn(
        "header", _fields(get("lines", 0))
    )


def _rejection_reason() -> Column:
    reason = (
        when(size("fields") != col("width"), "wrong_field_count")
        .when(
            col("date").isNull() | ~col("date").rlike(_MONTH_START_PATTERN), "bad_date"
        )
        .when(col("brand").isNull(), "no_brand")
        .when(col("region").isNull(), "no_region")
    )
    for name in _INTEGER_COLUMNS:
        reason = reason.when(~col(name).rlike(_INTEGER_PATTERN), f"bad_{name}")
    return reason
