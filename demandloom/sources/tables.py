"""Readers that load the input tables with their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    nanvl,
    raise_error,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from demandloom.literals import create_local_df
from demandloom.schemas import (
    DEDUP_KEYS,
    PANEL_KEY,
    PANEL_SCHEMA,
    PANEL_TYPES,
    SERIES_KEY,
    TABLE_SCHEMAS,
)
from demandloom.session import get_task_count
from demandloom.sources import files
from demandloom.sources.workspace import Workspace

# Workspace tables for the history (merged deliveries and corrections) and the issued forecasts.
HISTORY = "history"
ISSUED_FORECASTS = "issued_forecasts"
_FALLBACK_TABLES = {"monthly_demand": HISTORY, "forecast_log": ISSUED_FORECASTS}

# Minimum and maximum number of panel rows per deduplication task.
_ROWS_PER_TASK = (100_000, 500_000)


@dataclass(frozen=True)
class Tables:
    """An input directory with one ``<name>.parquet`` file or subdirectory per table.

    The two panel tables may be provided as ``<name>.csv`` instead. The directory may also be a
    workspace, in which case ``monthly_demand`` falls back to its history table and
    ``forecast_log`` to its issued forecasts. Given a comma-separated list of directories, each
    table is read from the first one that contains it.
    """

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        """Read the table as delivered, including duplicates."""
        schema = TABLE_SCHEMAS[name]
        for folder in self.folder.split(","):
            if self._has(f"{folder}/{name}.parquet"):
                break
            if schema == PANEL_SCHEMA and self._has(f"{folder}/{name}.csv"):
                return read_panel(self.spark, f"{folder}/{name}.csv")
            if name in _FALLBACK_TABLES:
                fallback_table = Workspace(self.spark, folder).table(
                    _FALLBACK_TABLES[name]
                )
                if fallback_table.exists():
                    return fallback_table.read().select(
                        *StructType.fromDDL(schema).names
                    )
        return self.spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")

    def records(self, name: str) -> DataFrame:
        """Read the table with duplicates removed.

        Partial aggregation drops duplicates before the shuffle, so a heavily duplicated record
        does not cause skew.
        """
        return self.raw(name).dropDuplicates(DEDUP_KEYS[name])

    def history(self, *value_cols: str) -> DataFrame:
        """Read the deduplicated training history: its key and ``value_cols`` (default: all)."""
        return deduplicate_panel(
            _repartition_by_row_count(self.raw("monthly_demand"), value_cols),
            *value_cols,
        )

    def history_state(self) -> dict:
        """Return the history's row count (``rows``) and ``digest``, in one scan without a shuffle.

        Used to detect whether outputs derived from the history are stale. The result does not
        depend on which files or directories hold the rows.
        """
        df = self.raw("monthly_demand")
        # xxhash64 skips nulls, so hash each column's null flag as well.
        hashes = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20)")
        count, digest = df.agg(F.count("*"), F.sum(hashes).cast("string")).first()
        return {"rows": count, "digest": digest}

    def recent(self, *value_cols: str) -> DataFrame:
        """Read deduplicated post-training demand: its key and ``value_cols`` (default: all)."""
        return deduplicate_panel(
            _repartition_by_row_count(self.raw("recent_demand"), value_cols),
            *value_cols,
        )

    def deliveries(self) -> DataFrame:
        """Return one row per delivered CSV file, or an empty DataFrame if there are none yet."""
        if not self._has(f"{self._folder_of('demand_files')}/demand_files.parquet"):
            return create_local_df(self.spark, [], TABLE_SCHEMAS["demand_files"])
        return self.records("demand_files")

    def stream(self, name: str, max_batch_bytes: int) -> DataFrame:
        """Read the table's files as a stream with size-limited micro-batches."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The braces make the path a glob, which can match a single file as well as a directory.
        pattern = f"{self._folder_of(name)}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)

    def _folder_of(self, name: str) -> str:
        *others, last = self.folder.split(",")
        return next(
            (folder for folder in others if self._has(f"{folder}/{name}.parquet")), last
        )

    def _has(self, path: str) -> bool:
        return files.exists(self.spark, path)


def deduplicate_panel(panel: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per series and month, with ``value_cols`` (default: all columns).

    With ``value_cols``, the result is partitioned by the panel key, ready for joins. Full rows
    contain string columns, which only ``distinct`` can aggregate without a sort.
    """
    if value_cols:
        return panel.select(*PANEL_KEY, *value_cols).dropDuplicates(PANEL_KEY)
    return panel.distinct()


def _repartition_by_row_count(panel: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Repartition a large panel based on row count, in a shuffle ``deduplicate_panel`` reuses.

    A file split holds millions of highly compressed, mostly distinct rows, which a task would
    otherwise keep in one hash table. Duplicates are instead dropped as the shuffle output is read.
    Full rows are partitioned by series, so computing lags needs no further shuffle.
    """
    row_count = panel.count()
    if row_count <= max(_ROWS_PER_TASK):
        return panel
    num_tasks = get_task_count(
        row_count, panel.sparkSession.sparkContext.defaultParallelism, _ROWS_PER_TASK
    )
    return panel.repartition(num_tasks, *(PANEL_KEY if value_cols else SERIES_KEY))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the available panel columns by name from CSV or Parquet, cast to declared types."""
    is_csv = path.rstrip("/").endswith(".csv")
    df = (
        spark.read.csv(path, header=True, escape='"')
        if is_csv
        else spark.read.parquet(path)
    )
    columns = []
    for name, dtype in PANEL_TYPES.items():
        if name not in df.columns:
            continue
        value = col(name)
        if dtype in ("int", "bigint") and dict(df.dtypes)[name] != dtype:
            # Tools without nullable integers write such columns as "12.0" and "NaN".
            value = nanvl(value.cast("double"), lit(None))
        columns.append(value.cast(dtype).alias(name))
    return df.select(*columns)


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of ``<anything><file_id>.csv`` files into the ``demand_files`` schema."""
    files_df = _read_numbered_files(spark, folder, "csv").toDF(
        "file_id", "received_at", "content"
    )
    return files_df.withColumn("declared_rows", lit(None).cast("int"))


def read_metrics_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of ``<anything><run_id>.json`` files into the ``metric_files`` schema."""
    return _read_numbered_files(spark, folder, "json").toDF(
        "run_id", "finished_at", "content"
    )


def _read_numbered_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read one row per file, or none if ``folder`` is missing. Fail on file names without an ID."""
    if not files.exists(spark, folder):
        return create_local_df(
            spark, [], "number bigint, changed timestamp_ntz, content string"
        )
    digits = regexp_extract("_metadata.file_name", rf"([0-9]+)\.{extension}$", 1)
    no_id_error = raise_error(
        concat(lit("No id in the name of "), "_metadata.file_path")
    )
    return spark.read.text(
        folder, wholetext=True, pathGlobFilter=f"*.{extension}"
    ).select(
        coalesce(digits.try_cast("bigint"), no_id_error).alias("number"),
        col("_metadata.file_modification_time").cast("timestamp_ntz").alias("changed"),
        col("value").alias("content"),
    )
