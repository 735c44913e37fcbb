"""Versioned output tables with atomic writes."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from demandloom.literals import create_local_df
from demandloom.sources import files
from demandloom.sources.documents import DocumentLog

_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json")
CSV = FileFormat(
    "csv",
    {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # With the default nullValue, a quoted empty string would also be read as null.
    {**_CSV_DIALECT, "multiLine": "true", "nullValue": "\0"},
)
_FORMATS = {file_format.name: file_format for file_format in (PARQUET, JSON_LINES, CSV)}


@dataclass(frozen=True)
class StoredTable:
    """A table stored as one directory per write, plus a manifest of the active directories.

    Spark's overwrite mode deletes before writing, and its append mode can leave partial output.
    Here each write goes to a new directory that becomes visible only when the manifest is
    committed, so the previous version stays readable after a failure at any point. A write fails
    if a concurrent write commits first.

    Streams pass their ``batch_id`` to make writes idempotent: committed batches are skipped.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    schema: StructType | str | None = None
    file_format: FileFormat = PARQUET
    version: int | None = None
    _own_writes: list[str] = field(default_factory=list, compare=False, repr=False)

    def at(self, version: int | None = None) -> "StoredTable":
        """Return a snapshot at ``version`` (default: current). Writes fail if it is stale."""
        return replace(self, version=self._number() if version is None else version)

    def as_written(self) -> "StoredTable":
        """Return this table with its stored partitioning and format, if it already exists."""
        manifest = self._document()
        if manifest is None:
            return self
        file_format = _FORMATS[manifest["format"]]
        return replace(
            self, partition_by=manifest["partition_by"], file_format=file_format
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._number() > 0

    def notes(self) -> dict:
        """Return the metadata saved by the last full overwrite, such as source lineage."""
        return (self._document() or {}).get("notes", {})

    def folders(self) -> list[str]:
        """Return the active data directories, for external readers."""
        manifest = self._document() or {"folders": []}
        return [f"{self.path}/{folder}" for folder in manifest["folders"]]

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted directories, safe to delete when no job is running."""
        if not files.exists(self.spark, self.path):
            return []
        active_dirs = self.folders()
        names = [
            name
            for name in files.subfolders(self.spark, self.path)
            if name != _VERSIONS_DIR
        ]
        paths = [f"{self.path}/{name}" for name in names]
        return [
            path for path in paths if not any(d.startswith(path) for d in active_dirs)
        ]

    def expire(self, keep_versions: int) -> None:
        """Delete directories written by this instance that no recent version references."""
        latest = self._versions.count()
        recent = range(max(latest - max(keep_versions, 1), 0) + 1, latest + 1)
        in_use = {
            name.split("/")[0]
            for n in recent
            for name in self._versions.read(n)["folders"]
        }
        for folder in [name for name in self._own_writes if name not in in_use]:
            files.delete_temp_dir(self.spark, f"{self.path}/{folder}")
            self._own_writes.remove(folder)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to ``partitions``. Later writes don't affect it."""
        manifest = self._document()
        if manifest is None:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}.")
            return create_local_df(self.spark, [], self.schema)
        schema, folders = StructType.fromJson(manifest["schema"]), manifest["folders"]
        if partitions is not None:
            partition_dirs = {f"{self.partition_by}={value}" for value in partitions}
            folders = [
                folder for folder in folders if basename(folder) in partition_dirs
            ]
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.options(
            basePath=self.path, **self.file_format.read_options
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.load(paths, self.file_format.name, schema).select(*schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition values in ``rows``. These are years or dates, so there are few."""
        values_df = rows.select(col(self.partition_by).cast("string")).distinct()
        return [value for (value,) in values_df.collect()]

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **notes
    ) -> "StoredTable":
        """Overwrite the table with ``rows``, saving ``notes`` as metadata in the same commit."""
        return self._write(
            rows, batch_id, keep=lambda existing, written: [], notes=notes
        )

    def replace_partitions(
        self, rows: DataFrame, batch_id: int | None = None
    ) -> "StoredTable":
        """Overwrite only the partitions present in ``rows``."""

        def get_retained_folders(existing: list[str], written: list[str]) -> list[str]:
            replaced = {basename(folder) for folder in written}
            return [folder for folder in existing if basename(folder) not in replaced]

        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partitions to replace.")
        return self._write(rows, batch_id, keep=get_retained_folders)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> "StoredTable":
        """Append ``rows`` to the table."""
        return self._write(rows, batch_id, keep=lambda existing, written: existing)

    def append_new(self, rows: DataFrame, key_cols: Sequence[str]) -> "StoredTable":
        """Append rows whose key is not yet in the target partitions, so reruns are idempotent."""
        snapshot = self.at()
        if snapshot.exists():
            existing_df = snapshot.read(
                self.partitions_of(rows) if self.partition_by else None
            )
            rows = rows.join(existing_df, list(key_cols), "left_anti").select(
                *rows.columns
            )
        snapshot.append(rows)
        return self

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> "StoredTable":
        """Rewrite only the partitions in ``changes``, using ``merge_fn(existing, changes)``."""
        snapshot = self.at()
        if self.partition_by is None:
            snapshot.replace(merge_fn(snapshot.read(), changes), batch_id)
            return self
        partitions = self.partitions_of(changes)
        partition_dirs = {f"{self.partition_by}={value}" for value in partitions}

        def get_retained_folders(existing: list[str], written: list[str]) -> list[str]:
            return [
                folder for folder in existing if basename(folder) not in partition_dirs
            ]

        snapshot._write(
            merge_fn(snapshot.read(partitions), changes),
            batch_id,
            keep=get_retained_folders,
        )
        return self

    def upsert(
        self, rows: DataFrame, key_cols: Sequence[str], batch_id: int | None = None
    ) -> "StoredTable":
        """Insert ``rows``, replacing existing rows that have the same key."""

        def merge_by_key(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return changes.unionByName(
                existing.join(changes, list(key_cols), "left_anti")
            )

        return self.merge(rows, merge_by_key, batch_id)

    @property
    def _versions(self) -> DocumentLog:
        return DocumentLog(self.spark, f"{self.path}/{_VERSIONS_DIR}")

    def _number(self) -> int:
        return self._versions.count() if self.version is None else self.version

    def _document(self) -> dict | None:
        version = self._number()
        return self._versions.read(version) if version else None

    def _write(
        self,
        rows: DataFrame,
        batch_id: int | None,
        keep: Callable[[list[str], list[str]], list[str]],
        notes: dict | None = None,
    ) -> "StoredTable":
        version = self._number()
        manifest = (
            self._versions.read(version) if version else {"folders": [], "batch_id": -1}
        )
        if batch_id is not None and batch_id <= manifest["batch_id"]:
            return self
        folder = f"write=w{uuid.uuid4().hex}"
        target = f"{self.path}/{folder}"
        writer = rows.write.options(**self.file_format.write_options)
        writer.save(target, self.file_format.name, partitionBy=self.partition_by)
        written = [folder]
        if self.partition_by:
            written = [
                f"{folder}/{name}" for name in files.subfolders(self.spark, target)
            ]
        next_manifest = {
            "folders": keep(manifest["folders"], written) + written,
            "batch_id": manifest["batch_id"] if batch_id is None else batch_id,
            "partition_by": self.partition_by,
            "format": self.file_format.name,
            "schema": rows.schema.jsonValue(),
            "notes": manifest.get("notes", {}) if notes is None else notes,
        }
        self._versions.publish(next_manifest, after=version)
        self._own_writes.append(folder)
        return self
