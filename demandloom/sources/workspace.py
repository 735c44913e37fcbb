"""The output directory shared by jobs."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from demandloom.session import get_shared_dir
from demandloom.sources.by_series import SeriesTable
from demandloom.sources.documents import DocumentLog
from demandloom.sources.stored import PARQUET, FileFormat, StoredTable


class Workspace:
    """Named tables and documents under one directory.

    Jobs that share a directory build on each other's outputs and can be rerun safely.
    If ``folder`` is omitted, a new one under the application's shared directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> StoredTable:
        """Return the named table. With a ``schema``, it reads as empty until the first write.

        Partitioning and format apply only to new tables; existing tables keep their own.
        """
        table = StoredTable(
            self.spark, f"{self.folder}/{name}", partition_by, schema, file_format
        )
        return table.as_written()

    def series_table(self, name: str) -> SeriesTable:
        """Return the named table, bucketed by series."""
        return SeriesTable(self.spark, f"{self.folder}/{name}")

    def documents(self, name: str) -> DocumentLog:
        """Return the named JSON document log."""
        return DocumentLog(self.spark, f"{self.folder}/{name}")
