"""Materialized intermediate tables that survive executor loss and can be deleted once unused."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from demandloom.session import settings_of, get_shared_dir

_WRITE_CONF = {
    # Materializing a table truncates its lineage, so upstream shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Rows can be megabytes each, so keep row groups small and start size checks at the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchSpace:
    """Manage a job's intermediate tables in a new folder in the application's shared directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._tables: dict[str, DataFrame] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with settings_of(self._spark, _WRITE_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        self._tables[path] = self._spark.read.schema(df.schema).parquet(path)
        return self._tables[path]

    def store_with_ids(self, df: DataFrame, id_col: str) -> DataFrame:
        """Store ``df`` with a unique id per row. Materializing keeps the ids stable on retries."""
        return self.store(df.withColumn(id_col, monotonically_increasing_id()))

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables if this instance stored them. They must no longer be in use."""
        for path, table in list(self._tables.items()):
            if any(table is released for released in tables):
                hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                    path
                )
                file_system = hadoop_path.getFileSystem(
                    self._spark._jsc.hadoopConfiguration()
                )
                file_system.delete(hadoop_path, True)
                del self._tables[path]

    def tables(self) -> list[DataFrame]:
        """Return the currently stored tables."""
        return list(self._tables.values())

    def keep_only(self, *tables: DataFrame) -> None:
        """Release all stored tables except the given ones."""
        stored = self.tables()
        self.release(
            *(
                table
                for table in stored
                if not any(table is retained for retained in tables)
            )
        )
