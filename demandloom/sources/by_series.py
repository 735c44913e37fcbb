"""Spark tables bucketed and sorted by series.

Windows, aggregations and joins by series avoid shuffling the table, and a filter on a few
series scans only their buckets. Bucket pruning supports only one column, so brand and region are
concatenated into the ``series`` column.
"""

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, length, lit

from demandloom.sources import files
from demandloom.sources.documents import DocumentLog

_MIN_BUCKETS = 8
# One task sorts, groups and joins a whole bucket, using a few hundred bytes of memory per row.
_ROWS_PER_BUCKET = 500_000
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


def build_series_id(
    brand: Column | str = "brand", region: Column | str = "region"
) -> Column:
    """Build a unique series ID. The length prefix stops ``ab, c`` colliding with ``a, bc``."""
    return concat(length(brand).cast("string"), lit(":"), brand, region)


@dataclass(frozen=True)
class SeriesTable:
    """An external table in the Spark catalog with ``date``, ``brand`` and ``region`` columns.

    Layout metadata is stored next to the data files, so the table can be re-registered in a
    session whose catalog does not contain it.
    """

    spark: SparkSession
    path: str

    def notes(self) -> dict | None:
        """Return the metadata from the last ``replace``, or None if the table was never written."""
        layout = self._layouts.latest()
        return layout and layout["notes"]

    def replace(self, rows: DataFrame, expected_rows: int, **notes) -> "SeriesTable":
        """Overwrite the table by writing to a new directory and committing it once complete."""
        keyed_df = rows.withColumn("series", build_series_id())
        previous_version = self._layouts.count()
        num_buckets = math.ceil(expected_rows / _ROWS_PER_BUCKET)
        layout = {
            "folder": f"buckets-{uuid.uuid4().hex}",
            "buckets": min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS),
            "columns": ", ".join(
                f"`{name}` {dtype}" for name, dtype in keyed_df.dtypes
            ),
            "notes": notes,
        }
        _create_bucketed_writer(keyed_df, layout).saveAsTable(
            self._name(layout), path=self._folder(layout)
        )
        self._layouts.publish(layout, after=previous_version)
        return self

    def append(self, rows: DataFrame) -> "SeriesTable":
        """Append rows to their buckets. Not atomic, so pass only rows missing from the table."""
        layout = self._layout()
        writer = _create_bucketed_writer(
            rows.withColumn("series", build_series_id()), layout
        )
        writer.saveAsTable(self._declared(layout), mode="append")
        return self

    def read(self) -> DataFrame:
        """Read all rows, including ``series``. Use it as the first window, grouping or join key."""
        table_name = self._declared(self._layout())
        self.spark.catalog.refreshTable(table_name)
        return self.spark.table(table_name)

    def read_series(self, series_keys: Iterable[tuple[str, str]]) -> DataFrame:
        """Read the rows for a few (brand, region) keys using bucket pruning."""
        series_ids = [f"{len(brand)}:{brand}{region}" for brand, region in series_keys]
        return self.read().filter(col("series").isin(series_ids))

    @property
    def _layouts(self) -> DocumentLog:
        return DocumentLog(self.spark, f"{self.path}/_layouts")

    def _layout(self) -> dict:
        layout = self._layouts.latest()
        if layout is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return layout

    def _folder(self, layout: dict) -> str:
        return f"{files.get_qualified_path(self.spark, self.path)}/{layout['folder']}"

    def _name(self, layout: dict) -> str:
        """Derive the table name from its location, so a copied workspace gets a distinct name."""
        return f"by_series_{uuid.uuid5(uuid.NAMESPACE_URL, self._folder(layout)).hex}"

    def _declared(self, layout: dict) -> str:
        table_name = self._name(layout)
        location = self._folder(layout).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY (series) SORTED BY (series, date) INTO {layout['buckets']} BUCKETS "
            f"LOCATION '{location}'"
        )
        return table_name


def _create_bucketed_writer(keyed_df: DataFrame, layout: dict) -> DataFrameWriter:
    """Create a writer whose partitions match the buckets, so each task writes one file."""
    writer = keyed_df.repartition(layout["buckets"], "series").write.format("parquet")
    return writer.bucketBy(layout["buckets"], "series").sortBy("series", "date")
