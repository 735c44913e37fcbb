"""Pruned reads of large tables, limited to the keys in a micro-batch."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from demandloom.operators.joins import broadcast_if_small
from demandloom.operators.panel import in_months
from demandloom.schemas import PANEL_KEY, SERIES_KEY
from demandloom.session import checkpoint
from demandloom.sources.by_series import SeriesTable
from demandloom.sources.stored import StoredTable

# Batches with up to this many series use lookups by series key. More would read most buckets.
SMALL_BATCH_MAX_SERIES = 256


class BatchKeys:
    """The series and month keys of a checkpointed batch, used to look up rows in other tables.

    Large batches scan the months they cover. Small batches get the same result from lookups by
    series, so the cost of a few updates does not grow with the total number of series.
    """

    def __init__(self, batch: DataFrame, few_series: int = SMALL_BATCH_MAX_SERIES):
        self._keys = checkpoint(batch.select(*PANEL_KEY).distinct())
        self._few_series = few_series

    def stored_rows(self, table: StoredTable) -> DataFrame:
        """Read matching rows from a month-partitioned table written with ``sort_by_series``.

        For small batches, the sort order lets Parquet skip non-matching row groups and pages.
        """
        df = table.read(self._months)
        for name, values in zip(SERIES_KEY, zip(*self._series or ())):
            df = df.filter(col(name).isin(sorted(set(values))))
        return df.join(self._side, PANEL_KEY, "left_semi")

    def source_rows(self, source: DataFrame, bucketed_table: SeriesTable) -> DataFrame:
        """Read matching rows from an input table, or from its bucketed copy for small batches.

        The copy is written on first use and rebuilt whenever the input files change.
        """
        if self._series and (fingerprint := _fingerprint_files(source)):
            if bucketed_table.notes() != {"files": fingerprint}:
                bucketed_table.replace(source, source.count(), files=fingerprint)
            source = bucketed_table.read_series(self._series).drop("series")
        return source.filter(in_months(self._months)).join(
            self._side, PANEL_KEY, "left_semi"
        )

    @cached_property
    def _months(self) -> list[str]:
        months = self._keys.select(col("date").cast("string")).distinct()
        return [month for (month,) in months.collect()]

    @cached_property
    def _series(self) -> list[tuple[str, str]] | None:
        """The batch's distinct series keys, or None if they exceed the small-batch limit."""
        series = self._keys.select(*SERIES_KEY).distinct().take(self._few_series + 1)
        return series if len(series) <= self._few_series else None

    @cached_property
    def _side(self) -> DataFrame:
        return broadcast_if_small(self._keys)


def sort_by_series(df: DataFrame) -> DataFrame:
    """Sort within partitions by panel key to enable data skipping in ``BatchKeys.stored_rows``."""
    return df.sortWithinPartitions(*PANEL_KEY)


def _fingerprint_files(source: DataFrame) -> str | None:
    """Hash the paths, sizes and modification times of a table's files without opening them."""
    if not (paths := source.inputFiles()):
        return None
    files_df = source.sparkSession.read.format("binaryFile").load(paths)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(digest)).first()[0]
