"""Run streaming queries into stored tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from demandloom.session import checkpoint, settings_of
from demandloom.sources.stored import StoredTable
from demandloom.sources.tables import Tables
from demandloom.sources.workspace import Workspace

# Late rows are never dropped, so state retains every ID. RocksDB keeps that state off the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevents queries that start concurrently from overwriting each other's session settings.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and retention settings for a streaming job.

    By default a job processes the available files and stops, so a scheduler can restart it with
    the same workspace. With a trigger interval in ``every`` (such as ``"1 minute"``) it keeps
    running. ``max_batch_bytes`` limits the input per micro-batch. Data that a running job has
    written and then replaced is retained for ``keep_versions`` batches, so readers can finish.
    """

    every: str | None = None
    max_batch_bytes: int = 2**30
    keep_versions: int = 10

    def read(self, tables: Tables, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return tables.stream(name, self.max_batch_bytes)


DEFAULT_OPTIONS = StreamOptions()


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on ``id_col`` across all micro-batches.

    Streaming ``dropDuplicates`` shuffles all duplicates of a record to one task, so each input
    partition is deduplicated first to avoid skew. Select the needed columns before calling this.
    """
    salted = stream.withColumn("_salt", spark_partition_id())
    return (
        salted.dropDuplicates([id_col, "_salt"]).drop("_salt").dropDuplicates([id_col])
    )


def run_stream(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    outputs: Sequence[StoredTable],
    options: StreamOptions,
    output_mode: str = "update",
) -> None:
    """Call ``write_batch`` on each micro-batch's new or changed rows until the query terminates.

    The checkpoint is stored in the workspace alongside ``outputs``. On restart, Spark replays the
    unfinished batch with the same ID, and tables that have already committed it skip the write.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint so stateful operators run exactly once, even if the batch is read repeatedly.
        write_batch(checkpoint(batch_df), batch_id)
        for table in outputs:
            table.expire(options.keep_versions)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{workspace.folder}/_streams/{name}")
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, settings_of(workspace.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
