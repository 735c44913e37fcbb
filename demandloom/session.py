"""Spark session setup and helpers for checkpointing, caching and parallelism."""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Split skewed join partitions even if that adds a shuffle downstream.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Delete shuffle files when the query ends instead of waiting for driver garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SESSION_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("demandloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config and restore the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    # Skip values that already match: a concurrent job may have set them and will restore them.
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    try:
        for key in to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    A session without that setting uses its warehouse. On a cluster, one on the driver's own disk
    is refused.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
            if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_task_count(rows: int, cores: int, rows_per_task: tuple[int, int]) -> int:
    """Return the task count for CPU-bound work, which Spark's byte-based sizing under-partitions.

    Uses all ``cores`` as long as each task stays within the (min, max) ``rows_per_task`` bounds.
    """
    min_rows, max_rows = rows_per_task
    return max(1, math.ceil(rows / max_rows), min(cores, math.ceil(rows / min_rows)))


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[Hashable, Callable[[], Any]],
    max_workers: int | None = None,
) -> dict:
    """Run independent steps as concurrent Spark jobs and return their results by name.

    Steps are submitted in order. All run at once unless ``max_workers`` limits concurrency.
    """
    with ThreadPoolExecutor(max_workers=max_workers or max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
