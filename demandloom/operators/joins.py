"""Broadcast and salted joins for skewed join keys."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from demandloom.session import run_concurrently

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def fits_broadcast(side: DataFrame) -> bool:
    """Return whether a stored or checkpointed table is within the broadcast row and byte limits."""
    row_sizes = side.select(octet_length(to_json(struct("*"))).alias("size"))
    row_count, total_bytes = (
        row_sizes.limit(MAX_BROADCAST_ROWS + 1).agg(count("*"), F.sum("size")).first()
    )
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Add a broadcast hint to a join side if it is within the broadcast limits.

    A larger side is shuffled, and adaptive query execution splits its skewed partitions.
    The size check adds a scan, so pass a stored or checkpointed DataFrame.
    """
    return broadcast(side) if fits_broadcast(side) else side


def broadcast_each_if_small(sides: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply ``broadcast_if_small`` to several named join sides concurrently."""
    spark = next(iter(sides.values())).sparkSession
    tasks = {name: partial(broadcast_if_small, side) for name, side in sides.items()}
    return run_concurrently(spark, tasks)


def lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return skewed_df.join(broadcast(lookup_df), list(key), how)
    return salted_join(skewed_df, lookup_df, key, salt_by, how)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table too large to broadcast.

    Rows are salted with a hash of ``salt_by``. Each lookup row is replicated only for the salts
    that occur with its key, which avoids replicating the whole table. ``skewed_df`` is read twice.
    """
    num_salts = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = skewed_df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salts_by_key = salted.groupBy(*key).agg(collect_set("_salt").alias("_salt"))
    salted_lookup = salts_by_key.join(lookup_df, list(key)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")
