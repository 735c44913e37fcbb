"""Count tokens across a corpus and sum per-token values for each document.

Neither the vocabulary nor the table of token values has to fit on one machine.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    log2,
    octet_length,
    zeroifnull,
)

from demandloom.llm.batches import split_batches, struct_array, make_text_udf
from demandloom.llm.columns import text_key, utf8_bytes
from demandloom.llm.scratch import ScratchSpace

MAX_BROADCAST_TOKENS = 1 << 19
_MAX_BROADCAST_TOKEN_LENGTH = 32
_SLICE_BYTES = 1 << 20
_SLICES_PER_MERGE = 8


class TokenSpec(NamedTuple):
    """A tokenizer function and the SQL type of its tokens.

    ``split`` returns the flattened tokens and the offsets that delimit each text's tokens. It must
    produce at least one token per text.
    """

    sql_type: str
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_tokens(docs: DataFrame, tokens: TokenSpec, is_training: Column) -> DataFrame:
    """Count each ``token`` in all documents (``uses``) and in training documents (``count``)."""
    texts = docs.select(
        utf8_bytes().alias("text"), is_training.eqNullSafe(True).alias("learn")
    )
    schema = f"token {tokens.sql_type}, count long, uses long"
    return merge_counts(
        texts.mapInArrow(partial(_count_tokens_in_batches, tokens), schema)
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts per token, e.g. to combine a saved model with counts from new documents."""
    return counts.groupBy("token").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def sum_token_values(
    docs: DataFrame,
    tokens: TokenSpec,
    values: DataFrame,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Sum the token values of each document.

    Returns one row per input row with ``doc_id``, ``key``, ``n_tokens``, ``n_known`` and ``total``.

    ``values`` holds the token counts for ``docs``, with a ``value`` for each token. Up to
    ``broadcast_tokens`` of the most frequent tokens are broadcast and looked up locally. The rest
    are joined, and because they are rare, that join has no hot keys. The result does not depend on
    ``broadcast_tokens``.
    """
    scratch = ScratchSpace(docs.sparkSession)
    values = scratch.store(values.withColumn("known", col("count") > 0).drop("count"))
    frequent = (
        _most_frequent_tokens(values, broadcast_tokens)
        .select("token", "value", "known")
        .toArrow()
    )
    vocabulary, token_values, is_known = (
        column.to_numpy() for column in frequent.columns
    )
    # Missing tokens get index -1, so append a neutral sentinel entry for them.
    lookup = (
        pd.Index(vocabulary),
        np.append(token_values, 0.0),
        np.append(is_known, False),
    )
    return_type = (
        f"n_tokens long, n_known long, total double, rare array<{tokens.sql_type}>"
    )
    sum_fn = partial(
        _sum_broadcast_tokens, tokens, docs.sparkSession.sparkContext.broadcast(lookup)
    )
    sums = make_text_udf(sum_fn, return_type, _SLICE_BYTES)(utf8_bytes()).alias("sums")
    partial_sums = docs.select("doc_id", text_key().alias("key"), sums).select(
        "doc_id", "key", "sums.*"
    )
    partial_sums = scratch.store_with_ids(partial_sums, "row_id")

    rare_tokens = partial_sums.select("row_id", explode("rare").alias("token")).join(
        values, "token"
    )
    rare_sums = rare_tokens.groupBy("row_id").agg(
        F.sum("value").alias("rare_total"), count_if("known").alias("rare_known")
    )
    totals = partial_sums.join(rare_sums, "row_id", "left").select(
        "doc_id",
        "key",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (col("total") + zeroifnull("rare_total")).alias("total"),
    )
    totals = scratch.store(totals)
    scratch.keep_only(totals)
    return totals


def _most_frequent_tokens(values: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short tokens, using a histogram to avoid a sort."""
    short_tokens = values.where(
        octet_length(col("token").cast("string")) <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    bucketed = short_tokens.withColumn("grade", floor(8 * log2("uses")))
    for bucket, count in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return bucketed.where(col("grade") > bucket)
    return bucketed


def _count_tokens_in_batches(
    tokens: TokenSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens per slice, pre-aggregating a few slices at a time before Spark sums the rest."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat_tokens, bounds = tokens.split(batch["text"])
        is_training = np.repeat(
            batch["learn"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )
        return _aggregate_counts(flat_tokens, is_training, None)

    partial_counts = map(count_batch, split_batches(batches, "text", _SLICE_BYTES))
    while chunk := list(islice(partial_counts, _SLICES_PER_MERGE)):
        yield _aggregate_counts(*pa.concat_batches(chunk).columns)


def _aggregate_counts(tokens: pa.Array, count, uses) -> pa.RecordBatch:
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    count, uses = (
        np.bincount(codes, weights).astype(np.int64) for weights in (count, uses)
    )
    return pa.record_batch({"token": encoded.dictionary, "count": count, "uses": uses})


def _sum_broadcast_tokens(
    tokens: TokenSpec, table: Broadcast, texts: pa.Array
) -> pa.Array:
    vocabulary, token_values, is_known = table.value
    flat_tokens, bounds = tokens.split(texts)
    encoded = flat_tokens.dictionary_encode()
    indices = vocabulary.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
    indices = indices[encoded.indices.to_numpy()]
    rare_positions = np.flatnonzero(indices < 0)
    return struct_array(
        n_tokens=np.diff(bounds),
        n_known=np.add.reduceat(is_known[indices], bounds[:-1], dtype=np.int64),
        total=np.add.reduceat(token_values[indices], bounds[:-1]),
        rare=pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, bounds), flat_tokens.take(rare_positions)
        ),
    )
