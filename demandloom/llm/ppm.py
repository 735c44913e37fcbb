"""Score documents with prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

The context trie is stored as one DataFrame per depth. Each row is an edge: a byte context and the
next symbol, packed into one integer. Dropping the last symbol gives the edge's node, and dropping
the first gives the same edge in the next shorter context. A node has at most 257 edges, so window
partitions by node stay small regardless of corpus size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, struct, when

from demandloom.llm.batches import ASCII_LOWER_TABLE, flatten_binary_array, ranges
from demandloom.llm.scratch import ScratchSpace
from demandloom.llm.token_sums import (
    MAX_BROADCAST_TOKENS,
    TokenSpec,
    merge_counts,
    count_tokens,
    sum_token_values,
)

# One symbol beyond the 256 byte values marks the end of a text and pads the initial context.
_BOUNDARY_SYMBOL = 256
_ALPHABET_SIZE = 257
_SYMBOL_BITS = 9


@dataclass(frozen=True)
class PpmConfig:
    """PPM settings: maximum context length, escape method and ASCII lowercasing.

    For a context seen ``n`` times with ``d`` distinct symbols, the escape probability is
    ``d / (n + d)`` with method C and ``d / 2n`` with method D.
    """

    order: int = 5
    escape: str = "D"
    lower_case: bool = True

    def __post_init__(self):
        if not 1 <= self.order <= 6 or self.escape not in ("C", "D"):
            raise ValueError(
                "The order must be from 1 to 6 and the escape method C or D."
            )


def train(docs: DataFrame, model: PpmConfig = PpmConfig()) -> DataFrame:
    """Count the highest-order edges in ``docs``. The result can be saved and used for scoring."""
    return count_tokens(docs, _edge_tokens(model), lit(True))


def score(
    docs: DataFrame,
    train_filter: Column | None = None,
    pretrained: DataFrame | None = None,
    model: PpmConfig = PpmConfig(),
    broadcast_edges: int = 2 * MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``n_bytes``, ``score`` and ``bits_per_symbol`` for each row.

    The model combines the ``pretrained`` counts from ``train`` with counts from the rows matching
    ``train_filter``; both are optional. ``score`` is the log10 probability of the text. Both it and
    ``bits_per_symbol`` cover every byte plus the end-of-text symbol. Without any counts, all 257
    symbols are equally likely.

    Null or empty texts contain only the end-of-text symbol, and long texts are not truncated.
    Duplicate rows are counted and scored once per occurrence. Other columns are ignored. Empty
    input gives an empty result.
    """
    scratch = ScratchSpace(docs.sparkSession)
    counts = count_tokens(
        docs, _edge_tokens(model), lit(False) if train_filter is None else train_filter
    )
    if pretrained is not None:
        counts = merge_counts(counts.unionByName(pretrained))
    counts = scratch.store(counts)
    sums = sum_token_values(
        docs,
        _edge_tokens(model),
        _add_log_probabilities(counts, model),
        broadcast_edges,
    )
    scratch.release(counts)
    return sums.select(
        "doc_id",
        "key",
        (col("n_tokens") - 1).alias("n_bytes"),
        col("total").alias("score"),
        (-col("total") * math.log2(10) / col("n_tokens")).alias("bits_per_symbol"),
    )


def _add_log_probabilities(counts: DataFrame, model: PpmConfig) -> DataFrame:
    """Add ``value``, the log10 probability of each highest-order edge's symbol in its context."""
    # A non-nullable token avoids inferred null filters, so all uses of a level reuse one shuffle.
    levels = [counts.fillna(0, "token")]
    for order in reversed(range(model.order)):
        # Update exclusion: a shorter context counts a symbol once per longer context containing it.
        grouped = levels[-1].groupBy(_truncate_context(order).alias("token"))
        levels.append(grouped.agg(count_if(col("count") > 0).alias("count")))

    node_window = Window.partitionBy(shiftright("token", _SYMBOL_BITS))
    is_seen = col("count") > 0
    node_stats = {
        "total": F.sum("count").over(node_window),
        "distinct": count_if(is_seen).over(node_window),
    }
    edges = levels.pop().withColumns(node_stats)
    edges = edges.withColumn("after_escape", -log10(_ALPHABET_SIZE - col("distinct")))
    for order, level in enumerate(reversed(levels)):
        lower_order_stats = struct("count", "total", "distinct", "after_escape").alias(
            "below"
        )
        edges = level.withColumn("shorter", _truncate_context(order)).join(
            edges.select(col("token").alias("shorter"), lower_order_stats), "shorter"
        )
        # Symbol exclusion: an escape rules out every symbol that this node could have encoded.
        excluded = F.sum(when(is_seen, col("below.count")).otherwise(0)).over(
            node_window
        )
        backoff_log_prob = _symbol_log_probability(
            col("below.count"),
            col("below.total") - col("excluded"),
            col("below.distinct") - col("distinct"),
            col("below.after_escape"),
            model,
        )
        edges = edges.withColumns({**node_stats, "excluded": excluded})
        edges = edges.withColumn("after_escape", when(~is_seen, backoff_log_prob))
    log_prob = _symbol_log_probability(
        *map(col, ("count", "total", "distinct", "after_escape")), model
    )
    return edges.select("token", "count", "uses", log_prob.alias("value"))


def _symbol_log_probability(
    count: Column,
    total: Column,
    n_distinct: Column,
    backoff_log_prob: Column,
    model: PpmConfig,
) -> Column:
    """Return a symbol's log10 probability at one node. Empty nodes add no escape penalty."""
    if model.escape == "C":
        symbol_prob = count / (total + n_distinct)
        escape_prob = n_distinct / (total + n_distinct)
    else:
        symbol_prob = (count - 0.5) / total
        escape_prob = n_distinct / 2 / total
    unseen_log_prob = (
        when(total > 0, log10(escape_prob)).otherwise(0.0) + backoff_log_prob
    )
    return when(count > 0, log10(symbol_prob)).otherwise(unseen_log_prob)


def _truncate_context(order: int) -> Column:
    return col("token").bitwiseAND((1 << _SYMBOL_BITS * (order + 1)) - 1)


def _edge_tokens(model: PpmConfig) -> TokenSpec:
    return TokenSpec(
        "long", partial(_extract_longest_edges, model.order, model.lower_case)
    )


def _extract_longest_edges(
    order: int, lower_case: bool, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and end-of-text symbol into an int64 with its ``order`` preceding symbols."""
    data, bounds = flatten_binary_array(texts)
    symbols = (ASCII_LOWER_TABLE.take(data) if lower_case else data).astype(np.int16)
    symbols = np.insert(symbols, np.repeat(bounds, order), _BOUNDARY_SYMBOL)
    edges = np.zeros(len(symbols) - order, np.int64)
    for offset in range(order + 1):
        edges <<= _SYMBOL_BITS
        edges |= symbols[offset : offset + len(edges)]
    text_indices = np.arange(len(bounds))
    edge_indices = ranges((bounds + order * text_indices)[:-1], np.diff(bounds) + 1)
    return pa.array(edges[edge_indices]), bounds + text_indices
