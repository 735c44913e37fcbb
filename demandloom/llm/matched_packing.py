"""Sequence packing by large-item matching followed by best-fit decreasing.

A piece is large if it exceeds a third of the window, so a sequence holds at most two. Matching
each large piece with the longest one that fits beside it minimizes the number of sequences they
need. The remaining pieces are placed longest first, each into the smallest gap that fits.

Pieces of equal length are interchangeable, so both steps are planned for the whole corpus from the
length histogram. Each piece then looks up its slot by its rank among pieces of the same length.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from demandloom.literals import create_local_df
from demandloom.llm.batches import (
    binary_array,
    lengths_to_offsets,
    ranges,
    split_batches,
)
from demandloom.llm.columns import unpack_rows, utf8_bytes
from demandloom.llm.scratch import ScratchSpace
from demandloom.llm.tokenization import (
    TOKEN_ID_BYTES,
    DEFAULT_WINDOW_SIZE,
    CachingEncoder,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MIN_SHARDS = 64
_PIECES_PER_SHARD = 1_000_000


class SlotRange(NamedTuple):
    """Slots for a rank range of equal-length pieces, with ``each`` pieces per sequence."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same piece lengths, each with ``gap`` tokens of free space."""

    gap: int
    first: int
    size: int


def chunk_from_end(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = DEFAULT_WINDOW_SIZE,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and chunk it so only the first piece can be short.

    A document that fits in a window is not split, and the end of a longer one gets a full window
    of context. Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in
    tokens, and its ``ids`` as little-endian uint32 values. ``tokenizer_file`` is a ``tokenizers``
    JSON file and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    A null or empty text yields one piece containing only ``end_id``, and long texts are never
    truncated. Every row is chunked, including duplicates and rows with a null id. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(path).read_text("utf-8")}
    )
    text = utf8_bytes(make_valid_utf8("text")).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text)
    return texts.mapInArrow(
        partial(_chunk_batches, shared, window, end_id), _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, window: int = DEFAULT_WINDOW_SIZE) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` only needs a ``length`` column between 1 and ``window``; null or out-of-range values
    raise ``ValueError``. Ties between equal-length pieces are broken by a hash of the whole row,
    so the result is independent of input partitioning. Duplicate rows each get their own slot.
    Other columns pass through, nulls included, unless they have an output column's name. Empty
    input returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    rows = ScratchSpace(spark).store(pieces.select(struct("*").alias("row"), "length"))
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {window}."
        )
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    slots = create_local_df(spark, plan_slots(histogram, window), schema)

    num_shards = max(_MIN_SHARDS, sum(histogram.values()) // _PIECES_PER_SHARD)
    in_rank_range = col("rank").between(col("first_rank"), col("last_rank"))
    assigned = (
        _rank_within_length(rows, num_shards)
        .join(broadcast(slots), "length")
        .filter(in_rank_range)
    )
    output_columns = {
        "sequence_id": expr("first_sequence + (rank - first_rank) div each"),
        "offset": expr("first_offset + (rank - first_rank) % each * length"),
    }
    return unpack_rows(assigned, output_columns)


def plan_slots(histogram: Mapping[int, int], window: int) -> list[SlotRange]:
    """Plan the slot ranges for a histogram that maps piece length to count.

    Each length opens only a few runs of identical sequences, and filling a run at least halves its
    gap. The size of the plan therefore depends on ``window``, not on the number of pieces.
    """
    plan = _PackingPlan(histogram, window)
    plan.match([length for length in sorted(histogram) if 3 * length > window])
    for length in sorted(histogram, reverse=True):
        plan.fill_gaps(length)
    return plan.slots


class _PackingPlan:
    """Packing state: the slots allocated so far and the sequence runs, sorted by free space."""

    def __init__(self, histogram: Mapping[int, int], window: int):
        self.slots: list[SlotRange] = []
        self._histogram, self._window = histogram, window
        self._waiting = Counter(histogram)
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def match(self, large_lengths: list[int]) -> None:
        """Place all large pieces, longest first, pairing each with the longest one that fits."""
        while large_lengths := [
            length for length in large_lengths if self._waiting[length]
        ]:
            longest = large_lengths[-1]
            candidates = (
                large_lengths if self._waiting[longest] > 1 else large_lengths[:-1]
            )
            fitting = candidates[: bisect_right(candidates, self._window - longest)]
            length_counts = Counter([longest, *fitting[-1:]])
            run = self._open(
                min(self._waiting[length] // n for length, n in length_counts.items())
            )
            for length, per_sequence in length_counts.items():
                run = self._put(run, length, per_sequence)
            insort(self._runs, run)

    def fill_gaps(self, length: int) -> None:
        """Place the remaining pieces of ``length`` by best fit, opening new sequences as needed."""
        while remaining := self._waiting[length]:
            best_fit_index = bisect_left(self._runs, length, key=lambda run: run.gap)
            if best_fit_index < len(self._runs):
                run = self._runs.pop(best_fit_index)
            else:
                run = self._open(max(remaining // (self._window // length), 1))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.size, remaining // per_sequence)
            insort(
                self._runs, self._put(run._replace(size=num_used), length, per_sequence)
            )
            if num_used < run.size:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + num_used, run.size - num_used),
                )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self._window, self._sequences - num_sequences, num_sequences
        )

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._waiting[length]
        num_pieces = run.size * per_sequence
        offset = self._window - run.gap
        self.slots.append(
            SlotRange(
                length, rank, rank + num_pieces - 1, run.first, per_sequence, offset
            )
        )
        self._waiting[length] -= num_pieces
        return run._replace(gap=run.gap - per_sequence * length)


def _rank_within_length(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length.

    Lengths are skewed: full windows alone may be half of all pieces. Each length is therefore
    hash-partitioned into shards, whose ranks are offset by the row count of the preceding shards.
    """
    sharded = rows.withColumn("lot", xxhash64("row"))
    sharded = sharded.withColumn("shard", pmod("lot", lit(num_shards)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - col("count")).alias("before")
    )
    local_rank = row_number().over(Window.partitionBy("length", "shard").orderBy("lot"))
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _chunk_batches(
    shared: Broadcast, window: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        if "encoder" not in shared.value:
            shared.value["encoder"] = CachingEncoder(shared.value["json"])
        ids, bounds = shared.value["encoder"].encode(batch["text"])
        num_full_windows, remainders = np.divmod(np.diff(bounds), window)
        doc_indices = np.repeat(np.arange(len(batch)), num_full_windows + 1)
        piece_indices = ranges(np.zeros_like(num_full_windows), num_full_windows + 1)
        ends = remainders[doc_indices] + 1 + piece_indices * window
        lengths = np.minimum(ends, window)
        terminated_ids = np.insert(ids, bounds[1:], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": binary_array(
                    terminated_ids, lengths_to_offsets(lengths) * TOKEN_ID_BYTES
                ),
            }
        )
