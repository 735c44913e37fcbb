"""Pack document chunks into training sequences using best-fit decreasing bin packing.

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed
from the length histogram, which has at most ``window`` rows. Spark then numbers the chunks of
each length and derives each chunk's sequence and offset from its row number.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from demandloom.literals import create_local_df
from demandloom.llm.columns import unpack_rows
from demandloom.llm.scratch import ScratchSpace
from demandloom.llm.tokenization import TOKEN_ID_BYTES, DEFAULT_WINDOW_SIZE
from demandloom.operators.ordering import number_rows


class Placement(NamedTuple):
    """An assignment of ``pieces`` consecutive chunks of one length to consecutive sequences.

    Every sequence receives ``each`` chunks, starting at offset ``free_from``.
    """

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    each: int
    free_from: int


def pack(chunks: DataFrame, window: int = DEFAULT_WINDOW_SIZE) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``, as returned
    by ``tokenize_and_chunk``. Chunks of equal length are placed in order of ``doc_id``, ``start``
    and content hash, regardless of input partitioning; duplicate rows are placed separately.
    Existing columns with the output names are overwritten. Empty input gives an empty result.
    """
    scratch = ScratchSpace(chunks.sparkSession)
    rows = chunks.select(struct("*").alias("row"), "length", "doc_id", "start")
    rows = scratch.store_with_ids(
        rows.withColumn("content", xxhash64("row")), "piece_id"
    )
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {window}."
        )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_local_df(
        chunks.sparkSession, best_fit_decreasing(histogram, window), schema
    )

    sort_cols = ["doc_id", "start", "content", "piece_id"]
    numbered = number_rows(rows.drop("row"), sort_cols, ["length"])
    index = col("position") - 1 - col("first_piece")
    placed = numbered.join(broadcast(plan), "length").filter(
        index.between(0, col("pieces") - 1)
    )
    assignments = placed.select(
        "piece_id",
        (col("first_sequence") + floor(index / col("each"))).alias("sequence_id"),
        (col("free_from") + index % col("each") * col("length")).alias("offset"),
    )
    packed = rows.select("piece_id", "row").join(assignments, "piece_id")
    return unpack_rows(packed, {name: col(name) for name in ("sequence_id", "offset")})


def assemble_sequences(
    packed: DataFrame, window: int = DEFAULT_WINDOW_SIZE, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids``, unpadded ``n_tokens``, ``doc_ids`` and ``lengths``.

    A sequence is padded to ``window`` unless its length is a power of two, which a trainer can
    batch without padding. A sequence has at most ``window`` chunks.
    """
    chunk = struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, window * TOKEN_ID_BYTES, lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], window: int
) -> Iterator[Placement]:
    """Assign the chunks in a length histogram to their best-fitting sequences, longest first.

    Sequences with the same layout are processed as one run. Each length adds at most four runs, so
    the number of placements depends on ``window`` and not on the number of chunks.
    """
    open_runs, n_sequences = _OpenSequences(window), 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            n_remaining = count - n_placed
            capacity = open_runs.tightest(length)
            if capacity is None:
                capacity = window
                n_new = -(-n_remaining // (window // length))
                open_runs.add(capacity, range(n_sequences, n_sequences + n_new))
                n_sequences += n_new
            run = open_runs.take(capacity)
            # The best-fitting sequence remains the best fit until it cannot hold another chunk.
            per_seq = min(capacity // length, n_remaining)
            n_used = min(len(run), n_remaining // per_seq)
            yield Placement(
                length,
                n_placed,
                n_used * per_seq,
                run.start,
                per_seq,
                window - capacity,
            )
            open_runs.add(capacity, run[n_used:])
            open_runs.add(capacity - per_seq * length, run[:n_used])
            n_placed += n_used * per_seq


class _OpenSequences:
    """Runs of open sequences, indexed by remaining capacity with a max segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[deque[range]] = [deque() for _ in range(window + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if none does."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def add(self, capacity: int, run: range) -> None:
        if capacity and run:
            self._runs[capacity].append(run)
            self._refresh(capacity)

    def take(self, capacity: int) -> range:
        run = self._runs[capacity].popleft()
        self._refresh(capacity)
        return run

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])
