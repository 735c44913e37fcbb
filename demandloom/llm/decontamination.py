"""Detect and remove test set passages in training documents without shuffling the documents."""

import math
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from demandloom.llm.batches import (
    IS_ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    ranges,
    find_run_offsets,
    iter_slices,
    split_words,
    struct_array,
)
from demandloom.llm.columns import SPANS_TYPE, unpack_rows, utf8_bytes, replace_spans
from demandloom.llm.scratch import ScratchSpace
from demandloom.llm.suffix_automaton import SuffixAutomaton
from demandloom.llm.window_routes import ShardRoutingIndex, hash_windows
from demandloom.session import checkpoint

_OVERLAP_SCHEMA = (
    f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {SPANS_TYPE}>"
)
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
# With multiple automata, a task buffers this much text before deserializing each one in turn.
_BYTES_PER_LOADING = 32 << 20


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    bytes_per_automaton: int = 1 << 20,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Annotate each document with its overlaps with the test items.

    A match is ``window`` consecutive words of an item, or the whole item if it is shorter.
    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lower-cased. Adds ``n_words``, ``n_hit`` (words in any match), the
    sorted ``item_ids`` as strings and the byte ``spans`` of the runs of matched words. Existing
    columns with these names are replaced; others pass through.

    Items are split into shards of about ``bytes_per_automaton`` bytes. Tasks build one automaton
    per shard, and the automata are broadcast compressed. With multiple automata, each scans only
    the text segments routed to it by window hash. Every ``max_broadcast_bytes`` of automata
    requires one pass over the documents. Neither setting affects the result.

    Null and empty documents and items have no words, and long ones are not truncated. An item with
    a null id still matches but is omitted from ``item_ids``. Items are deduplicated; documents are
    not. With no items nothing matches, and with no documents the result is empty.
    """
    items = items.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(length("text") + length(utf8_bytes("item_id")))
    ).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / bytes_per_automaton))
    sharded_df = items.withColumn(
        "shard", pmod(xxhash64("item_id", "text"), lit(num_shards))
    )
    by_shard = sharded_df.repartition(num_shards, "shard").groupBy("shard")
    automata_df = by_shard.applyInArrow(
        lambda shard: pa.table(
            {"matcher": [[*map(_serialize, _matcher(shard, window))]]}
        ),
        "matcher array<binary>",
    )
    scratch = ScratchSpace(docs.sparkSession)
    broadcast = None
    df = docs.select(
        struct("*").alias("row"), lit(None).cast(_OVERLAP_SCHEMA).alias("found")
    )
    for matchers in _batch_automata(automata_df, max_broadcast_bytes):
        if broadcast is not None:
            df = scratch.store(df)
            scratch.keep_only(df)
            broadcast.destroy()
        broadcast = docs.sparkSession.sparkContext.broadcast({"packed": matchers})
        scan = _make_scan_udf(
            broadcast, _BYTES_PER_LOADING if len(matchers) > 1 else SLICE_BYTES
        )
        df = df.withColumn("found", scan(utf8_bytes("row.text"), "found"))
    output_cols = "n_words", "item_ids", "spans", "n_hit"
    return unpack_rows(df, {name: col("found")[name] for name in output_cols})


def remove_overlaps(overlaps_df: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """Replace each span reported by ``find_overlaps`` with a newline.

    Documents whose fraction of matched words exceeds ``max_coverage`` are dropped. Documents with
    no matches, including null and empty texts, are returned unchanged.
    """
    cleaned = replace_spans(utf8_bytes(), col("spans"), "\n").cast("string")
    retained_df = overlaps_df.filter(col("n_hit") <= max_coverage * col("n_words"))
    return retained_df.withColumn(
        "text", when(col("n_hit") > 0, cleaned).otherwise(col("text"))
    )


def _matcher(items: pa.Table, window: int) -> tuple:
    """Build a shard's window hashes and its (vocabulary, minimum match length, automaton) tuple."""
    words = split_words(
        pa.array(items["text"].to_pylist(), pa.binary()), IS_ALPHANUMERIC
    )
    encoded = words.values.dictionary_encode()
    word_ids = np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
    item_ids = items["item_id"].to_pylist()
    sequences = [
        (item_id, seq.tolist()) for item_id, seq in zip(item_ids, word_ids) if len(seq)
    ]
    shortest = min([window, *(len(seq) for _, seq in sequences)])
    states = SuffixAutomaton.of(sequences, window).to_arrays()
    return hash_windows(words, window), (encoded.dictionary, shortest, states)


def _serialize(part: tuple) -> bytes:
    return zstandard.compress(pickle.dumps(part))


def _deserialize(part: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(part))


def _batch_automata(
    automata_df: DataFrame, size: int
) -> Iterator[list[tuple[bytes, bytes]]]:
    """Yield the serialized automata in batches of up to ``size`` bytes.

    Always yields at least one batch. Only a batch with a single automaton can exceed ``size``.
    """
    batch, batch_bytes = [], 0
    for ((windows, automaton),) in checkpoint(automata_df).toLocalIterator():
        matcher_bytes = len(windows) + len(automaton)
        if batch and batch_bytes + matcher_bytes > size:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((bytes(windows), bytes(automaton)))
        batch_bytes += matcher_bytes
    yield batch


def _load_automaton(packed: bytes) -> tuple[pa.Array, int, SuffixAutomaton]:
    vocabulary, shortest, states = _deserialize(packed)
    return vocabulary, shortest, SuffixAutomaton.from_arrays(states)


def _run_automata(worker_state: dict, group: list["_Matches"]) -> None:
    """Run the broadcast automata over a group of text slices.

    Between tasks, a worker caches the automaton if there is only one, or else the routing index.
    """
    packed = worker_state["packed"]
    if len(packed) == 1:
        if "kept" not in worker_state:
            worker_state["kept"] = _load_automaton(packed[0][1])
        for matches in group:
            matches.add(
                *worker_state["kept"],
                matches.words.bounds[:-1],
                np.diff(matches.words.bounds),
            )
    elif packed:
        if "routes" not in worker_state:
            worker_state["routes"] = ShardRoutingIndex(
                [_deserialize(windows) for windows, _ in packed]
            )
        routed_segments = [
            worker_state["routes"].stretches(matches.words) for matches in group
        ]
        for shard in set().union(*routed_segments):
            matcher = _load_automaton(packed[shard][1])
            for matches, segments_by_shard in zip(group, routed_segments):
                if shard in segments_by_shard:
                    matches.add(*matcher, *segments_by_shard[shard])


def _make_scan_udf(broadcast: Broadcast, size: int):
    """Create an Arrow UDF that runs the automata over about ``size`` bytes of text at a time.

    The UDF takes the texts and their results from previous passes.
    """

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for group in _group_slices(batches, size):
            _run_automata(broadcast.value, group)
            yield from (matches.result() for matches in group)

    # Mark as nondeterministic so the optimizer does not copy the call into every downstream filter.
    return arrow_udf(scan, _OVERLAP_SCHEMA).asNondeterministic()


def _group_slices(batches: Iterable[tuple], size: int) -> Iterator[list["_Matches"]]:
    """Yield slices of the texts in groups of about ``size`` bytes."""
    group, group_bytes = [], 0
    for texts, previous_results in batches:
        for row_slice in iter_slices(texts):
            group.append(_Matches(texts[row_slice], previous_results[row_slice]))
            group_bytes += texts[row_slice].nbytes
            if group_bytes >= size:
                yield group
                group, group_bytes = [], 0
    if group:
        yield group


class _Matches:
    """Accumulates matches across automata for a slice of texts, which is tokenized only once."""

    def __init__(self, texts: pa.Array, previous_results: pa.Array):
        self.words = split_words(texts, IS_ALPHANUMERIC)
        self._hits: dict[int, set] = {}
        self._items: dict[int, set] = {}
        for text_idx in pc.indices_nonzero(
            pc.struct_field(previous_results, "n_hit")
        ).to_pylist():
            previous = previous_results[text_idx].as_py()
            starts = self.words.starts[
                slice(*self.words.bounds[text_idx : text_idx + 2])
            ]
            runs = (
                np.searchsorted(starts, [span["start"], span["end"]])
                for span in previous["spans"]
            )
            self._hits[text_idx] = {
                word_idx for run in runs for word_idx in range(*run)
            }
            self._items[text_idx] = set(previous["item_ids"])

    def add(
        self,
        vocabulary: pa.Array,
        shortest: int,
        automaton: SuffixAutomaton,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Record an automaton's matches in word segments, each of which lies within one text."""
        bounds = self.words.bounds
        positions = ranges(starts, lengths)
        word_ids = (
            pc.index_in(self.words.values.take(positions), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        # Out-of-vocabulary words reset the automaton, so skip short runs between them.
        offsets = find_run_offsets(
            np.where(word_ids < 0, -1, np.repeat(starts, lengths))
        )
        long_runs = np.flatnonzero(
            (np.diff(offsets) >= shortest) & (word_ids[offsets[:-1]] >= 0)
        )
        text_indices = (
            np.searchsorted(bounds, positions[offsets[long_runs]], "right") - 1
        )
        for run, text_idx in zip(long_runs.tolist(), text_indices.tolist()):
            run_word_ids = word_ids[offsets[run] : offsets[run + 1]].tolist()
            run_start = int(positions[offsets[run]] - bounds[text_idx])
            for start, end, item_ids in automaton.occurrences(run_word_ids):
                self._hits.setdefault(text_idx, set()).update(
                    range(run_start + start, run_start + end)
                )
                self._items.setdefault(text_idx, set()).update(item_ids)

    def result(self) -> pa.Array:
        text_indices = range(len(self.words.bounds) - 1)
        hits = [sorted(self._hits.get(i, ())) for i in text_indices]
        item_ids = [sorted(self._items.get(i, set()) - {None}) for i in text_indices]
        return struct_array(
            n_words=np.diff(self.words.bounds),
            n_hit=pa.array(map(len, hits), pa.int64()),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=pa.array(
                [_hits_to_byte_spans(self.words, *hit) for hit in enumerate(hits)],
                _ARROW_SPANS_TYPE,
            ),
        )


def _hits_to_byte_spans(
    words: Words, text: int, hits: list[int]
) -> list[tuple[int, int]]:
    if not hits:
        return []
    positions = words.bounds[text] + np.array(hits)
    offsets = find_run_offsets(positions - np.arange(len(positions)))
    first = positions[offsets[:-1]]
    last = positions[offsets[1:] - 1]
    return list(zip(words.starts[first], words.starts[last] + words.lengths[last]))
