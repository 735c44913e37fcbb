"""Exact substring deduplication: remove byte spans that also occur in an earlier document.

Suffix sorting shuffles many bytes per input byte, so the input is first reduced losslessly: exact
duplicates are collapsed, content that provably occurs in only one text is filtered out, and the
identical chunks of near-duplicates are collapsed too. The remainder is sorted into a suffix array,
and adjacent suffixes are compared to find the spans to remove (Lee et al., 2022).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from demandloom.functions.arrays import evaluate_once
from demandloom.llm import minimizers, packed, suffix_array
from demandloom.llm.batches import (
    lengths_to_offsets,
    flatten_binary_array,
    ranges,
    find_run_offsets,
)
from demandloom.llm.columns import (
    SPANS_TYPE,
    merge_spans,
    span,
    text_key,
    unpack_rows,
    utf8_bytes,
    replace_spans,
)
from demandloom.llm.scratch import ScratchSpace
from demandloom.operators.joins import salted_join
from demandloom.session import settings_of

# Row tags, in order: a block's text index, repeated windows, unresolved windows, runs at range
# boundaries, and notifications that a boundary run has an earlier owner in another range.
_TEXTS = -2
_REPEATED = 0
_UNDECIDED = 1
_BORDERS = 2
_BEATEN = 3
# Index of the block matrix row that flags the positions where a full window starts.
_WINDOW_START_FLAG = 2
_PIECES_PER_BLOCK = 8
_RECORDS_PER_ROW = 256
_NUM_PASSES = 2
_ALPHABET_SIZE = 257


def remove_repeated_spans(
    docs: DataFrame, width: int = 50, block_bytes: int = 700_000
) -> DataFrame:
    """Add each text's ``removed_spans`` and its remaining ``kept`` bytes.

    A byte is removed if it falls in a window of ``width`` UTF-8 bytes that also occurs in a
    document with a smaller id, so removal may split a multi-byte character. Each task sorts about
    ``block_bytes`` suffixes at a time, or ``sqrt(256 * total_suffixes)`` if that is larger. This
    setting does not affect the result.

    Null text is treated as empty, and texts shorter than ``width`` are unchanged. Long texts are
    processed in overlapping pieces, with the same result. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Existing columns with the output
    names are overwritten, other columns pass through, and empty input produces empty output.
    """
    scratch = ScratchSpace(docs.sparkSession)
    texts = docs.select(text_key().alias("parent"), utf8_bytes().alias("bytes"))
    texts = texts.withColumn("owner", col("parent.precedence")).filter(
        length("bytes") >= width
    )
    stride = max(block_bytes // _PIECES_PER_BLOCK - width, width)
    starts = sequence(lit(0), length("bytes") - width, lit(stride))
    spans = transform(starts, lambda start: span(start, start + stride + width - 1))

    def search_pieces(pieces: DataFrame) -> DataFrame:
        grouped = minimizers.find_candidate_spans(pieces, width).groupBy("text_id")
        candidate_spans = grouped.agg(
            collect_list(span(col("start"), col("end"))).alias("spans")
        )
        candidates = pieces.join(scratch.store(candidate_spans), "text_id")
        candidate_parts = _extract_parts(
            candidates.withColumnRenamed("text_id", "parent")
        )
        chunks = scratch.store(
            _add_digests(minimizers.chunk_by_content(candidate_parts, width))
        )
        scratch.release(pieces)
        search = partial(_search_with_suffix_array, width, block_bytes, scratch)
        return _search_distinct_parts(chunks, search, scratch).withColumnRenamed(
            "parent", "text_id"
        )

    all_pieces = _add_digests(_extract_parts(texts.withColumn("spans", spans)))
    removed_spans = _search_distinct_parts(all_pieces, search_pieces, scratch)
    scratch.keep_only(removed_spans)
    rows = docs.select(struct("*").alias("row"), text_key().alias("parent"))
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    output_cols = {
        "removed_spans": spans,
        "kept": replace_spans(utf8_bytes("row.text"), spans),
    }
    return unpack_rows(rows.join(removed_spans, "parent", "left"), output_cols)


def _extract_parts(texts: DataFrame) -> DataFrame:
    """Explode ``spans`` into one row per span with ``parent``, ``owner``, ``start``, ``bytes``."""

    def slice_spans(text_bytes):
        def slice_span(bounds):
            data = substring(
                text_bytes, bounds["start"] + 1, bounds["end"] - bounds["start"]
            )
            return struct(bounds["start"].alias("start"), data.alias("bytes"))

        return transform("spans", slice_span)

    return texts.select(
        "parent", "owner", inline(evaluate_once(col("bytes"), slice_spans))
    )


def _add_digests(parts: DataFrame) -> DataFrame:
    return parts.withColumns(
        {"size": length("bytes"), "digest": unhex(sha2("bytes", 256))}
    )


def _collect_merged_spans(spans: DataFrame, key: str) -> DataFrame:
    """Group ``start``/``end`` rows by ``key`` and merge them into maximal ``spans``."""
    span_set = collect_set(span(col("start"), col("end")))
    return spans.groupBy(key).agg(merge_spans(span_set).alias("spans"))


def _search_distinct_parts(
    parts: DataFrame, search: Callable[[DataFrame], DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate ``parts``, run ``search``, and return the ``spans`` to remove per ``parent``.

    Each distinct part is searched once, under its earliest owner. Duplicates with a later owner
    are removed entirely.
    """
    distinct = parts.groupBy("digest", "size").agg(
        F.min("owner").alias("owner"), F.first("bytes").alias("bytes")
    )
    distinct = scratch.store_with_ids(distinct, "text_id")
    first_owners = scratch.store(
        distinct.select("digest", "text_id", col("owner").alias("first"))
    )
    occurrences = scratch.store(parts.drop("bytes"))
    scratch.release(parts)
    search_results = first_owners.join(search(distinct), "text_id", "left")
    joined = salted_join(occurrences, search_results, ["digest"], "parent")
    full_span = array(span(lit(0), col("size")))
    part_spans = when(col("owner") > col("first"), full_span).otherwise(col("spans"))
    shifted = transform(
        part_spans,
        lambda s: span(*(s[field] + col("start") for field in ("start", "end"))),
    )
    return scratch.store(
        _collect_merged_spans(joined.select("parent", inline(shifted)), "parent")
    )


def _search_with_suffix_array(
    width: int, block_bytes: int, scratch: ScratchSpace, texts: DataFrame
) -> DataFrame:
    """Return the ``spans`` per ``text_id`` covered by windows that an earlier owner also has."""
    total_bytes = texts.agg(F.sum("size")).first()[0] or 0
    per_range = max(block_bytes, math.isqrt(total_bytes * _RECORDS_PER_ROW))
    n_blocks = max(1, math.ceil(total_bytes / per_range))
    per_pass = total_bytes // _NUM_PASSES + 1
    layout = suffix_array.Layout(
        total_bytes, n_blocks, _ALPHABET_SIZE, per_range, per_pass
    )
    blocks = texts.withColumn("block", pmod(xxhash64("digest"), lit(layout.blocks)))
    blocks = blocks.select("block", "text_id", "owner", "bytes").groupBy("block")
    blocks = scratch.store(
        blocks.applyInArrow(lambda group: _build_block(width, group), packed.SCHEMA)
    )
    scratch.release(texts)

    # Each block row holds megabytes, so use a tiny reader batch size to limit memory use.
    with settings_of(
        texts.sparkSession, {"spark.sql.parquet.columnarReaderBatchSize": "2"}
    ):
        text_index = scratch.store(blocks.filter(col("tag") == _TEXTS))
        matches = suffix_array.visit_sorted_suffixes(
            blocks.filter(col("tag") == suffix_array.BLOCK_TAG),
            layout,
            width,
            scratch,
            partial(_compare_neighbours, layout.blocks),
            partial(_describe_suffixes, width),
            marks=_WINDOW_START_FLAG,
        )
    repeated, unresolved, boundaries = (
        matches.filter(col("tag") == tag) for tag in (_REPEATED, _UNDECIDED, _BORDERS)
    )
    superseded = packed.flat_map_groups(boundaries, _resolve_boundary_owners)
    resolved = packed.flat_map_groups(
        unresolved.union(superseded), partial(_apply_boundary_result, layout.blocks)
    )
    by_block = repeated.union(resolved).union(text_index)
    spans = packed.flat_map_groups(
        by_block, partial(_build_repeated_spans, width), minimizers.TEXT_SPAN_SCHEMA
    )
    return _collect_merged_spans(spans, "text_id")


def _build_block(width: int, texts: pa.Table) -> pa.Table:
    """Concatenate texts into a matrix of symbols, owners and window-start flags, plus an index."""
    data, bounds = flatten_binary_array(texts["bytes"].combine_chunks())
    sizes = np.diff(bounds)
    block = texts["block"][0].as_py()
    is_window_start = np.zeros(len(data), np.int64)
    is_window_start[ranges(bounds[:-1], sizes - width + 1)] = 1
    owners = np.repeat(texts["owner"].to_numpy(), sizes)
    matrix = np.array([data.astype(np.int64) + 1, owners, is_window_start])
    text_index = np.array([texts["text_id"].to_numpy(), sizes])
    return packed.to_table(
        [(block, suffix_array.BLOCK_TAG, matrix), (block, _TEXTS, text_index)]
    )


def _describe_suffixes(
    width: int, string: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each suffix's offset, the 64-bit hash of its leading window, and its owner."""
    symbols, owners, _ = string
    prefix_hashes = minimizers.hash_windows(
        (symbols - 1).astype(np.uint8), width, offsets
    )
    return np.array([offsets, prefix_hashes.view(np.int64), owners[offsets]])


def _compare_neighbours(
    blocks: int, number: int, senders: np.ndarray, suffixes: np.ndarray
) -> Iterator[packed.Row]:
    """Find runs of suffixes with the same prefix and flag all but the earliest owner's as repeats.

    Only adjacent hashes are compared, so collisions do not grow quadratically with corpus size.
    The first and last runs may continue in other ranges, so their earliest owners stay unresolved.
    """
    offsets, prefix_hashes, owners = suffixes
    run_offsets = find_run_offsets(prefix_hashes)
    first_owners = np.minimum.reduceat(owners, run_offsets[:-1])
    is_repeated = owners > np.repeat(first_owners, np.diff(run_offsets))
    yield from _route_repeats_to_blocks(
        blocks, senders[is_repeated], offsets[is_repeated]
    )
    for side, run in enumerate(sorted({0, len(first_owners) - 1})):
        boundary_id = 2 * number + side
        run_indices = np.arange(run_offsets[run], run_offsets[run + 1])
        unresolved = run_indices[~is_repeated[run_indices]]
        yield int(prefix_hashes[run_offsets[run]]), _BORDERS, np.array(
            [[boundary_id], [first_owners[run]]]
        )
        yield boundary_id, _UNDECIDED, np.array(
            [senders[unresolved], offsets[unresolved]]
        )


def _resolve_boundary_owners(
    prefix: int, received: packed.TaggedMatrices
) -> Iterator[packed.Row]:
    """Notify the boundary runs whose prefix has an earlier owner in another range.

    Each range sends only its earliest owner, so frequent prefixes do not cause skew.
    """
    boundary_ids, owners = packed.concat_received(received)[1]
    first_owner = owners.min(keepdims=True)
    return (
        (boundary_id, _BEATEN, first_owner[None])
        for boundary_id in boundary_ids[owners > first_owner].tolist()
    )


def _apply_boundary_result(
    blocks: int, border: int, received: packed.TaggedMatrices
) -> Iterator[packed.Row]:
    (_, (senders, offsets)), *earlier_owners = received
    if earlier_owners:
        yield from _route_repeats_to_blocks(blocks, senders, offsets)


def _route_repeats_to_blocks(
    blocks: int, senders: np.ndarray, offsets: np.ndarray
) -> Iterator[packed.Row]:
    partitions = enumerate(packed.partition_records(offsets[None], senders, blocks))
    return (
        (block, _REPEATED, partition)
        for block, partition in partitions
        if partition.size
    )


def _build_repeated_spans(
    width: int, block: int, received: packed.TaggedMatrices
) -> pa.Table:
    (_, (text_ids, sizes)), *matches = received
    bounds = lengths_to_offsets(sizes)
    is_repeated = np.zeros(bounds[-1], bool)
    for _, (match_offsets,) in matches:
        is_repeated[match_offsets] = True
    offsets = np.flatnonzero(is_repeated)
    text_indices = np.searchsorted(bounds, offsets, "right") - 1
    run_offsets = find_run_offsets(offsets + text_indices - np.arange(len(offsets)))
    first = offsets[run_offsets[:-1]]
    last = offsets[run_offsets[1:] - 1]
    text_indices = text_indices[run_offsets[:-1]]
    starts = first - bounds[text_indices]
    ends = last + width - bounds[text_indices]
    return pa.table({"text_id": text_ids[text_indices], "start": starts, "end": ends})
