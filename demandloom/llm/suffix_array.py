"""Distributed suffix sorting with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003).

The text is split into *blocks*, each an independent string, and the suffixes of all blocks are
sorted together. Each recursion level assigns lexicographic names to the triples at the sample
positions (those not divisible by 3), recurses on the reduced strings of names, and merges in the
non-sample suffixes. Naming and merging both use sample sort: blocks send their records to range
partitions (*ranges*) of about one block in size, and the ranges reply with ranks. Each level ranks
only the suffixes that its parent level will look up.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from demandloom.llm import packed
from demandloom.llm.batches import lengths_to_offsets
from demandloom.llm.packed import TaggedMatrices, Row, sort_order
from demandloom.llm.scratch import ScratchSpace

# Tag for a block's own matrix. It sorts before the replies from ranges.
BLOCK_TAG = -1
_SAMPLES_PER_RANGE = 64
_MAX_DIRECT_ALPHABET_SIZE = 1 << 10
# Stop recursing once two triples cover the sort depth.
_BASE_CASE_DEPTH = 6
# Index of the row in a reduced string's matrix that flags the suffixes to rank.
_LOOKUP_TAG = 1
# Suffix record fields: offset, first two symbols, and the ranks of the next two sample suffixes.
_OFFSET, _FIRST, _SECOND, _NEAR, _FAR = range(5)
_SUFFIX_FIELDS = 5

DescribeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
VisitFn = Callable[[int, np.ndarray, np.ndarray], Iterable[Row]]


@dataclass(frozen=True)
class Layout:
    """Input size and partitioning parameters for one recursion level.

    ``symbols`` is the total symbol count across all ``blocks``, and every symbol is less than
    ``alphabet``. Each task sorts about ``per_range`` records. Each pass shuffles about
    ``per_pass`` suffix records, which bounds the disk usage of a merge.
    """

    symbols: int
    blocks: int
    alphabet: int
    per_range: int
    per_pass: int

    @property
    def ranges(self) -> int:
        """Number of range partitions needed to hold one record per symbol."""
        return max(1, math.ceil(self.symbols / self.per_range))

    def passes(self, splitters: np.ndarray) -> list[range]:
        """Return the interval of leading symbols that each merge pass handles."""
        first_symbols = splitters[_FIRST].tolist()
        n_passes = math.ceil(self.symbols / self.per_pass)
        inner_bounds = (
            first_symbols[len(first_symbols) * i // n_passes]
            for i in range(1, n_passes)
            if first_symbols
        )
        bounds = sorted({0, *inner_bounds, np.iinfo(np.int64).max})
        return list(map(range, bounds, bounds[1:]))

    def sampled(self) -> "Layout":
        """Return the layout of the next recursion level, which keeps two thirds of the positions."""
        return replace(self, symbols=self.symbols * 2 // 3, alphabet=self.alphabet**3)


def visit_sorted_suffixes(
    strings: DataFrame,
    layout: Layout,
    depth: int,
    scratch: ScratchSpace,
    visit: VisitFn,
    describe: DescribeFn | None = None,
    marks: int = 0,
) -> DataFrame:
    """Sort suffixes by at least their first ``depth`` symbols and store the output of ``visit``.

    ``strings`` is a stored packed table with one row tagged ``BLOCK_TAG`` per non-empty block. The
    first row of each matrix holds the symbols, which must be positive; other rows hold caller data.
    Only positions where matrix row ``marks`` is positive are sorted. The default selects all
    positions, and at least one must be selected.

    ``describe`` takes the matrix and an array of offsets, and returns the offsets with any payload
    rows stacked below them. ``visit`` takes a range id, followed by the source blocks and described
    records of that range's suffixes in sorted order. Equal suffixes may span adjacent ranges.
    """
    caller_tables = scratch.tables()
    if depth <= _BASE_CASE_DEPTH:
        ranks = scratch.store(_rank_by_prefix(strings, layout.sampled(), marks))
    else:
        reduced = scratch.store(_build_reduced_strings(strings, layout, marks))
        reply_fn = partial(_reply_with_ranks, layout.blocks)
        next_depth = math.ceil(depth / 3)
        ranks = visit_sorted_suffixes(
            reduced, layout.sampled(), next_depth, scratch, reply_fn, marks=_LOOKUP_TAG
        )
    # Process half of the blocks at a time. Like the passes below, this is only to limit disk usage.
    halves = [strings.union(ranks).filter(f"target % 2 = {half}") for half in range(2)]
    halves = [
        scratch.store(packed.flat_map_groups(half, _add_sample_ranks))
        for half in halves
    ]
    ranked = reduce(DataFrame.union, halves)
    scratch.keep_only(*caller_tables, *halves)
    scratch.release(strings)

    splitters = _sample_splitters(
        ranked, layout, partial(_sample_suffixes, marks), _argsort_suffixes
    )
    partition_fn = partial(_partition_suffixes, describe, marks, splitters)
    results = []
    for pass_index, first_symbols in enumerate(layout.passes(splitters)):
        partitioned = packed.flat_map_rows(
            ranked, partial(partition_fn, pass_index, first_symbols)
        )
        results.append(
            scratch.store(
                packed.flat_map_groups(partitioned, partial(_merge_range, visit))
            )
        )
    scratch.release(*halves)
    return reduce(DataFrame.union, results)


def _build_reduced_strings(strings: DataFrame, layout: Layout, marks: int) -> DataFrame:
    """Replace each block's sample triples with integer names that preserve their global order."""
    if layout.alphabet <= _MAX_DIRECT_ALPHABET_SIZE:
        return packed.flat_map_rows(
            strings, partial(_encode_triples_as_names, layout.alphabet, marks)
        )
    splitters = _sample_splitters(
        strings, layout.sampled(), _sample_triples, _stable_lexsort
    )
    requests = packed.flat_map_rows(strings, partial(_partition_triples, splitters))
    names = packed.flat_map_groups(requests, partial(_reply_with_names, layout.blocks))
    return packed.flat_map_groups(
        strings.union(names), partial(_build_reduced_block, marks)
    )


def _rank_by_prefix(strings: DataFrame, sample_layout: Layout, marks: int) -> DataFrame:
    """Rank the sample suffixes by their first two triples (the base case of the recursion)."""
    splitters = _sample_splitters(
        strings, sample_layout, partial(_sample_prefixes, marks), _stable_lexsort
    )
    requests = packed.flat_map_rows(
        strings, partial(_partition_prefixes, marks, splitters)
    )
    return packed.flat_map_groups(
        requests, partial(_rank_prefixes, sample_layout.blocks)
    )


def _sample_splitters(
    df: DataFrame, layout: Layout, sample_fn: Callable, argsort_fn: Callable
) -> np.ndarray:
    """Choose the range boundary records from a random sample with a fixed size per range."""
    if layout.ranges == 1:
        return np.empty((_SUFFIX_FIELDS, 0), np.int64)

    def sample_block(block: int, matrix: np.ndarray) -> Iterator[Row]:
        def draw_indices(size: int) -> np.ndarray:
            n_samples = math.ceil(size * _SAMPLES_PER_RANGE / layout.per_range)
            return np.random.default_rng(block).choice(size, n_samples)

        yield 0, block, sample_fn(matrix, draw_indices)

    samples = sorted(
        packed.flat_map_rows(df, sample_block).select("tag", "data").collect()
    )
    records = np.hstack([packed.unpack(data) for _, data in samples])
    quantile_indices = np.arange(1, layout.ranges) * records.shape[1] // layout.ranges
    return (
        records[:, argsort_fn(records)[quantile_indices]] if records.size else records
    )


def _sort_with_splitters(
    splitters: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort records together with the splitters; return the sorted records and each range's end."""
    order = _stable_lexsort(
        np.hstack([records, splitters]) if splitters.size else records
    )
    is_splitter = order >= records.shape[1]
    ends = np.append(np.flatnonzero(is_splitter), len(order))
    return records.take(order[~is_splitter], axis=1), ends - np.arange(len(ends))


def _route_to_ranges(
    block: int, sorted_records: np.ndarray, ends: np.ndarray
) -> Iterator[Row]:
    partitions = enumerate(packed.split_records(sorted_records, ends))
    return (
        (range_id, block, partition)
        for range_id, partition in partitions
        if partition.size
    )


def _pad_symbols(symbols: np.ndarray) -> np.ndarray:
    """Zero-pad the symbols to a multiple of three, then append three more zeros."""
    return np.pad(symbols, (0, -len(symbols) % 3 + 3))


def _sample_position_triples(matrix: np.ndarray) -> np.ndarray:
    """Return the triples at positions 1, 4, 7, ... followed by those at 2, 5, 8, ..."""
    symbols = _pad_symbols(matrix[0])
    return np.concatenate([symbols[1:-2], symbols[2:-1]]).reshape(-1, 3).T.copy()


def _sampled_positions(matrix: np.ndarray) -> np.ndarray:
    """Return the start position of each sample triple."""
    starts = np.arange(0, matrix.shape[1], 3)
    return np.concatenate([starts + 1, starts + 2])


def _rank_needed_mask(flags: np.ndarray) -> np.ndarray:
    """Return a mask of the sample positions whose rank is needed by a flagged suffix's record."""
    mod0, mod1, mod2 = _pad_symbols(flags > 0)[:-3].reshape(-1, 3).T
    return np.concatenate(
        [mod0 | mod1 | np.append(False, mod2[:-1]), mod0 | mod1 | mod2]
    )


def _encode_triples_as_names(
    alphabet: int, marks: int, block: int, matrix: np.ndarray
) -> Iterator[Row]:
    """Name each triple by encoding it as a base-``alphabet`` integer (small alphabets only)."""
    first, second, third = _sample_position_triples(matrix)
    names = (first * alphabet + second) * alphabet + third
    yield block, BLOCK_TAG, np.array([names, _rank_needed_mask(matrix[marks])])


def _stable_lexsort(records: np.ndarray) -> np.ndarray:
    """Return the lexicographic sort order of the records.

    The sort must be stable so that a record equal to a splitter falls on the same side of it in
    every block.
    """
    return sort_order(*records)


def _names(triples: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each triple."""
    order = _stable_lexsort(triples)
    sorted_triples = triples.take(order, axis=1)
    is_new = np.ones(len(order), bool)
    is_new[1:] = (sorted_triples[:, 1:] != sorted_triples[:, :-1]).any(axis=0)
    names = np.empty_like(order)
    names[order] = np.cumsum(is_new) - 1
    return names


def _sample_triples(matrix: np.ndarray, draw: Callable) -> np.ndarray:
    triples = _sample_position_triples(matrix)
    return triples[:, draw(triples.shape[1])]


def _partition_triples(
    splitters: np.ndarray, block: int, matrix: np.ndarray
) -> Iterator[Row]:
    """Range-partition a block's triples, deduplicating first so frequent ones do not cause skew."""
    triples, ends = _sort_with_splitters(splitters, _sample_position_triples(matrix))
    distinct_indices = np.flatnonzero(
        np.append(True, (triples[:, 1:] != triples[:, :-1]).any(axis=0))
    )
    return _route_to_ranges(
        block,
        triples.take(distinct_indices, axis=1),
        distinct_indices.searchsorted(ends),
    )


def _build_replies(
    blocks: int, number: int, total: int, senders: np.ndarray, records: np.ndarray
) -> Iterator[Row]:
    """Reply to every block, appending the range's ``total`` so it can compute global offsets."""
    records = np.hstack([records, np.full((len(records), blocks), total)])
    partitions = packed.partition_records(
        records, np.append(senders, np.arange(blocks)), blocks
    )
    return ((block, number, partition) for block, partition in enumerate(partitions))


def _apply_global_offsets(replies: TaggedMatrices) -> np.ndarray:
    """Concatenate replies, converting the last row from per-range to global one-based ranks."""
    range_offsets = lengths_to_offsets([reply[-1, -1] for _, reply in replies])
    records = np.hstack([reply[:, :-1] for _, reply in replies])
    records[-1] += np.repeat(
        range_offsets[:-1] + 1, [reply.shape[1] - 1 for _, reply in replies]
    )
    return records


def _reply_with_names(
    blocks: int, number: int, received: TaggedMatrices
) -> Iterator[Row]:
    senders, triples = packed.concat_received(received)
    names = _names(triples)
    return _build_replies(blocks, number, names.max() + 1, senders, names[None])


def _build_reduced_block(
    marks: int, block: int, received: TaggedMatrices
) -> Iterator[Row]:
    (tag, matrix), *replies = received
    if tag == BLOCK_TAG:
        names = _apply_global_offsets(replies)[0][
            _names(_sample_position_triples(matrix))
        ]
        yield block, BLOCK_TAG, np.array([names, _rank_needed_mask(matrix[marks])])


def _prefix_records(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return each sample suffix's leading symbols, then its index to spread ties across ranges."""
    symbols = np.pad(matrix[0], (0, _BASE_CASE_DEPTH + 1))
    starts = _sampled_positions(matrix)[indices]
    return np.array(
        [*(symbols[step:][starts] for step in range(_BASE_CASE_DEPTH)), indices]
    )


def _sample_prefixes(marks: int, matrix: np.ndarray, draw: Callable) -> np.ndarray:
    indices = np.flatnonzero(_rank_needed_mask(matrix[marks]))
    return _prefix_records(matrix, indices[draw(len(indices))])


def _partition_prefixes(
    marks: int, splitters: np.ndarray, block: int, matrix: np.ndarray
) -> Iterator[Row]:
    records = _prefix_records(matrix, np.flatnonzero(_rank_needed_mask(matrix[marks])))
    return _route_to_ranges(block, *_sort_with_splitters(splitters, records))


def _rank_prefixes(blocks: int, number: int, received: TaggedMatrices) -> Iterator[Row]:
    senders, records = packed.concat_received(received)
    order = _stable_lexsort(records[:-1])
    return _reply_with_ranks(blocks, number, senders[order], records[-1][order])


def _reply_with_ranks(
    blocks: int, number: int, senders: np.ndarray, offsets: np.ndarray
):
    ranked = np.vstack([offsets, np.arange(len(senders))])
    return _build_replies(blocks, number, len(senders), senders, ranked)


def _add_sample_ranks(block: int, received: TaggedMatrices) -> Iterator[Row]:
    """Append a matrix row with the suffix rank at each ranked sample position and 0 elsewhere."""
    (tag, matrix), *replies = received
    if tag == BLOCK_TAG:
        indices, ranks = _apply_global_offsets(replies)
        rank_by_position = np.zeros(matrix.shape[1] + 2, np.int64)
        rank_by_position[_sampled_positions(matrix)[indices]] = ranks
        yield block, BLOCK_TAG, np.vstack([matrix, rank_by_position[: matrix.shape[1]]])


def _sample_suffixes(marks: int, matrix: np.ndarray, draw: Callable) -> np.ndarray:
    """Sample splitters only at positions 1 mod 3, so that they all compare on the same fields."""
    offsets = 3 * np.flatnonzero(matrix[marks, 1::3]) + 1
    return _suffix_records(None, matrix, offsets[draw(len(offsets))])


def _partition_suffixes(
    describe: DescribeFn | None,
    marks: int,
    splitters: np.ndarray,
    turn: int,
    firsts: range,
    block: int,
    matrix: np.ndarray,
) -> Iterator[Row]:
    """Range-partition one pass's suffix records. A range shared by two passes is split in two."""
    in_pass = (
        (matrix[0] >= firsts.start) & (matrix[0] < firsts.stop) & (matrix[marks] > 0)
    )
    records = _suffix_records(describe, matrix, np.flatnonzero(in_pass))
    partitions = packed.partition_records(
        records, _assign_range_ids(splitters, records), splitters.shape[1] + 1
    )
    return (
        (range_id + turn, block, partition)
        for range_id, partition in enumerate(partitions)
        if partition.size
    )


def _assign_range_ids(splitters: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Return each suffix's range id, which is the number of splitters that precede it.

    Sample suffixes are compared by rank, and the others by their first symbol and the next rank.
    """
    range_ids = np.empty(records.shape[1], np.int64)
    is_mod0 = records[_OFFSET] % 3 == 0
    mod0 = np.flatnonzero(is_mod0)
    mod12 = np.flatnonzero(~is_mod0)
    range_ids[mod12] = np.searchsorted(splitters[_NEAR], records[_NEAR][mod12])
    # NumPy sorts complex numbers as (real, imag) pairs, which hold ranks up to 2**53 exactly.
    splitter_keys = np.sort(splitters[_FIRST] + 1j * splitters[_FAR])
    range_ids[mod0] = np.searchsorted(
        splitter_keys, records[_FIRST][mod0] + 1j * records[_NEAR][mod0]
    )
    return range_ids


def _suffix_records(
    describe: DescribeFn | None, matrix: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    payload = describe(matrix[:-1], offsets) if describe else offsets[None]
    remainder = offsets % 3

    def look_ahead(row: int, steps: np.ndarray | int) -> np.ndarray:
        positions = offsets + steps
        return matrix[row].take(positions, mode="clip") * (positions < matrix.shape[1])

    near_rank = look_ahead(-1, remainder == 0)
    far_rank = look_ahead(-1, 2 - (remainder == 1))
    return np.array(
        [
            offsets,
            matrix[0][offsets],
            look_ahead(0, 1),
            near_rank,
            far_rank,
            *payload[1:],
        ]
    )


def _argsort_suffixes(records: np.ndarray) -> np.ndarray:
    """Return the sort order by merging non-sample suffixes into the rank-ordered sample suffixes.

    Advancing a mod-0 and a mod-1 suffix by one position gives two sample suffixes, as does
    advancing a mod-0 and a mod-2 suffix by two. Each comparison therefore needs only one or two
    symbols and a rank.
    """
    first, second, near_rank, far_rank = records[_FIRST : _FAR + 1]
    remainder = (records[_OFFSET] % 3).astype(np.int8)
    mod0, mod1, mod2 = (np.flatnonzero(remainder == residue) for residue in range(3))

    combined = np.concatenate([mod0, mod1])
    mod01_order = combined[
        sort_order(first[combined], np.concatenate([near_rank[mod0], far_rank[mod1]]))
    ]
    combined = np.concatenate([mod0, mod2])
    mod02_order = combined[
        sort_order(first[combined], second[combined], far_rank[combined])
    ]
    n_smaller = np.zeros(len(remainder), np.int64)
    for order in (mod02_order, mod01_order):
        positions = np.flatnonzero(remainder[order] == 0)
        mod0 = order[positions]
        n_smaller[mod0] += positions - np.arange(len(positions))

    # Suffixes tied to the full depth may compare either way; the running max keeps positions unique.
    is_mod0 = np.zeros(len(remainder), bool)
    is_mod0[np.maximum.accumulate(n_smaller[mod0]) + np.arange(len(mod0))] = True
    mod12 = np.concatenate([mod1, mod2])
    merged = np.empty(len(remainder), np.int64)
    merged[is_mod0], merged[~is_mod0] = mod0, mod12[np.argsort(near_rank[mod12])]
    return merged


def _merge_range(
    visit: VisitFn, number: int, received: TaggedMatrices
) -> Iterable[Row]:
    senders, records = packed.concat_received(received)
    order = _argsort_suffixes(records)
    payload = records[[_OFFSET, *range(_SUFFIX_FIELDS, len(records))]]
    return visit(number, senders[order], payload.take(order, axis=1))
