"""Route spans of text to the automaton shards that may match them, using word window hashes.

Identical word sequences have identical hashes, so there are no false negatives. A hash collision
only makes an automaton scan a few extra words.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

from demandloom.llm.batches import Words, ranges, find_run_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# With 8 to 16 slots per indexed window, the bitmap prefilter rejects about 90% of non-matching
# windows without a binary search.
_SPARE_MARK_BITS = 3


def hash_windows(items: Words, window: int) -> tuple[set[int], np.ndarray]:
    """Return the distinct lengths and hashes of the items' sliding windows.

    An item shorter than ``window`` is hashed as a single window.
    """
    item_lengths = np.diff(items.bounds)
    window_lengths = np.minimum(item_lengths, window)
    lengths = set(window_lengths.tolist()) - {0}
    hash_arrays = [np.empty(0, np.uint64)]
    for length, hashes in _rolling_hashes(items, lengths):
        mask = window_lengths == length
        hash_arrays.append(
            hashes[ranges(items.bounds[:-1][mask], item_lengths[mask] - length + 1)]
        )
    return lengths, np.unique(np.concatenate(hash_arrays))


class ShardRoutingIndex:
    """Sorted index from window hash to shard, built from each shard's ``hash_windows`` output."""

    def __init__(self, shards: Sequence[tuple[set[int], np.ndarray]]):
        lengths, hashes = zip(*shards)
        self._lengths = set().union(*lengths)
        self._hashes = np.concatenate(hashes)
        shard_ids = np.repeat(
            np.arange(len(shards), dtype=np.int32), [*map(len, hashes)]
        )
        self._shards = shard_ids[np.argsort(self._hashes)]
        self._hashes.sort()
        prefix_bits = len(self._hashes).bit_length() + _SPARE_MARK_BITS
        self._shift = np.uint64(64 - prefix_bits)
        self._is_marked = np.zeros(1 << prefix_bits, bool)
        self._is_marked[self._hashes >> self._shift] = True

    def stretches(self, words: Words) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Merge overlapping window matches in ``words`` and return span starts and lengths by shard."""
        # Offset each shard's positions into a disjoint range, so one sweep merges all intervals.
        stride = len(words.values) + 1
        spans = np.concatenate(
            [np.empty((2, 0), np.int64), *self._spans(words, stride)], axis=1
        )
        starts, ends = spans[:, np.argsort(spans[0])]
        max_ends = np.maximum.accumulate(ends)
        first_indices = np.flatnonzero(starts >= np.append(0, max_ends)[:-1])
        lengths = np.maximum.reduceat(max_ends, first_indices) - starts[first_indices]
        shard_ids, positions = np.divmod(starts[first_indices], stride)
        offsets = find_run_offsets(shard_ids)
        return {
            int(shard_ids[a]): (positions[a:b], lengths[a:b])
            for a, b in zip(offsets, offsets[1:])
        }

    def _spans(self, words: Words, stride: int) -> Iterator[np.ndarray]:
        for length, hashes in _rolling_hashes(words, self._lengths):
            positions = np.flatnonzero(self._is_marked[hashes >> self._shift])
            text_ends = words.bounds[np.searchsorted(words.bounds, positions, "right")]
            positions = positions[positions + length <= text_ends]
            positions = positions[np.argsort(hashes[positions])]
            left, right = (
                self._hashes.searchsorted(hashes[positions], side)
                for side in ("left", "right")
            )
            shard_ids = self._shards[ranges(left, right - left)].astype(np.int64)
            starts = shard_ids * stride + np.repeat(positions, right - left)
            yield np.stack([starts, starts + length])


def _rolling_hashes(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length in ``lengths`` with the rolling hashes of all windows of that many words."""
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    hashes = word_hashes = word_hashes[encoded.indices.to_numpy()]
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]
