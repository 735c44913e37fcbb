"""Jaccard similarity self-join on word n-grams using Chosen Path (Christiani et al., 2018).

Documents with identical n-grams are deduplicated into one set. Sets are recursively partitioned on
sampled MinHash tokens until each bucket is small enough for brute-force comparison. The resulting
candidate pairs connect sets into neighbourhoods, within which ``exact_links`` computes exact links.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from demandloom.llm.batches import (
    IS_NON_SPACE,
    binary_array,
    lengths_to_offsets,
    combine_hashes,
    flatten_binary_array,
    ranges,
    find_run_offsets,
    split_words,
    struct_array,
    make_text_udf,
)
from demandloom.llm.columns import text_key, utf8_bytes
from demandloom.llm.exact_links import count_links, union_find_roots
from demandloom.llm.groups import connected_components, add_group_aggregates
from demandloom.llm.scratch import ScratchSpace
from demandloom.operators.joins import broadcast_if_small, salted_join

_NUM_MINHASH_TOKENS = 128
_TOKEN_BYTES = 2
_SPLITS_PER_ROUND = 3
_PLANNED_DEPTH = 9
_DENSITY_SAMPLE = 48
_MAX_PAIRS_PER_BATCH = 1 << 16
# A candidate pair's signature similarity may be up to this many standard deviations below the threshold.
_MARGIN_STDDEVS = 4.5


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking texts whose ``words``-gram sets have similarity of at least ``threshold``.

    Runs are repeated until a pair exactly at the threshold is found with probability ``recall``;
    recall is higher for more similar pairs. Buckets of up to ``brute_force`` sets are not split.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    brute_force: int = 256

    @property
    def likely(self) -> float:
        """The minimum fraction of matching signature tokens for a pair to be verified."""
        stddev = math.sqrt(self.threshold * (1 - self.threshold) / _NUM_MINHASH_TOKENS)
        return self.threshold - _MARGIN_STDDEVS * stddev

    def runs(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall for paths up to ``depth``."""
        match_counts = np.arange(_NUM_MINHASH_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(_NUM_MINHASH_TOKENS, count)) for count in match_counts]
        )
        match_probs = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (_NUM_MINHASH_TOKENS - match_counts)
        )
        num_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        survival_probs = np.ones(len(match_counts))
        for _ in range(depth):
            miss_probs = 1 - match_counts / _NUM_MINHASH_TOKENS * survival_probs
            survival_probs = 1 - miss_probs**num_draws * (
                1 - extra_draw_prob + extra_draw_prob * miss_probs
            )
        for num_runs in range(1, 10_000):
            if match_probs @ (1 - survival_probs) ** num_runs <= 1 - self.recall:
                return num_runs
        raise ValueError(f"A recall of {self.recall} is out of reach.")


class _Candidates(NamedTuple):
    """Spanning links for the candidate pairs, and each set's final buckets (null if dense)."""

    links: DataFrame
    buckets: DataFrame

    def union(self, other: "_Candidates") -> "_Candidates":
        return _Candidates(
            self.links.union(other.links), self.buckets.union(other.buckets)
        )


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Assign each row to a cluster of near-duplicates.

    Returns ``doc_id``, ``key``, ``class_id``, ``class_size``, ``n_links`` and ``is_first``. A
    cluster is a connected component of the link graph, and ``class_id`` is its smallest ``doc_id``.
    ``n_links`` counts the other rows linked to this one, including exact duplicates; every link is
    verified exactly. Words are split on ASCII whitespace and ASCII-lowercased.

    A text shorter than one n-gram counts as a single n-gram, and long texts are not truncated.
    Null, empty and blank texts have no links. Repeated rows count as duplicates of each other. A
    cluster whose ids are all null has a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    scratch = ScratchSpace(docs.sparkSession)
    sketch_udf = make_text_udf(
        partial(_compute_sketches, config.words), "fingerprint binary, signature binary"
    )
    rows_df = docs.select(
        "doc_id", text_key().alias("key"), sketch_udf(utf8_bytes()).alias("sketch")
    )
    rows_df = scratch.store_with_ids(
        rows_df.select("doc_id", "key", "sketch.*"), "row_id"
    )
    sets_df = (
        rows_df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min(struct("key", "doc_id")).alias("first"),
            F.min("row_id").alias("set_id"),
            F.count("*").alias("copies"),
            first("signature").alias("signature"),
        )
    )
    sets_df = scratch.store(sets_df)

    candidate_links_df, buckets_df = _generate_candidates(
        sets_df.select("set_id", "signature"), config, scratch
    )
    members_df = connected_components(candidate_links_df, scratch).toDF(
        "set_id", "neighbourhood"
    )
    members_df = scratch.store(
        members_df.join(sets_df.select("set_id", "first.key", "copies"), "set_id")
    )
    texts_df = docs.select(text_key().alias("key"), "text").join(
        broadcast_if_small(members_df), "key"
    )
    shingles = make_text_udf(partial(_shingle_lists, config.words), "array<long>")(
        utf8_bytes()
    )
    members_df = (
        texts_df.dropDuplicates(["set_id"])
        .withColumn("shingles", shingles)
        .drop("key", "text")
    )
    link_counts_df = count_links(
        scratch.store(members_df), config.threshold, scratch, buckets=buckets_df
    )

    linked_sets_df = sets_df.drop("signature").join(link_counts_df, "set_id", "left")
    linked_sets_df = linked_sets_df.withColumns(
        {
            "component": coalesce("component", "set_id"),
            "n_links": zeroifnull("links") + col("copies") - 1,
        }
    )
    linked_sets_df = scratch.store(linked_sets_df.filter(col("n_links") > 0))
    clusters_df = add_group_aggregates(
        linked_sets_df,
        ["component"],
        "set_id",
        leader=F.min("first"),
        class_size=F.sum("copies"),
    )
    clusters_df = salted_join(
        rows_df, clusters_df, ["fingerprint"], "row_id", "left"
    ).select(
        "doc_id",
        "key",
        coalesce("leader.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        zeroifnull("n_links").alias("n_links"),
        (coalesce("leader.key", "key") == col("key")).alias("is_first"),
    )
    clusters_df = scratch.store(clusters_df)
    scratch.keep_only(clusters_df)
    return clusters_df


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one copy of the first row in each near-duplicate cluster, preserving all columns."""
    first_keys_df = (
        cluster_near_duplicates(docs, config).filter("is_first").select("key")
    )
    rows_df = docs.select(
        struct("*").alias("row"), text_key().alias("key")
    ).dropDuplicates(["key"])
    return rows_df.join(first_keys_df, "key", "semi").select("row.*")


def _generate_candidates(
    sets_df: DataFrame, config: JaccardJoinConfig, scratch: ScratchSpace
) -> _Candidates:
    """Union the candidates from all runs, adding runs if paths exceed the planned depth."""
    candidates = []
    completed_runs = 0
    depth = _PLANNED_DEPTH
    while completed_runs < (required_runs := config.runs(depth)):
        paths_df = sets_df.withColumn(
            "path", explode(sequence(lit(completed_runs), lit(required_runs - 1)))
        )
        round_results = list(
            _split_buckets_iteratively(paths_df, sets_df, config, scratch)
        )
        candidates += round_results
        completed_runs = required_runs
        depth = max(depth, len(round_results) * _SPLITS_PER_ROUND)
    return reduce(_Candidates.union, candidates)


def _split_buckets_iteratively(
    paths_df: DataFrame,
    sets_df: DataFrame,
    config: JaccardJoinConfig,
    scratch: ScratchSpace,
) -> Iterator[_Candidates]:
    """Yield the candidates from each round of bucket splitting.

    A large bucket with high average similarity would never shrink. Instead of splitting it, link
    all of its sets so that exact verification covers the whole bucket.
    """
    while True:
        for _ in range(_SPLITS_PER_ROUND):
            paths_df = _split_paths(paths_df, config)
        assignments_df = paths_df.select("path", "set_id")
        bucket_sizes_df = assignments_df.groupBy("path").agg(
            F.count("*").alias("size"), F.min("set_id").alias("hub")
        )
        bucket_sizes_df = scratch.store(bucket_sizes_df.filter(col("size") > 1))
        members_df = scratch.store(assignments_df.join(bucket_sizes_df, "path"))
        is_small = col("size") <= config.brute_force
        buckets_df = _collect_buckets(
            members_df.filter(is_small).join(sets_df, "set_id")
        )
        links_df = buckets_df.mapInArrow(
            partial(_compare_within_buckets, config.likely), "set_id long, hub long"
        )
        small_members_df = members_df.filter(is_small).select(
            "set_id", col("path").alias("bucket")
        )
        candidates = _Candidates(links_df, small_members_df)
        if bucket_sizes_df.filter(~is_small).isEmpty():
            yield candidates
            return
        large_members_df = members_df.filter(~is_small).join(sets_df, "set_id")
        is_sampled = pmod(xxhash64("signature", "path"), "size") < _DENSITY_SAMPLE
        sample_df = _collect_buckets(large_members_df.filter(is_sampled))
        dense_paths_df = scratch.store(
            sample_df.mapInArrow(
                partial(_find_dense_buckets, config.likely), "path long"
            )
        )
        hub_links_df = members_df.join(dense_paths_df, "path").select("set_id", "hub")
        yield candidates.union(
            _Candidates(hub_links_df, hub_links_df.select("set_id", lit(None)))
        )
        paths_df = scratch.store(
            members_df.filter(~is_small).join(dense_paths_df, "path", "anti")
        )
        if paths_df.isEmpty():
            return
        paths_df = paths_df.select("path", "set_id").join(sets_df, "set_id")


def _split_paths(paths_df: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Split each path on the tokens at sampled signature positions, ``1 / threshold`` on average."""
    num_draws, extra_draw_prob = divmod(1 / config.threshold, 1)
    has_extra_draw = pmod(xxhash64("path"), lit(1 << 20)) < extra_draw_prob * (1 << 20)
    draws_df = paths_df.withColumn(
        "draw", explode(sequence(lit(1), int(num_draws) + has_extra_draw.cast("int")))
    )
    position = pmod(F.hash("path", "draw"), lit(_NUM_MINHASH_TOKENS))
    token = substring("signature", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
    return draws_df.withColumn("path", xxhash64("path", "draw", token)).drop("draw")


def _collect_buckets(members_df: DataFrame) -> DataFrame:
    """Collect each bucket's members into one row. Buckets must be bounded in size."""
    sets = collect_list(struct("set_id", "signature"))
    return members_df.groupBy("path").agg(sets.alias("sets"))


def _unpack_buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, signatures = batch["sets"].flatten().flatten()
    tokens = (
        flatten_binary_array(signatures)[0]
        .view(np.uint16)
        .reshape(-1, _NUM_MINHASH_TOKENS)
    )
    return (
        ids.to_numpy(),
        tokens,
        lengths_to_offsets(batch["sets"].value_lengths().to_numpy()),
    )


def _compare_within_buckets(
    likely: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each bucket, emitting at most one link per set per batch."""
    for batch in batches:
        ids, tokens, offsets = _unpack_buckets(batch)
        nodes, node_indices = np.unique(ids, return_inverse=True)
        roots = np.arange(len(nodes))
        pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(ids)) - 1
        chunk_offsets = find_run_offsets(np.cumsum(pair_counts) // _MAX_PAIRS_PER_BATCH)
        for chunk in map(np.arange, chunk_offsets[:-1], chunk_offsets[1:]):
            left = np.repeat(chunk, pair_counts[chunk])
            right = ranges(chunk + 1, pair_counts[chunk])
            match_counts = np.bitwise_count(
                (tokens[left] == tokens[right]).view(np.uint64)
            ).sum(axis=1)
            is_candidate = match_counts >= likely * _NUM_MINHASH_TOKENS
            roots = union_find_roots(
                roots,
                node_indices[left[is_candidate]],
                node_indices[right[is_candidate]],
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"set_id": nodes[is_non_root], "hub": nodes[roots[is_non_root]]}
        )


def _find_dense_buckets(
    likely: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the paths of buckets whose sample has a mean signature similarity of at least ``likely``."""
    for batch in batches:
        _, tokens, offsets = _unpack_buckets(batch)
        samples = np.split(tokens, offsets[1:-1])
        is_dense = [
            bool((sample[:, None] == sample).mean() >= likely) for sample in samples
        ]
        yield batch.select(["path"]).filter(is_dense)


def _shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes."""
    words = split_words(texts, IS_NON_SPACE)
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()], np.repeat(words.bounds[1:], width), 0
    )
    ngram_hashes = combine_hashes(
        padded[n : len(padded) - width + n + 1] for n in range(width)
    )
    word_counts = np.diff(words.bounds)
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    sorted_hashes = (
        np.sort(ngram_hashes[start : start + count])
        for start, count in zip(starts, ngram_counts)
    )
    return [hashes[find_run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def _shingle_lists(width: int, texts: pa.Array) -> pa.Array:
    sets = _shingle_sets(width, texts)
    shingles = np.concatenate(sets).view(np.int64)
    return pa.ListArray.from_arrays(lengths_to_offsets([*map(len, sets)]), shingles)


def _compute_sketches(width: int, texts: pa.Array) -> pa.Array:
    """Compute each shingle set's 128-bit fingerprint (null if empty) and MinHash signature."""
    sets = _shingle_sets(width, texts)
    sizes = np.array([*map(len, sets)])
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    tokens = np.zeros((len(sets), _NUM_MINHASH_TOKENS), np.uint16)
    permuted = np.empty_like(hashes)
    multipliers = (
        combine_hashes([np.arange(_NUM_MINHASH_TOKENS, dtype=np.uint64)] * 2).astype(
            np.uint32
        )
        | 1
    )
    for position, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        tokens[sizes > 0, position] = np.minimum.reduceat(permuted, starts)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
    ]
    return struct_array(
        fingerprint=pa.array(fingerprints, pa.binary()),
        signature=binary_array(
            tokens.ravel(),
            np.arange(len(sets) + 1) * _NUM_MINHASH_TOKENS * _TOKEN_BYTES,
        ),
    )
