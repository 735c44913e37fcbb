"""Count exact Jaccard links within neighbourhoods of candidate sets without materializing pairs.

A cluster of near-duplicates has quadratically many links. Its *core*, the sets close to one pivot,
is fully connected by the triangle inequality and needs no pairwise comparison. The remaining *rim*
sets are compared in tiles (pairs of blocks) of bounded size, each of which returns one row per set.

A large neighbourhood is not always a cluster of near-duplicates: overlapping excerpts of a book
form one long chain. In that case a set is only sent to tiles that contain a set from one of its
buckets, so the cost is linear rather than quadratic in the length of the chain.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from demandloom.llm.batches import find_run_offsets
from demandloom.llm.groups import connected_components, add_group_aggregates
from demandloom.llm.scratch import ScratchSpace
from demandloom.operators.joins import broadcast_if_small

_SETS_PER_BLOCK = 512
_SHINGLES_PER_BLOCK = 300_000
_MAX_CELLS_PER_BATCH = 1 << 22
# Skip bucket pruning up to this many blocks, as nearly every block would contain a candidate.
_SMALL_BLOCK_COUNT = 4
_TILE_RESULT_SCHEMA = "set_id long, links long, partner long"


def count_links(
    members: DataFrame,
    threshold: float,
    scratch: ScratchSpace,
    block_sets: int = _SETS_PER_BLOCK,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return each linked ``set_id`` with its link count and connected ``component``.

    ``links`` is the sum of ``copies`` over the sets it is linked to.

    ``members`` is a materialized table of ``set_id``, ``neighbourhood``, ``copies`` and
    ``shingles``. ``buckets`` maps ``set_id`` to a ``bucket`` of bounded size, or to null for a
    dense bucket. Sets in the same neighbourhood are always compared if they share a bucket.
    Without ``buckets``, all sets in a neighbourhood are compared.
    """
    pivot_priority = struct("copies", xxhash64("shingles"))
    pivot = max_by(struct("set_id", "shingles"), pivot_priority)
    sets_df = add_group_aggregates(members, ["neighbourhood"], "set_id", pivot=pivot)
    sets_df = sets_df.withColumn(
        "common", size(array_intersect("shingles", "pivot.shingles"))
    )
    similarity = col("common") / (
        size("shingles") + size("pivot.shingles") - col("common")
    )
    sets_df = sets_df.withColumns(
        {"in_core": similarity > (1 + threshold) / 2, "pivot": col("pivot.set_id")}
    )
    in_core = col("in_core")
    sets_df = add_group_aggregates(
        scratch.store(sets_df),
        ["neighbourhood"],
        "set_id",
        core_copies=F.sum(when(in_core, col("copies"))),
        core_blocks=_count_blocks(in_core, block_sets),
        rim_blocks=_count_blocks(~in_core, block_sets),
    )
    other_core_copies = col("core_copies") - col("copies")
    core_links_df = sets_df.filter(in_core).select("set_id", other_core_copies, "pivot")
    by_tile = _visits(sets_df, buckets, scratch).groupBy("neighbourhood", "tile")
    tile_links_df = by_tile.applyInArrow(
        lambda tile: _compare_tile(threshold, tile), _TILE_RESULT_SCHEMA
    )
    links_df = scratch.store(
        tile_links_df.union(core_links_df).filter(col("links") > 0)
    )
    components_df = connected_components(links_df.select("set_id", "partner"), scratch)
    counts_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    return counts_df.join(components_df.toDF("set_id", "component"), "set_id")


def union_find_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` in memory and return the root of every node."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _count_blocks(condition: Column, block_sets: int) -> Column:
    weight = greatest(size("shingles"), lit(_SHINGLES_PER_BLOCK // block_sets))
    num_blocks = ceil(F.sum(when(condition, weight).otherwise(0)) / _SHINGLES_PER_BLOCK)
    return least(num_blocks, count_if(condition))


def _visits(
    placed: DataFrame, buckets: DataFrame | None, scratch: ScratchSpace
) -> DataFrame:
    """Explode each set into one row per ``tile`` (pair of blocks) in which it is compared.

    Rim blocks are numbered first, and core blocks are paired only with rim blocks.
    """
    n_rim = col("rim_blocks")
    n_core = col("core_blocks")
    set_hash = xxhash64("set_id")
    block_id = when(col("in_core"), n_rim + pmod(set_hash, n_core)).otherwise(
        pmod(set_hash, n_rim)
    )
    n_paired = when(col("in_core"), n_rim).otherwise(n_rim + n_core)
    blocked_df = placed.filter(n_rim > 0).withColumn("block", block_id)
    paired_blocks = sequence(lit(0), n_paired - 1)
    if buckets is not None:
        candidates_df = scratch.store(
            _find_candidate_blocks(
                blocked_df.filter(n_rim > _SMALL_BLOCK_COUNT), buckets
            )
        )
        blocked_df = blocked_df.join(
            broadcast_if_small(candidates_df), "set_id", "left"
        )
        paired_blocks = coalesce(
            F.filter("mate_blocks", lambda block: block < n_paired), paired_blocks
        )
    exploded_df = blocked_df.select(
        "neighbourhood",
        "set_id",
        "copies",
        "shingles",
        "block",
        explode(paired_blocks).alias("other"),
    )
    tile = struct(least("block", "other"), greatest("block", "other"))
    return exploded_df.withColumn("tile", tile)


def _find_candidate_blocks(blocked_df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the blocks that share a bucket with each set, omitting sets with a dense bucket."""
    entries_df = buckets.join(
        blocked_df.select("set_id", "neighbourhood", "block"), "set_id"
    )
    is_dense = col("bucket").isNull()
    bucket_blocks = collect_set("block").over(
        Window.partitionBy("bucket", "neighbourhood")
    )
    by_set = (
        entries_df.filter(~is_dense)
        .withColumn("present", bucket_blocks)
        .groupBy("set_id")
    )
    candidate_blocks = array_distinct(flatten(collect_list("present"))).alias(
        "mate_blocks"
    )
    return by_set.agg(candidate_blocks).join(
        entries_df.filter(is_dense), "set_id", "anti"
    )


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    ids, copies, block, other = (
        tile[n].to_numpy() for n in ("set_id", "copies", "block", "other")
    )
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy()
    common = _intersection_sizes(shingles.flatten().to_numpy(), sizes)
    np.fill_diagonal(common, 0)
    adjacency = (common / (sizes[:, None] + sizes - common) >= threshold) & (
        block[:, None] == other
    )
    roots = union_find_roots(np.arange(len(ids)), *np.nonzero(adjacency))
    min_ids = np.full(len(ids), ids.max())
    np.minimum.at(min_ids, roots, ids)
    return pa.table(
        {"set_id": ids, "links": adjacency @ copies, "partner": min_ids[roots]}
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets using batched incidence matrix products."""
    order = np.argsort(shingles)
    set_counts = np.diff(find_run_offsets(shingles[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(set_counts > 1, set_counts)
    ]
    set_counts = set_counts[set_counts > 1]
    columns = np.repeat(np.arange(len(set_counts)), set_counts)
    width = max(1, min(len(set_counts), _MAX_CELLS_PER_BATCH // len(sizes)))
    common = np.zeros((len(sizes), len(sizes)))
    batch_offsets = find_run_offsets(columns // width)
    for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[rows[batch], columns[batch] % width] = 1
        common += incidence @ incidence.T
    return common
