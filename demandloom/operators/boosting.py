"""Histogram-based gradient-boosted trees for large tables, using one Spark job per round.

Spark ML's GBT runs one job per tree level and stores several objects per row. Here each row is
stored as one byte per feature plus its residual, and training is pipelined: consecutive trees grow
in the same pass, each one level behind the previous tree. A tree's upper splits are therefore
chosen on stale residuals that exclude the latest few trees. Its deepest splits and all leaf values
are fitted to the residuals of all earlier trees. Every pass scans all rows, and only histograms
are collected to the driver.
"""

import json
import math
import uuid
from collections.abc import Sequence
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from demandloom.kernels import histograms
from demandloom.kernels.histograms import MAX_BINS, MAX_TREE_LEVELS
from demandloom.literals import create_local_df
from demandloom.session import get_shared_dir

if TYPE_CHECKING:
    from demandloom.operators.trees import TreeSettings

# Approximate sample size for computing bin edges, as in Spark ML's GBT.
_BIN_EDGE_SAMPLE_ROWS = MAX_BINS**2
# Completed trees are reapplied in every pass until this many justify caching updated residuals.
_TREES_PER_CACHE = 10
# Above this many partitions, histograms are merged on the executors before being collected.
_MAX_DIRECT_RESULTS = 48
# Gains below this fraction of a node's squared mean are treated as floating-point error.
_NOISE_TOLERANCE = 1e-12

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def supports_settings(settings: "TreeSettings") -> bool:
    """Return whether the settings are valid and their bin and node indices fit in one byte."""
    fractions = (settings.learning_rate, settings.row_fraction, settings.input_fraction)
    return (
        all(0 < fraction <= 1 for fraction in fractions)
        and min(settings.rounds, settings.min_leaf_rows) >= 1
        and 1 <= settings.max_depth <= MAX_TREE_LEVELS
        and 2 <= settings.bins <= MAX_BINS
    )


def fit(
    train_df: DataFrame,
    num_rows: int,
    settings: "TreeSettings",
    num_partitions: int,
    like: GBTRegressor,
) -> GBTRegressionModel:
    """Fit ``label`` on the ``inputs`` array and return a Spark ML model with the params of ``like``.

    ``key`` is a hash that identifies each of the ``num_rows`` rows. It determines partitioning, row
    order and sampling, so the same data and seed produce the same model on any cluster.
    """
    sample_modulus = math.ceil(num_rows / _BIN_EDGE_SAMPLE_ROWS)
    sample = train_df.filter(
        pmod(xxhash64("key", "label"), lit(sample_modulus)) == 0
    ).toArrow()
    features = (
        sample["inputs"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    bin_edges = [_compute_bin_edges(values, settings.bins) for values in features.T]
    base_score = float(np.median(sample["label"].to_numpy()))
    blocks = (
        train_df.select("key", (col("label") - base_score).alias("residual"), "inputs")
        .mapInArrow(
            partial(histograms.to_bins, bin_edges),
            "key long, residual double, bins binary",
        )
        .repartition(num_partitions, "key")
        .sortWithinPartitions("key", "residual", "bins")
        .mapInArrow(histograms.to_blocks, "number long, bins binary, residuals binary")
        .rdd.map(histograms.as_arrays)
    )
    trees = _grow_trees(blocks, [len(edges) + 1 for edges in bin_edges], settings)
    blocks.cleanShuffleDependencies()
    nodes = [
        (tree_id, node)
        for tree_id, (levels, leaves) in enumerate(trees)
        for node in _build_node_rows(
            levels, _to_spark_targets(tree_id, leaves, base_score), bin_edges
        )
    ]
    return _to_spark_model(train_df.sparkSession, nodes, len(bin_edges), like)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values, reduced to quantiles if there are too many."""
    unique_values, counts = np.unique(values, return_counts=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= max_bins:
        return midpoints
    quantile_indices = counts.cumsum().searchsorted(
        np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(quantile_indices.clip(max=len(midpoints) - 1))]


def _grow_trees(
    blocks: RDD, bins_per_feature: Sequence[int], settings: "TreeSettings"
) -> list[tuple]:
    """Train the trees and return each one's splits per level and residual sum and count per leaf."""
    bundles = histograms.bundle_features(bins_per_feature)
    seed = settings.seed % 2**64
    reduce_depth = 1 if blocks.getNumPartitions() <= _MAX_DIRECT_RESULTS else 2
    rng, trees, active_trees, pending_trees = np.random.default_rng(seed), [], [], []
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        while len(trees) < settings.rounds:
            num_started = len(trees) + len(active_trees)
            # The first tree has full weight, so it must finish before any other tree starts.
            if num_started < settings.rounds and (trees or not active_trees):
                active_trees.append(((seed, num_started), []))
            if len(pending_trees) == _TREES_PER_CACHE:
                updated_blocks = cached_rdds[-1].map(
                    partial(histograms.corrected, pending_trees)
                )
                cached_rdds.append(
                    updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                pending_trees = []
            build_histograms = partial(
                histograms.partial_sums,
                pending_trees,
                active_trees,
                bundles,
                settings.row_fraction,
            )
            partition_hists = cached_rdds[-1].mapPartitions(
                partial(histograms.in_settled_worker, build_histograms)
            )
            hists = partition_hists.treeReduce(histograms.add, reduce_depth)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()

            offsets = np.cumsum([2 ** len(levels) for _, levels in active_trees])
            for (_, levels), tree_hists in zip(
                active_trees, np.split(_unbundle_histograms(hists, bundles), offsets)
            ):
                splits, leaves = _find_best_splits(tree_hists, settings, rng)
                levels.append(splits)
                if len(levels) == settings.max_depth:
                    weight = 2 * settings.learning_rate if trees else 1.0
                    pending_trees = [*pending_trees, (levels, weight * _means(leaves))]
                    trees.append((levels, leaves))
            active_trees = [
                tree for tree in active_trees if len(tree[1]) < settings.max_depth
            ]
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _unbundle_histograms(
    bundled: np.ndarray, bundles: Sequence[dict[int, int]]
) -> np.ndarray:
    """Marginalise bundled histograms into an array indexed by node, feature and bin."""
    unbundled = np.zeros((len(bundled), sum(map(len, bundles)), MAX_BINS), complex)
    for bundle_idx, bundle in enumerate(bundles):
        joint_hist = bundled[:, bundle_idx, : math.prod(bundle.values())].reshape(
            -1, *bundle.values()
        )
        for axis, (feature_idx, num_bins) in enumerate(bundle.items(), start=1):
            other_axes = tuple(
                other for other in range(1, joint_hist.ndim) if other != axis
            )
            unbundled[:, feature_idx, :num_bins] = joint_hist.sum(
                axis=other_axes, dtype=complex
            )
    return unbundled


def _find_best_splits(
    hists: np.ndarray, settings: "TreeSettings", rng: np.random.Generator
) -> tuple[list[tuple], np.ndarray]:
    """Return each node's best split among its sampled features, and the child node statistics."""
    num_nodes, num_features, _ = hists.shape
    feature_mask = rng.random((num_nodes, num_features)).argsort() < math.ceil(
        settings.input_fraction * num_features
    )
    left = hists.cumsum(axis=2)
    right = left[:, :, -1:] - left
    is_valid = feature_mask[:, :, None] & (
        np.minimum(left.imag, right.imag) >= settings.min_leaf_rows
    )
    gains = np.where(is_valid, _split_gain(left, right), 0)
    splits = []
    child_stats = np.zeros((num_nodes, 2), complex)
    for node_idx, node_stats in enumerate(left[:, 0, -1]):
        feature_idx, split_bin = divmod(int(gains[node_idx].argmax()), MAX_BINS)
        if gains[
            node_idx, feature_idx, split_bin
        ] > _NOISE_TOLERANCE * node_stats.real * _means(node_stats):
            splits.append((node_idx, feature_idx, split_bin))
            child_stats[node_idx] = (
                left[node_idx, feature_idx, split_bin],
                right[node_idx, feature_idx, split_bin],
            )
        else:
            child_stats[node_idx, 0] = node_stats
    return splits, child_stats.ravel()


def _means(stats: np.ndarray) -> np.ndarray:
    return stats.real / np.maximum(stats.imag, 1)


def _split_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    weight = left.imag * right.imag / np.maximum(left.imag + right.imag, 1)
    return weight * (_means(left) - _means(right)) ** 2


def _to_spark_targets(
    tree_id: int, leaves: np.ndarray, base_score: float
) -> np.ndarray:
    """Convert leaves to Spark's targets: the label for the first tree, else twice the residual."""
    return leaves + (leaves.real if tree_id else base_score * leaves.imag)


def _build_node_rows(
    levels: Sequence, leaves: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> list[dict]:
    """Convert a tree to rows of Spark's node table. Impurity is not computed and is set to 0."""
    splits = [{node_idx: split for node_idx, *split in level} for level in levels]
    nodes = []

    def add_node(depth: int, node_idx: int) -> int:
        while depth < len(levels) and node_idx not in splits[depth]:
            depth, node_idx = depth + 1, 2 * node_idx
        leaf_stats = leaves.reshape(2**depth, -1)[node_idx]
        total, count, mean = map(
            float,
            (leaf_stats.real.sum(), leaf_stats.imag.sum(), _means(leaf_stats.sum())),
        )
        node = {
            "id": len(nodes),
            "prediction": mean,
            "impurity": 0.0,
            "impurityStats": [count, total, total * mean],
            "rawCount": int(count),
        }
        nodes.append(node)
        feature_idx = -1
        threshold = []
        gain = -1.0
        left = -1
        right = -1
        if depth < len(levels):
            feature_idx, split_bin = splits[depth][node_idx]
            threshold = [float(bin_edges[feature_idx][split_bin])]
            gain = float(_split_gain(*leaf_stats.reshape(2, -1).sum(axis=1))) / count
            left = add_node(depth + 1, 2 * node_idx)
            right = add_node(depth + 1, 2 * node_idx + 1)
        split = {
            "featureIndex": feature_idx,
            "leftCategoriesOrThreshold": threshold,
            "numCategories": -1,
        }
        node.update(gain=gain, leftChild=left, rightChild=right, split=split)
        return node["id"]

    add_node(0, 0)
    return nodes


def _to_spark_model(
    spark: SparkSession, nodes: Sequence[tuple], num_features: int, like: GBTRegressor
) -> GBTRegressionModel:
    """Write the trees in Spark ML's persistence format and load them for native inference."""
    params = {
        param.name: like.getOrDefault(param)
        for param in like.params
        if like.isSet(param)
    }

    def build_metadata(class_name: str, param_map: dict, **extra_fields) -> str:
        id_fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uuid.uuid4().hex,
        }
        common_fields = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "defaultParamMap": {},
        }
        return json.dumps(
            id_fields | common_fields | {"paramMap": param_map} | extra_fields
        )

    model_dir = f"{get_shared_dir(spark)}/trees-{uuid.uuid4().hex}"
    num_trees = like.getMaxIter()
    model_metadata = build_metadata(
        "GBTRegressionModel",
        params | {"impurity": "variance"},
        numFeatures=num_features,
        numTrees=num_trees,
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata("DecisionTreeRegressionModel", {}),
            like.getStepSize() if tree_id else 1.0,
        )
        for tree_id in range(num_trees)
    ]
    create_local_df(spark, [(model_metadata,)], "value string").coalesce(1).write.text(
        f"{model_dir}/metadata"
    )
    tables = {
        "treesMetadata": create_local_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ),
        "data": create_local_df(spark, nodes, _NODE_SCHEMA),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{model_dir}/{name}")
    return GBTRegressionModel.load(model_dir)
