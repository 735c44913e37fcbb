"""Skew-tolerant group aggregates and connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    when,
)

from demandloom.llm.scratch import ScratchSpace


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, using a salted join instead of a window to avoid skew.

    Groups are partially aggregated before the shuffle, and the results are replicated to each salt
    of their group. Keys must not be null, and ``df`` is read twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), lit(num_salts)))
    agg_df = salted_df.groupBy(*keys).agg(
        collect_set("salt").alias("salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return salted_df.join(
        agg_df.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, links_per_task: int = 100_000
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node of its ``component``.

    Implements union-find by alternating large-star and small-star steps (Kiveris et al., 2014):
    edges are rewired until they form stars, which takes few iterations even on long chains. Graphs
    with at most ``links_per_task`` edges run the same steps in one partition, without a shuffle.
    """
    pairs_df = edges.toDF("a", "b").filter(col("a") != col("b"))
    oriented_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    current_df = scratch.store(oriented_df.distinct())
    while True:
        is_small = current_df.count() <= links_per_task
        graph_df = current_df.coalesce(1) if is_small else current_df
        if _is_star_forest(graph_df):
            roots_df = graph_df.select("parent").distinct().select("parent", "parent")
            return current_df.union(roots_df).toDF("node", "component")
        next_df = _small_star(_large_star(graph_df, is_small), is_small)
        previous_df = current_df
        current_df = scratch.store(next_df)
        scratch.release(previous_df)


def _add_min_parent(edges: DataFrame, is_small: bool) -> DataFrame:
    """Add the minimum ``parent`` per ``node`` to each edge as ``lowest``."""
    if is_small:
        return edges.withColumn(
            "lowest", F.min("parent").over(Window.partitionBy("node"))
        )
    return add_group_aggregates(edges, ["node"], "parent", lowest=F.min("parent"))


def _large_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_df = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (node, parent)"
    )
    larger_df = _add_min_parent(symmetric_df, is_small).filter(
        col("parent") > col("node")
    )
    return larger_df.select("parent", least("node", "lowest")).toDF("node", "parent")


def _small_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        _add_min_parent(edges, is_small)
        .select(child, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("has_parent").alias("child"), count("*").alias("links")
    )
    return degrees_df.filter((col("child") == 1) & (col("links") > 1)).count() == 0
