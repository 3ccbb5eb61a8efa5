"""Iterative traversal of link graphs and trees of arbitrary depth.

Each iteration is a join whose result is materialized to shared storage, so query plans stay short and a lost executor
costs at most one iteration. Node IDs are scoped to their ``feed``, and a single feed may span the whole graph.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    length,
    lit,
    max_by,
    struct,
)

from shelfscope.operators.joins import detect_hot_keys, lookup_join
from shelfscope.operators.relational import union_all
from shelfscope.sources.workspace import run_concurrently, materialize

NODE = ["feed", "node"]
TARGET = ["feed", "target"]


def _expand_frontier(
    frontier: DataFrame, paths: DataFrame, hot_sources: Sequence[int]
) -> DataFrame:
    joined = lookup_join(
        paths,
        frontier.select(*NODE, "depth"),
        NODE,
        salt_by=["target"],
        hot=hot_sources,
    )
    depth = (col("depth") + col("length")).alias("depth")
    return joined.where(isnotnull("depth")).select(
        "feed", col("target").alias("node"), depth
    )


def _drop_leaf_edges(edges: DataFrame, hot_targets: Sequence[int]) -> DataFrame:
    """Keep the edges whose target has outgoing edges, adding the target's in-degree as ``entrances``."""
    endpoints = edges.select(*TARGET, lit(False).alias("exit")).union(
        edges.select(*NODE, lit(True))
    )
    targets = endpoints.groupBy(*TARGET).agg(
        bool_or("exit").alias("exit"), count_if(~col("exit")).alias("entrances")
    )
    return (
        lookup_join(edges, targets, TARGET, salt_by=["node"], hot=hot_targets)
        .where("exit")
        .drop("exit")
    )


def _successors(inner_edges: DataFrame) -> DataFrame:
    """Pick each node's likely "next page": the target with the lowest in-degree, then the highest page number."""
    successor = max_by("target", struct(-col("entrances"), length("target"), "target"))
    return inner_edges.groupBy(*NODE).agg(
        successor.alias("target"), lit(1).alias("length")
    )


def _double_paths(shortcuts: DataFrame) -> DataFrame:
    """Double each shortcut's length by pointer jumping, dropping paths that cycle back to their start."""
    next_hops = shortcuts.select(
        "feed", col("node").alias("target"), col("target").alias("beyond")
    )
    joined = lookup_join(shortcuts, next_hops, TARGET, salt_by=["node"]).where(
        col("beyond") != col("node")
    )
    return joined.select(
        *NODE, col("beyond").alias("target"), (2 * col("length")).alias("length")
    )


def _relaxed(depths: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each node's minimum depth so far, flagged as ``improved`` if a candidate in ``offers`` lowered it."""
    candidates = depths.withColumn("improved", lit(False)).unionByName(
        offers.withColumn("improved", lit(True))
    )
    return (
        candidates.groupBy(*NODE)
        .agg(F.min(struct("depth", "improved")).alias("best"))
        .select(*NODE, "best.*")
    )


def shortest_depths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest-path ``depth`` of every node reachable from ``start_nodes``.

    Edges run from ``node`` to ``target``. Each iteration expands the nodes whose depth just improved, until
    convergence. Pagination chains can be thousands of links long, so each iteration also doubles one shortcut per
    node, covering a chain in O(log n) iterations. Shortcuts are real paths, so a poor choice affects only run time.

    Leaf nodes, which include all of a shop's products, are excluded from the loop and added by one final join.
    """
    hot_sources = detect_hot_keys(edges, NODE)
    hot_targets = detect_hot_keys(edges, TARGET)
    edges = (
        edges.dropna()
        .where(col("node") != col("target"))
        .distinct()
        .withColumn("length", lit(1))
    )
    inner_edges = materialize(_drop_leaf_edges(edges, hot_targets), "edges")
    paths = inner_edges.drop("entrances")
    shortcuts = _successors(inner_edges)
    doublings = inner_edges.count().bit_length() - 1
    depths = (
        start_nodes.select(*NODE)
        .distinct()
        .withColumns({"depth": lit(0), "improved": lit(True)})
    )
    while not (frontier := depths.where("improved")).isEmpty():
        plans = [
            _relaxed(depths, _expand_frontier(frontier, paths, hot_sources)),
            *([_double_paths(shortcuts)] if doublings > 0 else []),
        ]
        depths, *doubled = run_concurrently(
            edges.sparkSession, [partial(materialize, plan, "walk") for plan in plans]
        )
        if doubled:
            paths = paths.unionByName(doubled[0])
            shortcuts = doubled[0]
            doublings = doublings - 1
    visited = depths.drop("improved")
    return (
        visited.unionByName(_expand_frontier(visited, edges, hot_sources))
        .groupBy(*NODE)
        .agg(F.min("depth").alias("depth"))
    )


def lineages(nodes: DataFrame) -> DataFrame:
    """Return each node's ``lineage`` (the ``payload`` values from its root down to itself) and ``is_rooted`` flag.

    A node whose ``parent`` is null or unknown is a root. Nodes in or below a cycle have no root; their lineage ends
    with their parent and themselves. Each iteration joins every node to its highest known ancestor, doubling the path
    length (pointer jumping), so a tree a thousand levels deep takes ten iterations.
    """
    ancestor = col("_ancestor")
    is_unresolved = ancestor.isNotNull()
    initial_paths = nodes.select(
        *NODE, array("payload").alias("lineage"), col("parent").alias("_ancestor")
    )
    paths = materialize(initial_paths, "lineages")
    resolved = []
    previous_count = None
    # Each iteration resolves at least one node, until only nodes without a root remain.
    while (unresolved_count := paths.where(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        ancestor_paths = union_all([paths, *resolved]).select(
            "feed",
            col("node").alias("_ancestor"),
            col("lineage").alias("_above"),
            ancestor.alias("_next"),
        )
        extended_lineage = coalesce(concat("_above", "lineage"), "lineage").alias(
            "lineage"
        )
        next_paths = lookup_join(
            paths.where(is_unresolved),
            ancestor_paths,
            ["feed", "_ancestor"],
            salt_by=["node"],
        ).select(*NODE, extended_lineage, col("_next").alias("_ancestor"))
        resolved.append(paths.where(~is_unresolved))
        paths = materialize(next_paths, "lineages")
        previous_count = unresolved_count
    return union_all([paths, *resolved]).select(
        *NODE, "lineage", (~is_unresolved).alias("is_rooted")
    )
