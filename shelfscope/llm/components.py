"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from shelfscope.llm.scratch import Scratch
from shelfscope.operators.joins import detect_hot_keys, lookup_join


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint, dropping duplicates and self-loops."""
    endpoints = [greatest(src, dst).alias("node"), least(src, dst).alias("parent")]
    return (
        df.groupBy(*endpoints)
        .agg(bool_or(changed).alias("moved"))
        .where(col("node") != col("parent"))
    )


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component. Roots are omitted.

    In each iteration a node keeps only its smallest parent and relinks its other parents to it, and every edge advances
    to its grandparent (pointer jumping). The edge count never grows, and a chain converges in O(log n) iterations.
    """
    edges = scratch.store(
        _orient_edges(
            edge_list.toDF("one", "other"), col("one"), col("other"), lit(True)
        )
    )
    while not edges.where("moved").isEmpty():
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        joined = lookup_join(edges, min_parents, ["node"], salt_by=["parent"])
        grandparents = min_parents.toDF("parent", "above")
        joined = lookup_join(
            joined,
            grandparents,
            ["parent"],
            salt_by=["node"],
            hot=detect_hot_keys(edges, ["parent"]),
        )
        is_relinked = col("parent") != col("lowest")
        src = when(is_relinked, col("lowest")).otherwise(col("node"))
        changed = is_relinked | col("above").isNotNull()
        edges = scratch.store(
            _orient_edges(joined, src, coalesce("above", "parent"), changed)
        )
    return edges.select("node", col("parent").alias("root"))
