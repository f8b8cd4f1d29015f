"""Connected components of a graph of links, within a task and across the cluster.

Both hook every node to its smallest neighbour, jump pointers until each points at a root, and repeat
on the links between different roots. The number of passes is logarithmic in the size of a component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from txnscore.operators.joins import lookup_join
from txnscore.runtime import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Given the smallest node of each node's component, the same after adding links."""
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return roots
        left = left[apart]
        right = right[apart]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped


def find_connected_components(links: DataFrame) -> DataFrame:
    """From links between a ``node`` and an ``other``, each ``node`` with the smallest one it reaches, ``root``.

    Nodes that are their own root are left out. A hub is no burden: its links are aggregated on the
    map side, and joins salt it. Links that could differ when they are computed again must be stored first.
    """
    edges = _canonicalize_edges(links)
    roots = _compress_paths(edges)
    while True:
        edges = _canonicalize_edges(
            replace_with_roots(replace_with_roots(edges, "node", roots), "other", roots)
        )
        if edges.isEmpty():
            return roots
        merged = _compress_paths(edges)
        roots = materialize(
            replace_with_roots(roots, "root", merged)
            .unionByName(merged)
            .repartition("node")
        )


def replace_with_roots(table: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column by their roots."""
    return (
        _with_parent(table, column, roots)
        .withColumn(column, coalesce("parent", column))
        .drop("parent")
    )


def _with_parent(table: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    return lookup_join(
        table,
        pointers.select(col("node").alias(column), col("root").alias("parent")),
        [column],
    )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller."""
    ends = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return materialize(
        links.where(col("node") != col("other")).select(*ends).distinct()
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Where each node ends up by stepping to its smallest neighbour for as long as it can."""
    pointers = materialize(edges.groupBy("node").agg(F.min("other").alias("root")))
    while True:
        ahead = _with_parent(pointers, "root", pointers)
        if ahead.where(isnotnull("parent")).isEmpty():
            return pointers
        pointers = materialize(
            ahead.select("node", coalesce("parent", "root").alias("root"))
        )
