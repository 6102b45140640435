"""Connected components of an edge table, without gathering it anywhere.

Each task joins the edges it holds into trees and keeps one row per node with
the root of its tree. Nodes that got several roots, from several tasks, tie
these roots together; those ties form a smaller graph, solved the same way.
Roots are chosen by a hash that differs from round to round, so that long
chains shrink by a constant share each round too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.llm.texts import mix
from starkiln.operators.lookup import lookup_join
from starkiln.session import checkpoint_dir


def forest(a: np.ndarray, b: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, roots): every node of the edges a-b with its tree's root."""
    nodes = np.unique(np.concatenate([a, b]))
    nodes = nodes[np.argsort(mix(nodes.astype(np.uint64) ^ mix(np.array([seed + 1], np.uint64))), kind="stable")]
    order = np.argsort(nodes)
    x, y = (order[np.searchsorted(nodes[order], side)] for side in (a, b))
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        before = label.copy()
        np.minimum.at(label, label[x], low)
        np.minimum.at(label, label[y], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(label, before):
            return nodes, nodes[label]


def _groups(edges: DataFrame, seed: int) -> DataFrame:
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if parts:
            nodes, roots = forest(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), seed)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], names=["node", "root"])

    found = edges.mapInArrow(trees, "node bigint, root bigint")
    found = found.groupBy("node").agg(F.min("root").alias("component"), F.collect_set("root").alias("roots")).checkpoint(eager=True)
    ties = found.filter(F.size("roots") > 1).select(F.explode("roots").alias("a"), F.col("component").alias("b")).filter("a != b")
    if ties.isEmpty():
        return found.select("node", "component")
    upper = _groups(ties, seed + 1).select(F.col("node").alias("component"), F.col("component").alias("_top"))
    joined = lookup_join(found.select("node", "component"), upper, "component", how="left")
    return joined.select("node", F.coalesce("_top", "component").alias("component"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of a table of two bigint columns; a component is named by one of its nodes."""
    checkpoint_dir(edges.sparkSession)
    return _groups(edges, 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where a component is named by its smallest node."""
    groups = connected_groups(edges).checkpoint(eager=True)
    smallest = groups.groupBy("component").agg(F.min("node").alias("_smallest"))
    return lookup_join(groups, smallest, "component").select("node", F.col("_smallest").alias("component"))
