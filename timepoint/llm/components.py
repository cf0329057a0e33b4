"""Distributed connected components using hooking and shortcutting (Liu and Tarjan, 2019)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.llm.spread import checkpoint_step
from timepoint.llm.tasks import Batches, numbers
from timepoint.operators.joins import salted_join

EDGE_BATCH_SIZE = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest, given and returned as the smallest node in each node's component."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate(numbers(edges, "left", "right")), return_inverse=True
    )
    roots = nodes[union_edges(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract each partition's edges, in bounded batches, into star graphs with the same connectivity."""

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGE_BATCH_SIZE:
                yield _to_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return checkpoint_step(
        edges_df.distinct().mapInArrow(contract_partition, "node bigint, root bigint")
    )


def _settled(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots and no root points to another node."""
    degrees_df = edges_df.select(
        F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("node", "points")
    )
    degrees_df = degrees_df.groupBy("node").agg(
        F.sum("points").alias("roots"), F.count("*").alias("edges")
    )
    return degrees_df.filter("roots > 0 AND edges > 1").count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (``left``, ``right``), return each ``node`` and its ``root``, the smallest node in its component.

    Root nodes are omitted. Edges are undirected and may include duplicates and self-loops; those with a
    null endpoint are ignored. No task needs to hold an entire component or all edges of one node.
    """
    stars_df = _contract_edges(
        edges_df.select(
            F.col("left").cast("bigint"), F.col("right").cast("bigint")
        ).dropna()
    )
    while not _settled(stars_df):
        parents_df = stars_df.groupBy("node").agg(F.min("root").alias("parent"))
        stars_df = salted_join(
            stars_df, parents_df.toDF("root", "beyond"), "root", "node", "left"
        ).join(parents_df, "node")
        # Shortcut each node's parent edge to its grandparent, and move its other edges to its parent.
        left = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        stars_df = _contract_edges(
            stars_df.select(
                left.alias("left"), F.coalesce("beyond", "root").alias("right")
            )
        )
    return stars_df
