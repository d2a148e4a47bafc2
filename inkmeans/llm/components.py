"""Connected components of an undirected graph given as edges between integer ids."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmeans.llm.tables import stored

# Edges that one task connects among themselves before each round.
TASK_EDGES = 1 << 17


def join_sets(parent: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Hangs all nodes connected by the edges (``one``, ``other``) under their smallest; changes ``parent``.

    Every node's parent has to be the smallest node of its set, or the node itself.
    """
    while True:
        left, right = parent[one], parent[other]
        if np.array_equal(left, right):
            break
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, above := parent[parent]):
            parent[:] = above


def _connect_within(batches):
    """The task's edges with each set of connected nodes hung under its smallest one; as (part, a, b) with a > b."""
    tables = [np.stack([column.to_numpy() for column in batch.columns]).astype(np.int64) for batch in batches]
    part, a, b = np.concatenate(tables, axis=1) if tables else np.zeros((3, 0), np.int64)
    nodes, at = np.unique(np.concatenate([np.stack([part, a]), np.stack([part, b])], axis=1), axis=1, return_inverse=True)
    one, other = np.split(np.asarray(at).reshape(-1), 2)
    parent = np.arange(nodes.shape[1])
    join_sets(parent, one, other)
    moved = np.flatnonzero(parent != np.arange(len(parent)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[0, moved]), pa.array(nodes[1, moved]),
                                      pa.array(nodes[1, parent[moved]])], ["part", "a", "b"])


def _contract(edges: DataFrame) -> DataFrame:
    """Fewer and shorter paths between the same nodes, from as many tasks as the stored ``edges`` fill."""
    tasks = max(math.ceil(edges.count() / TASK_EDGES), 1)
    return stored(edges.coalesce(tasks).mapInArrow(_connect_within, "part long, a long, b long").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(part, node, component) for every node of ``edges`` (part, a, b), named by the component's smallest id.

    Parts are separate graphs that may use the same ids.

    Before each round, tasks connect the edges that they happen to hold. The round then hangs every node under its smallest neighbour, keeps the other
    neighbours connected through that one, and then lets every node skip to
    its parent's parent. Paths shrink by half or more each time, and the rounds
    end when every edge leads to a node without a parent. Only aggregates and
    joins of stored edges are used, so a node with very many neighbours is
    combined early or split. Loops and repeated edges don't matter.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(edges.filter("a <> b").select("part", high.alias("a"), low.alias("b")).distinct())
    while True:
        edges = _contract(edges)
        parents = stored(edges.groupBy("part", "a").agg(F.min("b").alias("parent"), F.count("*").alias("n")))
        grand = parents.select("part", F.col("a").alias("b"), F.col("parent").alias("top"))
        lifted = stored(parents.select("part", "a", F.col("parent").alias("b"), "n").join(grand, ["part", "b"], "left"))
        if lifted.filter("top is not null or n > 1").isEmpty():
            roots = lifted.select("part", F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return lifted.select("part", F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        shared = (edges.join(parents.drop("n"), ["part", "a"]).filter("b <> parent")
                  .select("part", F.col("b").alias("a"), F.col("parent").alias("b")))
        edges = stored(lifted.select("part", "a", F.coalesce("top", "b").alias("b")).union(
            lifted.filter("top is not null").select("part", F.col("b").alias("a"), F.col("top").alias("b"))
        ).union(shared).distinct())
