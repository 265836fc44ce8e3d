"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.workspace import Workspace


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 with edges a-b, the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (root[a], root[b], a, b):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _own_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one partition's edges connect, with every node pointing at the smallest."""
    if edges := [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]:
        nodes, at = np.unique(np.concatenate([x for side in zip(*edges, strict=True) for x in side]), return_inverse=True)
        root = roots(at[: len(at) // 2], at[len(at) // 2 :], len(nodes))
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["u", "v"])


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node but the smallest of its component points straight at that one."""
    ends = edges.selectExpr("u node", "v up", "0 down").unionAll(edges.selectExpr("v", "null", "1"))
    roles = ends.groupBy("node").agg(F.min("up").alias("low"), F.max("up").alias("high"), F.max("down").alias("down"))
    return roles.where("low <> high or (low is not null and down = 1)").isEmpty()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(id, component)`` for every node of ``edges (a, b)`` that isn't the smallest of its component.

    The component is its smallest node. Each partition first replaces its edges
    by a forest. Then two steps alternate until nothing moves: every node hands its larger neighbours to its smallest neighbour,
    then its smaller ones. That takes a number of rounds that grows with the
    logarithm of the graph, and the edges never grow. A hub with very many
    neighbours is an aggregate and a join that Spark can split, never a group
    gathered in one task. Loops and repeated edges change nothing; without
    edges the result is empty.
    """
    edges = work.save(edges.select("a", "b").where("a <> b").mapInArrow(_own_forest, "u long, v long"), "edges")
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = work.save(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")), "large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        done, edges = edges, work.save(rest.unionByName(least.withColumnRenamed("m", "v")).distinct(), "edges")
        work.drop(done, large)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).distinct()
