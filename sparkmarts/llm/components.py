"""Connected components of a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from sparkmarts.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); component is its smallest node.

    Alternates the large-star and small-star steps until the edges form stars
    (Kiveris et al., 2014). Minima are combined before each shuffle, and a node
    with very many edges only ever meets one row in a join, which adaptive
    execution can split. Nulls and loops are ignored; no edges give no rows.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("child <> parent").distinct()

    current = workspace.save(tidy(edges.select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).where("a is not null and b is not null")),
        f"{name}-0")
    mark, step = None, 0
    while True:
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark, step = seen, step + 1
        both = current.union(current.select("parent", "child"))
        low = both.groupBy("child").agg(F.min("parent").alias("low")).select("child", F.least("child", "low").alias("low"))
        large = both.join(low, "child").where("parent > child").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        large = tidy(large)
        low = large.groupBy("child").agg(F.min("parent").alias("low"))
        small = large.join(low, "child").where("parent <> low").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
        merged = tidy(small.union(low.select("child", F.col("low").alias("parent"))).select(
            F.greatest("child", "parent").alias("child"), F.least("child", "parent").alias("parent")))
        current = workspace.save(merged, f"{name}-{step}")
        workspace.drop(f"{name}-{step - 1}")
    return current.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        current.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For positions 0..size-1 linked by (left, right): the smallest position each can reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after
