"""Connected components: a small version for arrays inside a task and a distributed one for link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.tables import saved


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each of ``size`` positions, given links ``a[i]`` to ``b[i]``."""
    root = np.arange(size)
    while True:
        left, right = root[a], root[b]
        if np.array_equal(left, right):
            return root
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, higher := root[root]):
            root = higher


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node in the links ``a``, ``b`` (longs).

    Each round joins every node to its first neighbour in a shuffled order and replaces the links by those between the
    joined nodes, which a few rounds use up.  Repeated links, links of a node to itself and both directions of a link
    do no harm; an empty table gives an empty result.
    """
    links = saved(links.select("a", "b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = nodes.withColumn("root", F.col("node"))
    links = links.where("a <> b")
    # ordered by hash, so that joins halve long chains instead of moving along them
    first = F.min_by("b", F.xxhash64("b")).alias("to")
    earlier = F.struct(F.xxhash64("to"), "to") < F.struct(F.xxhash64("root"), "root")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = saved(both.groupBy(F.col("a").alias("root")).agg(first).where(earlier))
        roots = saved(roots.join(joined, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("root", end), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        links = saved(links.where("a <> b").select("a", "b").distinct())
    smallest = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    return roots.join(smallest, "root").select("node", F.col("smallest").alias("root"))
