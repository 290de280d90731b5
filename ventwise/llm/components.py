"""Connected components of a large graph, on Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.storage import stored, work_folder


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``a``-``b`` and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for side in (a, b):
            np.minimum.at(after, root[side], low)         # hook roots under smaller ones
        while (jumped := after[after] != after).any():
            after[jumped] = after[after[jumped]]
        if (after == root).all():
            return nodes, nodes[root]
        root = after


def _relink(links: DataFrame) -> DataFrame:
    """One round: every node hands its neighbours to the smallest of them, first the larger, then the smaller ones."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    return large.join(least, "u").select(F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("m").alias("b")), F.struct(F.col("v").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*").where("a > b").distinct()


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Smallest reachable node for every node with a link.

    ``links`` has two long columns; self-links, repeated and reversed ones are fine.  Returns
    ``node`` and ``component``, without the smallest nodes themselves.  Links shrink towards
    stars in a logarithmic number of rounds; each round is a stored table, so no lineage grows
    and a hot node costs one aggregate and one join that Spark can split.
    """
    folder = work_folder(links.sparkSession, "links")
    a, b = links.columns
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), f"{folder}/0")
    total = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = now.agg(total).first()[0]
    for step in range(1, most_rounds + 1):
        if not before[0]:
            break
        now = stored(_relink(now), f"{folder}/{step}")
        after = now.agg(total).first()[0]
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
