"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, from rows ``a``, ``b``; nodes that are the smallest have no row.

    Each round hangs every node's larger neighbours on its smallest one, then every node's smaller neighbours.
    The number of rounds grows with the logarithm of the graph's diameter, and nodes are never gathered: minima are
    taken per task first and joined back.
    """
    tree = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while state != (state := tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tree = saved(least.select("a", F.col("least").alias("b")).unionByName(down).distinct())
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component"))


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
