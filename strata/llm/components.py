"""Connected components: in NumPy inside one task, and over any number of links with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of ``a[i]`` and ``b[i]`` for all ``i``; a label is the smallest position in it."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links(a, b)``; a component is named by its smallest node.

    Each round points a node's larger neighbours, then its smaller ones, at the smallest node
    near it, until every component is one star. Links are only ever replaced by as many or
    fewer, minima combine before the shuffle, and a hub's joined rows can be split.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        up = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
        low = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(down.unionByName(low.select("u", F.col("low").alias("v"))).distinct())
