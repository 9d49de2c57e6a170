"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import reliable_checkpoint


def lowest_reached(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``nodes - 1`` of a small graph with edges ``a`` to ``b``: the lowest node each can reach."""
    label = np.arange(nodes)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _to_lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the lowest node the node can see."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_lowest_below(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them.  Edges run from high to low."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    across = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return across.unionByName(low.withColumnRenamed("low", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Lowest reachable node for every node that has an edge.

    ``edges`` holds two columns of comparable ids, in any direction, repeats
    and loops allowed; rows with a null end are ignored.  Returns ``node`` and
    ``component``.  Nodes without an edge to another node are absent.

    Alternates two relinking steps until each component is a star around its
    lowest node.  Each step is a partially aggregated minimum and a join, so
    nothing is gathered per node, and a node with very many neighbours is split
    by adaptive execution.  Every pass is written to the checkpoint folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("apart"))
    links = reliable_checkpoint(links.where("apart").drop("apart").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        links = reliable_checkpoint(_to_lowest_below(_to_lowest_neighbour(links)))
