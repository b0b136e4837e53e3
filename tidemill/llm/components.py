"""Connected components of links between documents or vectors, wholly in joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.session import checkpoint_root


def cut(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and go on from there, so a lost executor costs no recomputation."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n-1 linked by the pairs (a, b): the smallest row of each one's group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``id``, ``component`` (the smallest id in reach) for all ids that the links ``a``, ``b`` name, but the smallest itself.

    Each round points every id's larger neighbours, then its smaller ones, at
    the smallest id around it. Stars are what does not change under that. Minima are
    grouped map-side and looked up by joins, so an id with very many links is
    never gathered in one place.
    """
    edges = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        near = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.join(near, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        rest = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut(rest.union(low.toDF("u", "v")).distinct())
