"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two BIGINT columns ``a`` and ``b``; direction, repeats and
    edges of a node to itself do not matter. Returns ``node`` and ``root``, one
    row per node that is not its own root.

    Alternates between hanging a node's larger neighbours and its smaller ones
    onto the smallest, which turns every component into a star in a number of
    steps that grows with the logarithm of its size. Each step is one
    aggregate and one join per direction; no node's neighbours are collected.
    """
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()
    before = None
    while True:
        stars = stored(stars, "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        either = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = either.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        hung = either.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        lower = hung.join(least, "node")
        stars = lower.select("node", F.col("least").alias("root")).unionAll(lower.select(F.col("root").alias("node"), F.col("least").alias("root"))).where("node <> root").distinct()
