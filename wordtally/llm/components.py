"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.session import shared_folder


def _with_smallest(links: DataFrame) -> DataFrame:
    """``node, other, smallest``: each link beside the smallest number around its node.

    The minimum is combined before its shuffle and joined back, so the engine can split
    the links of a node that has very many.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return (links.join(smallest, "node")
            .withColumn("smallest", F.least("node", "smallest")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links``; the root is its component's smallest node.

    ``links`` has two bigint columns ``a, b``. Every round links larger neighbours and then
    smaller neighbours of each node to the smallest one around it; links that no longer
    change form one star per component. Rounds grow with the logarithm of the longest
    chain. Each is checkpointed in the shared folder, so a lost executor costs one round.
    """
    shared_folder(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        large = (_with_smallest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        near = _with_smallest(large)
        small = near.select(F.col("other").alias("node"), F.col("smallest").alias("other")).union(
            near.select("node", F.col("smallest").alias("other")))
        edges = small.where("node <> other").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            break
        state = now
    return edges.select("node", F.col("other").alias("root")).union(
        edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
