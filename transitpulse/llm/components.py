"""Connected components of very large graphs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.session import ensure_checkpoint_dir


def _content(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes, which change when an edge does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats, self
    links and nulls don't matter. Returns ``node`` and ``component`` for
    every node that has a link to another, the smallest node included.

    Each round first links every larger neighbour of a node, then every
    smaller one, to the smallest node around it. Edges never grow in number,
    the rounds grow with the logarithm of the longest chain, and every
    aggregation has a partial step, so a hub's edges don't meet in one task.
    Joins always shuffle: Spark underrates the size of generated edges, and
    would collect them in the driver to broadcast them.
    Rounds are checkpointed to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.filter("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = _content(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Each edge (larger, smaller) hangs the larger end below the smallest node around the smaller end.
        large = (edges.join(lowest.withColumnRenamed("a", "b").hint("merge"), "b").select("a", F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest.hint("merge"), "a")
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").filter("a != b").distinct())
        edges = small.checkpoint()
        now = _content(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
