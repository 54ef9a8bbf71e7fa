"""Connected components of a graph, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.materialize import checkpoint
from marquee.operators.skew import join_lookup


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs neighbours of every node on the smallest of them.

    With ``both_ways`` each larger neighbour is moved to the smallest neighbour (or the node itself),
    otherwise each smaller one and the node.
    """
    near = edges.select(F.col("high").alias("node"), F.col("low").alias("next"))
    if both_ways:
        near = near.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("next")))
    least = near.groupBy("node").agg(F.least(F.min("next"), F.min("node")).alias("least"), F.count("*").alias("members"))
    moved = join_lookup(near, least, ["node"], "members", near.count())
    if both_ways:
        moved = moved.where("next > node").select(F.col("next").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.explode(F.array("next", "node")).alias("high"), F.col("least").alias("low"))
    return checkpoint(moved.where("high > low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is linked with by a chain of any length.

    ``links`` has two columns of ids; NULLs and links of a node to itself are ignored, and nodes
    without a link are not returned. Neighbours are hung on their smallest one in turns (large-star and
    small-star), so the number of rounds grows with the logarithm of the longest chain, and no
    component is ever gathered in one task.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = checkpoint(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        edges = _to_least(_to_least(edges, both_ways=True), both_ways=False) if seen[0] else edges
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
