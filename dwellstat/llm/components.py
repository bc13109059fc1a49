"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.llm.text import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``left, right`` links; a component is named after its smallest node.

    Large-star steps link every larger neighbour of a node to the smallest node
    around it, small-star steps do so with the smaller neighbours and the node
    itself. Alternating them ends in stars around the smallest nodes after a
    number of steps that grows with the logarithm of the graph. The smallest
    neighbour comes from an aggregation that shrinks before its shuffle, so a
    node with very many links does not land in one task. Loops and repeated
    links change nothing; links with a null end are left out.
    """
    links = links.where("left != right").select(F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low"))
    links = cut(links.distinct())
    state = _checksum(links)
    while True:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        large = _star(both, F.col("other") > F.col("node"))
        small_input = large.select(F.greatest("node", "least").alias("node"), F.least("node", "least").alias("other"))
        stars = cut(_star(small_input, F.lit(True), link_node=True).where("node != least").distinct().toDF("high", "low"))
        links, before, state = stars, state, _checksum(stars)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()).toDF("node", "component")


def _star(pairs: DataFrame, moved, *, link_node: bool = False) -> DataFrame:
    """Links from the ``moved`` neighbours of each node, and with ``link_node`` the node, to the smallest node around it."""
    nearest = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    ends = pairs.where(moved).join(nearest, "node").select(F.col("other").alias("node"), "least")
    return (ends.union(nearest.select("node", "least")) if link_node else ends).distinct()


def _checksum(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first())
