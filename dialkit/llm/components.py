"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node in its
neighbourhood; a small-star step does so for the node and its smaller neighbours.
Both keep the components.  Once neither changes the links, every node hangs
directly on the smallest node of its component.  Neighbourhoods are only ever reduced
to their minimum, so a node with millions of links needs no memory for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialkit.llm.tables import Workspace


def _star(links: DataFrame, centre: str, other: str) -> DataFrame:
    """Links of each ``other`` node to the smallest node around its ``centre``."""
    least = links.groupBy(centre).agg(F.least(F.min(other), F.col(centre)).alias("least"))
    return links.join(least, centre)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _star(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` hold the larger node in ``a``."""
    joined = _star(links, "a", "b")
    hung = F.explode(F.array(F.col("a"), F.col("b"))).alias("n")
    return joined.select(hung, "least").where("n != least").select(F.col("n").alias("a"), F.col("least").alias("b"))


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger node has one link, to a node that is the larger one in none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node with a link; ``component`` is its smallest node.

    ``links`` has two bigint columns ``a`` and ``b``.  Null ends, self-links and
    repeats are ignored; no links give an empty result.
    """
    links = work.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a != b").distinct())
    while not _all_stars(links):
        links = work.keep(_small_star(_large_star(links).distinct()).distinct())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
