"""Connected components of a large graph by alternating star steps.

Every round first links each node's larger neighbours to the smallest node it
knows (large star), then links its smaller neighbours to that node (small
star).  Both steps keep the components and pull every node towards the
smallest one, so long chains fold up in a number of rounds that grows with the
logarithm of their length.  The loop ends when a round changes no edge.  A
node with very many neighbours only meets its own minimum, found by a
partially aggregated group-by, never its neighbours in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import adopt_checkpoint_setting


def _with_smallest(edges: DataFrame) -> DataFrame:
    """u, v and m, the smallest of u and all its v."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (_with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
             .distinct())
    small = _with_smallest(large)
    return (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """node, label for every node of ``edges`` (src, dst: comparable, equal
    types): label is the smallest node of its component.

    Direction, repeats, self-links and links with a null end do not matter; a
    node that has only those is not returned.  Rounds are checkpointed, so a
    lost executor costs one round at most.
    """
    adopt_checkpoint_setting(edges.sparkSession)
    links = (edges.where("src != dst")
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .distinct().checkpoint())
    before = _state(links)
    while before[0]:
        links = _round(links).checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    return (links.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()))
