"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.buffers import stored


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Every node with the least of itself and its neighbours, combined before the shuffle."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until nothing changes:
    first every larger neighbour of a node is linked to the node's least neighbour, then
    a node and its smaller neighbours are. No component is ever gathered in one place,
    and the number of rounds grows with the logarithm of the longest chain. Each round
    is stored, so a lost executor costs no more than the round under way.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbours(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = (large.join(_least_neighbours(large), "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
