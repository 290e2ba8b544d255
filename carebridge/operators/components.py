"""Connected components of a link graph.

Each round first links every node's larger neighbours to its smallest one, then every node and its smaller neighbours
to the smallest of them (the alternating star operations of Kiveris et al., 2014). Long chains fold up in a few
rounds, and a node with very many neighbours needs no task of its own: minima are combined before the shuffle, and the
joins can be split. The loop ends when a round changes nothing; the driver sees one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebridge.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"),
                                                                             F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").unionByName(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has columns ``a`` and ``b`` (comparable node ids); returns (node, label) where label is the smallest
    node of the node's component."""
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, seen = links.where(F.col("a") != F.col("b")), None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("label")))
