"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.session import Scratch


def connected_components(spark: SparkSession, links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """The smallest node each linked node can reach: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` of one sortable type; direction,
    repeats and self-links do not matter. Nodes without a link to another node
    are absent from the result. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest neighbour; the number of
    rounds grows with the logarithm of the longest path, and the loop ends when
    a round changes nothing. Neighbours are never gathered in one row: a hub's
    links stay separate rows.
    """
    current = scratch.save(_ordered(links.select("a", "b")).distinct(), f"{name}-0")
    before, turn = _digest(current), 0
    while True:
        turn += 1
        nxt = scratch.save(_small_star(_large_star(current)), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        current, after = nxt, _digest(nxt)
        if after == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        before = after


def _ordered(links: DataFrame) -> DataFrame:
    """Links between different nodes with the smaller node first."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among itself and its neighbours."""
    lowest = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
    larger = links.select(F.col("a").alias("node"), "b")
    joined = larger.join(lowest, "node", "left").select(F.coalesce("low", "node").alias("a"), "b")
    return joined.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low"))
    joined = links.join(lowest, "b")
    moved = joined.where("a <> low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(lowest.select(F.col("low").alias("a"), "b")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell whether a round changed anything."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
