"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node reachable; a component's smallest node has a row
    too. NULL ends and links of a node with itself are ignored.

    Each round points every node's larger neighbours, then its smaller ones, at the
    smallest node it knows, which at least halves long chains. Rounds end when the
    links no longer change; each is written to the shared folder. Minima are combined
    before the shuffle and skewed joins can be split, so a node may have any number of
    links.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links")
    before = _checksum(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        outward = (both.join(lowest, "node").where("other > node and other > low")
                   .select(F.col("other").alias("high"), "low").distinct())
        lowest = outward.groupBy("high").agg(F.min("low").alias("lowest"))
        inward = (outward.join(lowest, "high")
                  .select(F.explode(F.array(F.struct("high", F.col("lowest").alias("low")),
                                            F.struct(F.col("low").alias("high"), F.col("lowest").alias("low"))))
                          .alias("edge"))
                  .select("edge.*").where("high > low").distinct())
        edges = stored(inward, "links")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _checksum(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes."""
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
