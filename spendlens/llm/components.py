"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (columns ``a`` and ``b``) the smallest node it is connected with.

    Returns ``node`` and ``root``; nodes without an edge to another node do not appear. Each round
    links every node's larger neighbours, then its smaller ones, to the smallest of them, until the
    graph consists of stars. This takes about as many rounds as the logarithm of the longest path.
    Both steps take a minimum before they join, and stored tables let Spark split busy nodes.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "smallest")
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = stored(larger.distinct(), "links")
        smallest = stored(larger.groupBy("a").agg(F.min("b").alias("root")), "smallest")
        smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = stored(smaller.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
