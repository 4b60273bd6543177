"""Connected components of a large graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b`` long) with the smallest node it can reach.

    Returns ``node``, ``component``; self-loops and repeated edges are harmless, and rows with a
    null end are ignored.  Each round links the neighbours of a node to the smallest of them, so
    long chains fold up in a logarithmic number of rounds.  All state stays in data frames,
    checkpointed to the shared folder after each round; the driver sees one count and one checksum.
    """
    shared_root(edges.sparkSession)
    nodes = edges.where("a is not null and b is not null")
    nodes = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = _pairs(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("a <> b"))
    links, before = links.checkpoint(), None
    while (now := _state(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    return nodes.join(links.select(F.col("hi").alias("node"), "lo"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component")
    )


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("hi <> lo").distinct()


def _state(links: DataFrame) -> tuple:
    mix = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mix)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).unionByName(
        links.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("lo"), F.least("node", "least").alias("least"))
    return _pairs(links.join(least, "lo").select("hi", F.col("least").alias("lo")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    around = links.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return _pairs(around.unionByName(least.select("hi", F.col("least").alias("lo"))))
