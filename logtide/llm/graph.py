"""Connected components of a large set of links, as rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and links
    of a node to itself don't matter, and a link with a null end is ignored.
    Returns ``node`` and ``component`` for every node that has a link.

    Each round hangs the neighbours of a node on the smallest of them, first
    the larger neighbours, then the smaller ones, until every component is a
    star around its smallest node. The number of rounds grows with the
    logarithm of the longest chain. Minima are partial aggregates and the
    joins can split a hot node, so no task holds all neighbours of one node.
    Links compress so well that Spark would take large tables of them for small
    ones and broadcast them; the joins are told to merge instead.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.join(lowest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        larger = cut_lineage(larger)
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest.hint("merge"), "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(smaller.union(lowest.select("u", "low")).distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
