"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_analytics.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two bigint columns, ``a`` and ``b``; direction, repeats,
    self-links and nulls do not matter. Returns ``node, root``, one row per
    linked node other than the roots themselves.

    Alternates two steps until nothing moves: each node's larger neighbours are
    linked to its smallest one, then its smaller neighbours are. Both keep the
    components and never make more edges than there were, and the graph becomes
    a star around each smallest node after a logarithmic number of passes, long
    chains included.
    """
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    state = _state(links)
    while True:
        links = written(_link_smaller(_link_larger(links)), "links")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the edge set that shows whether a pass changed it."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()
