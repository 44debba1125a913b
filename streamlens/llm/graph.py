"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the ends of links ``a``-``b``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, and then
    its smaller ones, to the smallest node it knows. Each round halves long chains and keeps at
    most one link per node and round, so the link table never grows.
    """
    edges = written(_downward(links.select("a", "b")), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _downward(larger)
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(_downward(smaller.union(smallest)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``; no loops."""
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct().toDF("a", "b")
    )
