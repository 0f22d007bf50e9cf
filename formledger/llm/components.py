"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.llm.tables import stored

#: A graph of at most so many links (about 3 MB) is one partition: its rounds need no shuffle.
SMALL_GRAPH = 200_000


def connected_components(links: DataFrame, small: int = SMALL_GRAPH) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest node that links reach.

    Each round hangs the neighbours of every node onto the smallest of them, first the
    larger neighbours, then the smaller ones, until each node hangs on its component's
    smallest. That takes about as many rounds as the logarithm of the longest chain."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now

        def gathered(df: DataFrame, few: bool = now[0] <= small) -> DataFrame:
            return df.coalesce(1) if few else df

        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = gathered(edges).select(F.inline(ends))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(gathered(smaller.unionByName(least.select("a", F.col("least").alias("b")))).distinct(), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
