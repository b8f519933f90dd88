"""Connected components of a link table, wholly on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.storage import stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link; a component is its smallest node.

    Alternates large-star and small-star steps: every node passes its smallest
    neighbour to its larger ones, then to its smaller ones, until the edges are
    stars around the smallest nodes.  The number of rounds grows with the logarithm
    of a component's diameter, a round shuffles each edge twice, and its result is
    stored, so plans stay short and no links reach the Spark driver.  Self-links,
    repeated links and links with a null end add nothing.  The joins are merge joins, since
    a broadcast one gathers a table of nodes in the Spark driver in every round.
    """
    a, b = F.col(left), F.col(right)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = _checksum(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
