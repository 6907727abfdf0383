"""Connected components of a graph of any size, by alternating star operations.

Every node is linked to the smallest node it can see, first for its larger
neighbours and then for the smaller ones, until each component is a star
around its smallest node. Each step is an aggregate and a join; a node with
very many neighbours is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.sources.sinks import cut_lineage


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For rows (u, v): v linked to the smallest node among u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the links ``u``, ``v``.

    Repeated links, both directions and links of a node to itself do no harm;
    nodes without a link to another node are not returned.
    """
    def tidy(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = cut_lineage(df.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    stars, state = tidy(edges)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u != v").distinct()
        smaller = _to_smallest(larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
        linked = smaller.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars, now = tidy(linked.select("e.*"))
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = now
