"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates two steps that point nodes at the smallest one near them: first
    the larger neighbours of each node, then the smaller ones. Both keep the
    components and end with a star around each smallest node after a number of
    rounds that grows with the logarithm of the longest path. The minimum of a
    node's neighbours is aggregated before it is joined back, so a node with
    very many neighbours needs no task of its own.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("u"), F.col("v"))).toDF("v", "near")
        least = both.groupBy("v").agg(F.least("v", F.min("near")).alias("m"))
        large = both.join(least, "v").where("near > v").select(F.col("near").alias("v"), F.col("m").alias("u"))
        large = large.where("v <> u").distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v").select(F.explode(F.array("u", "v")).alias("v"), F.col("m").alias("u"))
        edges = materialize(small.where("v <> u").distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(v, u))")).first()
        if state == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
                edges.select("u", "u").distinct())
        before = state
