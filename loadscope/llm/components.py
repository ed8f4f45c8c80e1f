"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it can reach.

    In turn, every node hands its larger and then its smaller neighbours to
    the smallest one it knows, until each component is a star around its
    smallest node. No step holds the neighbours of a node together: they are
    reduced to a minimum and then joined, which Spark can split for hubs. The
    links never grow in number.

    Links from a node to itself and repeated links change nothing; an empty
    table has no components. Returns node and component.
    """
    stars = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u != v").distinct(),
        "links",
    )
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    before = None
    now = state(stars)
    while now != before:
        both = stars.union(stars.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.where("m < u").select("u", F.col("m").alias("v")))
            .distinct()
        )
        large = materialize(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
        stars = materialize(small, "links")
        before, now = now, state(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct()
    )
