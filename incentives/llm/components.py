"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incentives.sources.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has two columns of node ids.  Each round hangs the larger
    neighbours of a node, and then its smaller ones, under the smallest
    (Kiveris et al. 2014), until every node hangs under its component's
    smallest; a few rounds do.  Links of a node to itself and nulls are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("under")).where("node > under").distinct()
    links = materialize(links)
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "under").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select("node", F.col("under").alias("component")).unionByName(
                links.select(F.col("under").alias("node"), F.col("under").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("under").alias("node"), F.col("node").alias("under")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("under")).alias("lowest"))
        large = both.join(lowest, "node").where("under > node").select(F.col("under").alias("node"),
                                                                       F.col("lowest").alias("under"))
        lowest = large.groupBy("node").agg(F.min("under").alias("lowest"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "under")).alias("node"),
                                                  F.col("lowest").alias("under"))
        links = materialize(small.where("node > under").distinct())
