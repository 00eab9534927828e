"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.tables import written


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; aggregated before the shuffle."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every linked id.

    ``links`` has the columns ``a`` and ``b``; repeated links, both directions
    and self links are fine, and no links give no rows.  Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every node hangs on its component's
    smallest; hubs are aggregated map-side and their joins can be split.
    """
    edge = F.col("a") != F.col("b")
    links = written(links.filter(edge).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = written(large.filter("u != v").distinct(), "large-star")
        lowest = _lowest(large)
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(lowest.select("u", F.col("m").alias("v"))).filter("u != v").distinct()
        links = written(small, "small-star")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(tops)
