"""Connected components of a table of links, found by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Join each node's neighbours to the smallest of them all instead.

    The large step moves the neighbours above a node, the small step the node
    and those below it. In turns, they lead every component to a star around
    its smallest node in a number of steps that grows with the logarithm of
    the component's size.
    """
    if large:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    if large:
        moved = links.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
    else:
        moved = links.join(least, "a").select(F.col("least").alias("a"), "b").unionAll(
            least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or linked with that one alone."""
    below = links.select(F.col("b").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
    above = links.select(F.col("a").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    return below.unionAll(above).groupBy("node").agg(
        (F.sum("below") + F.max("above")).alias("roles")).where("roles > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); a component is named by its smallest node."""
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(links):
        links = stored(_star(_star(links, True), False), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
