"""Connected components of a link table, as repeated joins and groupings.

Rounds alternate two steps. In the large step every node hands its larger neighbours
to the smallest node it knows; in the small step it hands over its smaller ones. Links
never grow in number, and long chains shrink by a factor each round, until every node
links straight to the smallest of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiwatch.llm.common import stored


def _large_step(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(low, "a").where("b > a").select(F.col("low").alias("a"), "b")
            .where("a < b").distinct())


def _small_step(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("n"), F.least("a", "b").alias("m"))
    low = down.groupBy("n").agg(F.min("m").alias("low"))
    joined = down.join(low, "n")
    return (joined.where("m > low").select(F.col("low").alias("a"), F.col("m").alias("b"))
            .unionAll(low.select(F.col("low").alias("a"), F.col("n").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node."""
    links = stored(links, "links")
    while True:
        after = stored(_small_step(_large_step(links)), "links")
        # settled once each larger node has one link and no smaller end is itself a larger one
        loose = after.groupBy("b").count().where("count > 1").select("b").unionAll(
            after.join(after.select(F.col("b").alias("a")), "a", "left_semi").select("b"))
        links = after
        if loose.isEmpty():
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
