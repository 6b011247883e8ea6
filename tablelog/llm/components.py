"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelog.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each id in ``links`` (a, b): (id, component).

    Each turn hangs all neighbours of an id on the smallest of them, first the
    larger ones, then the smaller ones, until the links form stars.  The number
    of turns grows with the logarithm of the longest path.
    """
    edges = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.filter("a != b").distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        down = edges.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(down.union(low.select("a", "low")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
