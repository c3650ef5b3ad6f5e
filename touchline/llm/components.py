"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.sampling import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For links between `high` and `low` (longs), each linked `node` and the smallest node it reaches, `component`.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours. Each step is an aggregation and a
    join, and the number of steps grows with the logarithm of the longest path. The
    smallest node of a component has no row of its own. Null ends and self-links are
    ignored, repeated links count once.
    """
    links = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    links = stored(links.where("high != low").distinct(), "links")
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.union(links.select("low", "high")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        larger = both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("root").alias("low"))
        larger = larger.distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(smallest, "high").where("low != root").select("low", "root")
        links = stored(smaller.union(smallest).toDF("high", "low").distinct(), "links")
        before, now = now, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
