"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repforge.llm.storage import stage


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest member of its neighbourhood."""
    both = links.select(F.col("low").alias("u"), F.col("high").alias("v")).union(links.select("high", "low"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("m").alias("low"), F.col("v").alias("high")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = links.join(smallest, "high").where("low > m").select(F.col("m").alias("low"), F.col("low").alias("high"))
    return moved.union(smallest.select("m", "high")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of comparable ids).

    ``component`` is the smallest id that can be reached.  Links with a null
    end and links from a node to itself are ignored.  Alternates two
    re-linking steps until every component is a star around its smallest
    member, which takes about log(n) rounds; each round is a few shuffles of
    the links, and its result is written to the shared folder, so no part of
    the graph ever meets in one task or on the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stage(links.where(a != b).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
        links = stage(_small_star(_large_star(links)), "links")
