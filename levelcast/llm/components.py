"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.session import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point every node's neighbours (the larger ones, or else the node and its
    smaller ones) to the smallest node among them all."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    around = both.join(least, "a")
    kept = around.where("b > a").select("b", "least") if larger else around.select("b", "least").union(
        least.select("a", "least"))
    return kept.where("b != least").toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (a, b): node, component.

    A component is named by its smallest node. Links are rewired to smaller
    nodes in turn (large-star and small-star) until they form stars; a hub's
    links are only ever joined with one row, never with each other.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        links = materialize(_stars(_stars(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
