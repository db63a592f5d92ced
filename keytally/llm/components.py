"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.files import checkpointed


def _linked_to_least(links: DataFrame) -> DataFrame:
    """For every node ``a``, its links ``b`` and ``least``, the smallest of ``a`` and all ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    return _linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = _linked_to_least(down)
    return (stars.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(stars.select("a", F.col("least").alias("b"))).where("a > b"))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` that isn't the smallest of its component.

    Links are drawn towards the smallest node until nothing changes, in a few
    rounds even for long chains. Each round's links replace the last in the
    shared folder; no round holds more links than the first.
    """
    links, before = checkpointed(links.where("a != b").distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, before = checkpointed(_small_star(_large_star(links).distinct()).distinct()), state
