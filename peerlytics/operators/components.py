"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.session import materialize


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (the smallest node reachable) for every node of `links` (columns `a`, `b`, numbers or texts).

    Alternates "large star" and "small star" steps: each moves a node's links to its smallest
    neighbour, so a long chain halves per step and no node's links are gathered in one place. A
    step's result is checkpointed, so a lost executor costs one step. Without links the result is
    empty; null ends and links from a node to itself are left out.
    """
    proper = links.where("a != b")
    stars = materialize(_distinct(proper.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while (state := _fingerprint(stars)) != before:
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _distinct(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        stars = materialize(_distinct(small.unionByName(lowest.select("a", F.col("low").alias("b")))))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _distinct(links: DataFrame) -> DataFrame:
    return links.select("a", "b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
