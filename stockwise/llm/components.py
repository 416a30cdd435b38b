"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.session import materialize, staged


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself if it is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


@staged
def connected_components(links: DataFrame) -> DataFrame:
    """One row per node of ``links`` (a long, b long): node and component, its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Components
    turn into stars in a number of rounds that grows with the logarithm of their
    size. Each round's links are written out, which cuts lineage. Links with a null
    or equal ends are ignored.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = larger.join(_nearest(larger), "a")
        moved = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", F.col("low").alias("b")))
        stars = materialize(moved.where("a > b").distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(F.concat_ws(":", "a", "b")))).first()
        if now == state:
            break
        state = now
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
