"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.plans.outputs import write_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``links`` (a, b: long).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each round
    works on links only, shuffles them by node, and is written below ``folder``,
    so that a lost executor costs one round. Nodes without a link to another
    node are not returned.
    """
    stars = write_table(_ordered(links.select("a", "b")), f"{folder}/links")
    before, round_number = None, 0
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before, round_number = state, round_number + 1
        stars = write_table(_small_star(_large_star(stars)), f"{folder}/round-{round_number}")
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node a to its smaller node b."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("smallest"))
    larger = both.where("b > a").join(smallest, "a")
    return _ordered(larger.select(F.col("b").alias("a"), F.least("smallest", "a").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    smaller = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return _ordered(smaller.union(smallest.select("a", F.col("smallest").alias("b"))))
