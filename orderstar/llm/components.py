"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import stored


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour. Stored, so that a join on a node with very
    many links reads two plain shuffles, which Spark can split."""
    return stored(links.groupBy("a").agg(F.min("b").alias("least")), "smallest-neighbours")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node but
    the roots themselves, from links (a, b) in any direction.

    Alternates two steps until nothing changes, a number of times that grows with
    the logarithm of the longest path: larger neighbours of a node move to its
    smallest neighbour, then smaller ones do."""
    current = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    state = _state(current)
    while state[0]:
        both = current.union(current.select("b", "a"))
        larger = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = stored(larger.distinct(), "links")
        moved = larger.join(_smallest(larger), "a")
        smaller = moved.select("a", "least").union(moved.where("b <> least").select("b", "least")).toDF("a", "b")
        current = stored(smaller.distinct(), "links")
        before, state = state, _state(current)
        if state == before:
            break
    return current.toDF("node", "root")
