"""Connected components of a large graph, by alternating star contractions.

Each step joins every node to the smallest neighbour it knows, first among
larger neighbours, then among smaller ones, until only stars around the
smallest node of each component are left. The number of steps grows with the
logarithm of the graph, no step holds the neighbours of a node in one place,
and each result is checkpointed, so that lost executors cost one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller node ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``edges``.

    ``edges`` has two columns of one ordered type. Links to a node itself and
    repeated links are allowed; nodes without a link to another one don't
    appear in the result.
    """
    now = _canonical(edges.toDF("a", "b")).checkpoint()
    before, state = None, _state(now)
    while state != before:
        now = _canonical(_small_star(_canonical(_large_star(now)))).checkpoint()
        before, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
