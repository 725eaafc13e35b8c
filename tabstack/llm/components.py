"""Connected components of an edge table, computed in Spark without collecting any node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.sources.sinks import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, itself included.

    It is written before the join that uses it, so Spark knows its size: it broadcasts a small
    one, and splits the partitions of a node with very many neighbours otherwise.
    """
    return materialize(edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "component-minima")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = both.join(_smallest(both), "u").where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    minima = _smallest(down)
    linked = down.join(minima, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(minima.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one type: the linked nodes).

    ``component`` is the smallest node that can be reached. Large and small stars alternate
    until every node hangs on its component's smallest one, which takes a number of steps
    that grows with the logarithm of the longest path. Each step is written to the shared
    checkpoint folder. Links of a node to itself and repeated links change nothing; links
    with a null end are ignored; an empty table gives an empty result.
    """
    first, second = edges.columns[:2]
    named = edges.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u <> v").distinct()
    now, state = materialize(named, "component-links"), None
    while True:
        reached = now.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
        if reached.n == 0 or reached == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        now, state = materialize(_small_star(_large_star(now)), "component-links"), reached
