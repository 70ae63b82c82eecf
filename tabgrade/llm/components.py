"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept in the shared checkpoint
    folder, so that later steps survive the loss of any executor."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the least node it knows."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the least of them.
    Expects each edge to lead from its larger node u to its smaller node v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of the component of each node that is not itself the
    least: columns ``node, component``. Takes any two columns of comparable
    ids; rows with a null, loops and repeated edges change nothing.

    Alternates large-star and small-star steps until the edges no longer
    change. Minima are taken before the shuffle, so a node with very many
    neighbours costs one row per task there, and the joins back to the edges
    are ordinary ones, which adaptive execution can split."""
    a, b = (F.col(c) for c in edges.columns)
    now = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum(F.hash("v", "u").cast("long"))).first()
        if seen == mark or seen[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark, now = seen, cut_lineage(_small_star(_large_star(now)))
