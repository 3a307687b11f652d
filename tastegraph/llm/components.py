"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tastegraph.session import work_dir


def _written(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Least reachable node of every node that has a link.

    ``links`` has the columns ``a`` and ``b`` (any ordered type, not null); a link of a
    node with itself adds nothing. Returns ``node, component``, one row per node that has
    a link with another, ``component`` being the least node of its component. The two star
    steps alternate until the links stop changing, in a number of rounds that grows with
    the logarithm of the node count; nodes meet in minima and joins, never in one list.
    """
    folder = work_dir(links.sparkSession, "components")
    state = _written(links.where("a <> b")
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    seen, step = None, 0
    while True:
        mark = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen or not mark[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        seen, step = mark, step + 1
        state = _written(_small_star(_large_star(state)), f"{folder}/{step}")
