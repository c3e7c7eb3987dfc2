"""Connected components of a graph of integer ids, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import write_table


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``a < b``.

    Both sides of the joins grow with the graph, so neither is broadcast.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = edges.join(least.hint("merge"), "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
    least = large.groupBy("b").agg(F.min("a").alias("low"))
    joined = large.join(least.hint("merge"), "b")
    return joined.select(F.explode(F.array(
        F.struct(F.col("low").alias("a"), F.col("a").alias("b")),
        F.struct(F.col("low").alias("a"), F.col("b").alias("b")),
    )).alias("e")).select("e.*").where("a < b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every id of ``edges`` (``a, b``, both long).

    ``component`` is the smallest id that can be reached. Every edge moves to the
    smallest neighbour of one of its ends until each component is a star around its
    smallest id, which takes a number of rounds that grows with the logarithm of its
    size. Each round is written to ``folder``; an id that has most of the edges is
    reduced by partial aggregation, and its joins can be split.
    """
    ends = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    table, before, round_ = write_table(ends, folder, "edges-0"), None, 0
    while True:
        seen = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before, round_ = seen, round_ + 1
        table = write_table(_stars(table), folder, f"edges-{round_}")
    stars = table.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(table.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
