"""Connected groups of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage


def _hook_larger(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or to itself)."""
    both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = both.join(lowest, "node").filter(F.col("other") > F.col("node"))
    return joined.select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))


def _hook_smaller(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = pairs.join(lowest, "high").filter(F.col("low") > F.col("lowest"))
    moved = moved.select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """``(node, group, size)`` for every node of ``edges`` (columns ``a``, ``b``) that has another neighbour.

    ``group`` is the smallest node of the connected group. Every round replaces
    the edges by stars around smaller nodes, first for each node's larger
    neighbours and then for its smaller ones, which keeps the groups and shortens
    every path. The loop ends when a round changes no edge: then each node is
    linked to the smallest node of its group alone. The number of rounds grows
    with the logarithm of the longest path, so no limit is set. Each round is
    written to the shared folder, which cuts the lineage.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "groups")
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    pairs = save_stage(pairs.distinct(), f"{folder}/0")
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    before, turn = pairs.agg(mark).first()[0], 0
    while before[0]:
        turn += 1
        pairs = save_stage(_hook_smaller(_hook_larger(pairs)), f"{folder}/{turn}")
        after = pairs.agg(mark).first()[0]
        if after == before:
            break
        before = after
    roots = pairs.groupBy("low").agg((F.count(F.lit(1)) + 1).alias("size"))
    members = pairs.join(roots, "low").select(F.col("high").alias("node"), F.col("low").alias("group"), "size")
    return members.unionByName(roots.select(F.col("low").alias("node"), F.col("low").alias("group"), "size"))
