"""Connected components: every task shortens the links it has, and large-star and small-star steps join up the tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Parts into which the rows of one key are dealt, so that a key with very many is shared by several tasks.
PARTS = 64

#: Links that a task connects at a time.
TOGETHER = 1 << 20


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Left join of ``rows`` with the one row that ``table`` has for a key, however many ``rows`` share the key.

    Rows of a key are dealt into parts by a hash of column ``by``, and each part that
    occurs gets its own copy of the key's row.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)))
    table = rows.select(*keys, "_part").distinct().join(table, keys)
    return rows.join(table, [*keys, "_part"], "left").drop("_part")


def _with_lowest(edges: DataFrame) -> DataFrame:
    """``node``, ``other`` with the smallest neighbour of ``node`` as ``lowest``."""
    return join_spread(edges, edges.groupBy("node").agg(F.min("other").alias("lowest")), ["node"], "other")


def large_star(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node among it and its neighbours."""
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other"))
    both = both.unionByName(pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
    found = _with_lowest(both).filter(F.col("other") > F.col("node"))
    return found.select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))


def small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    found = _with_lowest(pairs.select(F.col("high").alias("node"), F.col("low").alias("other")))
    moved = found.filter(F.col("other") > F.col("lowest")).select(F.col("other").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(found.select(F.col("node").alias("high"), F.col("lowest").alias("low"))).distinct()


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that links ``a``-``b`` connect to a smaller one, and the smallest node that each reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    head = np.arange(len(nodes))
    while len(a):
        np.minimum.at(head, np.maximum(a, b), np.minimum(a, b))
        while (further := head[head]).tobytes() != head.tobytes():
            head = further
        a, b = head[a], head[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(head != np.arange(len(nodes)))
    return nodes[moved], nodes[head[moved]]


def _shortened(pairs: DataFrame) -> DataFrame:
    """Links that connect the same nodes as ``pairs``: in each task, every node with the smallest one it reaches there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def connected() -> pa.RecordBatch:
            high, low = smallest_reachable(*(np.concatenate([h[c].to_numpy() for h in held]) for c in ("high", "low")))
            return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= TOGETHER:
                yield connected()
                held, size = [], 0
        if size:
            yield connected()

    return pairs.mapInArrow(run, "high long, low long")


def _is_done(pairs: DataFrame) -> bool:
    """Whether every node is linked to one smaller node at most, and that one to none."""
    ends = pairs.select(F.col("high").alias("node"), F.lit(1).alias("up"))
    ends = ends.unionByName(pairs.select(F.col("low").alias("node"), F.lit(0).alias("up")))
    roles = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count(F.lit(1)).alias("n"))
    return not roles.agg(F.max((F.col("ups") > 0) & (F.col("n") > 1))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that ``links`` (``a``, ``b``, both long) connect to another.

    All steps keep the components and shorten every path, until each node hangs on
    the smallest node of its component alone. Rounds grow with the logarithm of the
    longest path over tasks, so there is no limit on them. Every round is saved,
    which cuts the lineage.
    """
    folder = new_run_dir(links.sparkSession, "components")
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs, turn = save_stage(_shortened(pairs), f"{folder}/0"), 0
    while not _is_done(pairs):
        turn += 1
        tasks = math.ceil(pairs.count() / TOGETHER)
        few = pairs.coalesce(tasks)
        # Links that meet in fewer tasks are shortened first, so that the steps after it have few for each node.
        # Links that one task can hold are complete after it and take no such steps.
        moved = few if turn == 1 or tasks == 1 else small_star(large_star(few)).coalesce(tasks)
        pairs = save_stage(_shortened(moved), f"{folder}/{turn}")
    found = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return found.unionByName(pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
