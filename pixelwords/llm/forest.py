"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Trees, their depth, and the leaves (of all trees together) that a query looks into. The defaults
#: keep recall above 0.9 even for vectors without any clusters; clustered vectors need far fewer leaves.
TREES, DEPTH, PROBES = 4, 6, 64

#: Vectors that the trees are fitted on, and rows of one leaf compared at a time.
SAMPLE, BLOCK = 20_000, 20_000


class Forest:
    """Complete binary trees; each node splits by a direction between two sample vectors at their median."""

    def __init__(self, sample: np.ndarray, ids: list[int], k: int, trees: int = TREES, depth: int = DEPTH, seed: int = 0):
        draw, self.depth = np.random.default_rng(seed), depth
        self.nodes, width = 2**depth - 1, sample.shape[1]
        self.directions = draw.normal(size=(trees, self.nodes, width)) / np.sqrt(width)
        self.cuts = np.zeros((trees, self.nodes))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(self.nodes):
                here = members.pop(node)
                if len(here) > 1:
                    a, b = sample[draw.choice(here, 2, replace=False)]
                    if (a != b).any():
                        self.directions[tree, node] = (a - b) / np.linalg.norm(a - b)
                    along = sample[here] @ self.directions[tree, node]
                    self.cuts[tree, node] = np.median(along)
                else:
                    along = sample[here] @ self.directions[tree, node]
                right = along > self.cuts[tree, node]
                members[2 * node + 1], members[2 * node + 2] = here[~right], here[right]
        # Of each leaf, as many sample rows as tell whether it holds k rows besides the query.
        self.k, self.known = k, [set() for _ in range(trees * (self.nodes + 1))]
        for i, own in zip(ids, self.leaves(sample).tolist()):
            for leaf in own:
                if len(self.known[leaf]) <= k:
                    self.known[leaf].add(i)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        found = []
        for tree in range(len(self.cuts)):
            node = np.zeros(len(vectors), int)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", vectors, self.directions[tree, node])
                node = 2 * node + 1 + (along > self.cuts[tree, node])
            found.append(node - self.nodes + tree * (self.nodes + 1))
        return np.stack(found, axis=1)

    def probe(self, vector: np.ndarray, own_id: int, probes: int = PROBES) -> list[int]:
        """The most promising leaves, from one queue for all trees; more than ``probes`` while they hold under k other rows.

        The queue is ordered by how far the query is on the wrong side of any split on the way.
        """
        margins = self.directions @ vector - self.cuts
        queue, found = [(0.0, tree, 0) for tree in range(len(margins))], []
        others: set[int] = set()
        while queue and (len(found) < probes or len(others) < self.k):
            far, tree, node = heapq.heappop(queue)
            while node < self.nodes:
                margin = margins[tree, node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append(node - self.nodes + tree * (self.nodes + 1))
            if len(others) < self.k:
                others |= self.known[found[-1]] - {own_id}
        return found


def nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """``(query, id, cosine)`` of each query's k nearest rows other than itself; ties go to the smaller id.

    A matrix product finds the candidates; those that can be among the first k are
    scored again pair by pair, so equal vectors get equal scores.
    """
    found = []
    lengths, own = np.sqrt((vectors * vectors).sum(1)), np.sqrt((queries * queries).sum(1))
    for start in range(0, len(queries), 256):
        rough = (queries[start : start + 256] @ vectors.T) / lengths / own[start : start + 256, None]
        rough[query_ids[start : start + 256, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -2.0)
        for i, row in enumerate(rough):
            near = np.flatnonzero(row >= max(least[i], -2.0) - 1e-12)
            exact = (vectors[near] * queries[start + i]).sum(1) / (lengths[near] * own[start + i])
            for j in np.lexsort((ids[near], -exact))[:k]:
                found.append((int(query_ids[start + i]), int(ids[near][j]), float(exact[j])))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def search_nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, trees: int = TREES, depth: int = DEPTH, probes: int = PROBES
) -> DataFrame:
    """The k nearest other rows found for each query row of ``vectors`` (``vec_id``, ``embedding``), by cosine.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The trees are fitted on a bounded
    sample; every row is in the index. Each row goes to its leaf in every tree, each query
    to its most promising leaves, and all rows of those leaves are compared exactly.
    Large leaves, and leaves that many queries want, are compared in blocks.

    Vectors that are null, empty, zero or hold null or non-finite components take no
    part, nor do rows without an id or of another length than most. Rows that share
    an id count as one neighbour.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "forest")
    values = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), values.alias("values"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & F.exists("values", lambda x: x != 0) & ~F.exists("values", bad))
    rows = rows.withColumn("size", F.size("values"))
    usual = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.col("size") == usual["size"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "values").toArrow()
    ids, sample = sample["id"].to_pylist(), np.array(sample["values"].to_pylist())
    scale = np.abs(sample).max(axis=1, keepdims=True)
    sample = sample / scale
    forest = spark.sparkContext.broadcast(
        Forest(sample / np.linalg.norm(sample, axis=1, keepdims=True), ids, k, trees, depth)
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                if not part.num_rows:
                    continue
                ids, asks = part["id"].to_pylist(), part["asks"].to_pylist()
                found = np.array(part["values"].to_pylist())
                unit = found / np.abs(found).max(axis=1, keepdims=True)  # keeps very large and small ones in range
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                out = [(leaf, False, i, v.tobytes()) for i, v, own in zip(ids, found, forest.value.leaves(unit)) for leaf in own.tolist()]
                for i, v, u, ask in zip(ids, found, unit, asks):
                    if ask:
                        out += [(leaf, True, i, v.tobytes()) for leaf in forest.value.probe(u, i, probes)]
                types = [pa.int32(), pa.bool_(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)], ["leaf", "asks", "id", "vector"]
                )

    placed = save_stage(
        rows.select("id", "values", F.coalesce("asks", F.lit(False)).alias("asks")).mapInArrow(
            place, "leaf int, asks boolean, id long, vector binary"
        ),
        f"{folder}/leaves",
    )
    # As many rows as there are leaves: how many blocks of rows and of queries each leaf has.
    blocks = lambda asks: F.ceil(F.count(F.when(F.col("asks") == asks, 1)) / BLOCK).cast("int")
    sizes = placed.groupBy("leaf").agg(blocks(False).alias("row_blocks"), blocks(True).alias("ask_blocks"))
    placed = placed.join(sizes.filter("row_blocks > 0 and ask_blocks > 0"), "leaf")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    kept = placed.filter(~F.col("asks")).withColumn("a", own("row_blocks")).withColumn("b", every("ask_blocks"))
    asked = placed.filter("asks").withColumn("b", own("ask_blocks")).withColumn("a", every("row_blocks"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = nearest(
                right["id"].to_numpy(), _matrix(right["vector"]), left["id"].to_numpy(), _matrix(left["vector"]), k
            )
        columns = list(zip(*found)) or [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    key = ["leaf", "a", "b"]
    columns = [*key, "id", "vector"]
    kept, asked = kept.select(columns), asked.select(columns).toDF(*columns)  # toDF: columns of its own
    pairs = kept.groupBy(*key).cogroup(asked.groupBy(*key))
    pairs = pairs.applyInArrow(compare, "query_id long, vec_id long, score double")
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
