"""Exact nearest images through an inverted index from visual words to images.

Weights are never negative, so an image that shares no word with a query is further
away the longer its vector is. Only two kinds of images can be among the k nearest:
those that share a word, which the index lists, and the k with the shortest vectors.

Common words are shared by most images, so queries and images meet in blocks of bounded
size. A block pair multiplies the weights of the words it shares and passes on only
each query's best images, never a row for every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries and images in a block, and shared words that are multiplied at a time.
BLOCK_ROWS, WORDS = 2048, 256

#: Share of the largest numbers by which rounding may change a distance.
_SLACK = 1e-9


def _word_slices(left: pa.Table, right: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights of the words that both tables have, as matrices of up to ``WORDS`` columns; a row for each vector."""
    sides = []
    for table in (left, right):
        lists = table["words"].combine_chunks()
        flat = lists.flatten()
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        sides.append((len(lists), rows, *(flat.field(c).to_numpy(zero_copy_only=False) for c in (0, 1))))
    shared = np.intersect1d(sides[0][2], sides[1][2])

    def matrix(side: tuple, words: np.ndarray) -> np.ndarray:
        n, rows, clusters, weights = side
        place = np.minimum(np.searchsorted(words, clusters), len(words) - 1)
        known = words[place] == clusters
        found = np.zeros((n, len(words)))
        found[rows[known], place[known]] = weights[known]
        return found

    return [tuple(matrix(s, shared[i : i + WORDS]) for s in sides) for i in range(0, len(shared), WORDS)]


def _products(best: int | None):
    """Products of one block of queries and one of images; with ``best``, of that many nearest images to each query."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = columns = np.zeros(0, np.int64)
        found = np.zeros(0)
        slices = _word_slices(left, right) if len(left) and len(right) else []
        if slices:
            products = sum(q @ c.T for q, c in slices)
            near = products > 0
            if best is not None and best < len(right):
                lengths = right["length"].to_numpy()
                away = np.where(near, lengths - 2 * products, np.inf)
                last = np.partition(away, best - 1, axis=1)[:, best - 1 : best]
                near &= away <= last + _SLACK * (lengths.max() + products.max())
            rows, columns = np.nonzero(near)
            # Summed again pair by pair, so that equal images have equal products.
            found = np.zeros(len(rows))
            for q, c in slices:
                for i in range(0, len(rows), 1 << 14):
                    found[i : i + (1 << 14)] += (q[rows[i : i + (1 << 14)]] * c[columns[i : i + (1 << 14)]]).sum(axis=1)
            if best is not None and len(rows):
                names = np.argsort(np.argsort(right["image"].to_numpy(), kind="stable"))
                order = np.lexsort((names[columns], right["length"].to_numpy()[columns] - 2 * found, rows))
                rank = np.arange(len(rows)) - np.searchsorted(rows, rows[order])
                order = order[rank < best]
                rows, columns, found = rows[order], columns[order], found[order]
        names = [table[c].combine_chunks().take(pa.array(i)) for table, c, i in ((left, "query", rows), (right, "image", columns))]
        return pa.Table.from_arrays([*names, pa.array(found)], ["query", "image", "product"])

    return run


def shared_word_products(
    queries: DataFrame, postings: DataFrame, lengths: DataFrame | None = None, best: int | None = None
) -> DataFrame:
    """``query``, ``image``, ``product``: the sum over shared words of both weights, for pairs where it isn't zero.

    ``queries`` has ``query``, ``cluster``, ``weight``; ``postings`` has ``image``, ``cluster``, ``weight``.
    With ``best`` at least that many of the nearest such images to each query are given, and not all others.
    """
    lengths = vector_lengths(postings) if lengths is None else lengths
    blocks = [max(1, math.ceil(n / BLOCK_ROWS)) for n in (queries.select("query").distinct().count(), lengths.count())]
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    words = F.collect_list(F.struct(F.col("cluster").cast("long").alias("cluster"), F.col("weight").cast("double").alias("weight"))).alias("words")
    left = queries.groupBy("query").agg(words).withColumn("_qb", dealt("query", blocks[0])).withColumn("_ib", each(blocks[1]))
    right = postings.groupBy("image").agg(words).join(lengths.select("image", "length"), "image")
    right = right.withColumn("_part", dealt("image", blocks[1])).withColumn("_asked", each(blocks[0]))
    pairs = left.groupBy("_qb", "_ib").cogroup(right.groupBy("_asked", "_part"))
    return pairs.applyInArrow(_products(best), "query string, image string, product double")


def vector_lengths(postings: DataFrame) -> DataFrame:
    """``image`` and ``length``, the sum of its squared weights."""
    return postings.groupBy("image").agg(F.sum(F.col("weight") * F.col("weight")).alias("length"))


def search_postings(queries: DataFrame, postings: DataFrame, k: int, lengths: DataFrame | None = None) -> DataFrame:
    """``query``, ``rank``, ``image``, ``distance``: the ``k`` images nearest to each query by squared distance.

    Ties go to the smaller image; an image is never its own neighbour. A query
    without words has no rows. Both tables hold non-negative weights in long form, one row for a word.
    With ``lengths`` (see :func:`vector_lengths`) given, ``postings`` needs only the words of the queries.
    """
    lengths = vector_lengths(postings) if lengths is None else lengths
    asked = queries.groupBy("query").agg(F.sum(F.col("weight") * F.col("weight")).alias("_length"))
    # One more than k, since a query may itself be among them.
    short = lengths.orderBy("length", "image").limit(k + 1)
    others = asked.select("query").join(F.broadcast(short.select("image"))).withColumn("product", F.lit(0.0))
    pairs = shared_word_products(queries, postings, lengths, k + 1).unionByName(others).filter("query != image")
    pairs = pairs.groupBy("query", "image").agg(F.max("product").alias("product"))
    pairs = pairs.join(lengths, "image").join(asked, "query")
    # Rounding may leave a tiny negative number for equal vectors.
    distance = F.greatest(F.lit(0.0), F.col("length") + F.col("_length") - 2 * F.col("product"))
    order = Window.partitionBy("query").orderBy("distance", "image")
    found = pairs.select("query", "image", distance.alias("distance")).withColumn("rank", F.row_number().over(order))
    return found.filter(F.col("rank") <= k).select("query", "rank", "image", "distance")
