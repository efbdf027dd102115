"""Settings of the partitioned neighbour search, scored by cross-validation in one search.

For every number of cells on the grid, each query visits its nearest cells, up to the
largest number of probes. Every neighbour found is noted with the rank of its cell, so
the result for fewer probes is a part of the same table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelwords.functions.columns import seeded_hash
from pixelwords.functions.kernels import nearest_k_rows, stack_vectors
from pixelwords.operators import evaluation as ev
from pixelwords.operators.neighbors import BLOCK_ROWS, _local_top_k, _pair_schema


def grid_neighbors(
    train: DataFrame, cells: tuple[int, ...], probes: int, k: int, seed: str = "pivots", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``cells``, ``probe``, ``query``, ``neighbor``, ``distance``, ``neighbor_label`` for every number of cells.

    ``train`` has ``image``, ``label``, ``features`` and ``fold``; neighbours come from other folds. ``probe`` is 1 for a
    neighbour in the query's nearest cell, 2 for one in the second nearest, and so on. Per probe the ``k`` nearest
    are kept. The first pivots of the largest number of cells serve the smaller numbers.
    """
    first = train.orderBy(seeded_hash(seed, "image"), "image").select("features").limit(max(cells)).collect()
    pivots = stack_vectors([r[0] for r in first])
    blocks = max(1, math.ceil(train.count() / block_rows))

    def place(most: int):
        def run(frames):
            for rows in frames:
                if rows.empty:
                    continue
                x, parts = stack_vectors(rows["_v"].tolist(), pivots.shape[1]), []
                for n in cells:
                    order = nearest_k_rows(x, pivots[:n], min(most, n, len(pivots)))
                    for probe in range(order.shape[1]):
                        parts.append(rows.assign(cells=n, cell=order[:, probe], probe=probe + 1))
                yield pd.concat(parts)

        return run

    base = train.select("image", "label", F.col("fold").cast("string").alias("_g"), F.col("features").alias("_v"))
    placed = T.StructType([*base.schema.fields, *(T.StructField(c, T.IntegerType()) for c in ("cells", "cell", "probe"))])
    dealt = F.pmod(F.xxhash64("image"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Each block of a cell's queries meets each block of its images in a group of its own.
    asked = base.mapInPandas(place(probes), placed).select(
        "cells", "cell", "probe", F.col("image").alias("query"), F.col("_v").alias("_qv"), F.col("_g").alias("_qg"), dealt.alias("qb"), every.alias("cb")
    )
    stored = base.mapInPandas(place(1), placed).select(
        "cells", "cell", F.col("image").alias("neighbor"), F.col("label").alias("neighbor_label"), F.col("_v").alias("_cv"),
        F.col("_g").alias("_cg"), dealt.alias("cb"), every.alias("qb"),
    )
    pairs = _pair_schema([T.StructField("neighbor_label", T.StringType())])
    nearest = _local_top_k(k, True, ["neighbor_label"], pairs)

    def compare(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = nearest(left, right)
        probe = dict(zip(left["query"], left["probe"]))
        return found.assign(cells=np.int32(key[0]), probe=found["query"].map(probe).astype("int32"))

    keys = ["cells", "cell", "qb", "cb"]
    result = T.StructType([*pairs.fields, *(T.StructField(c, T.IntegerType()) for c in ("cells", "probe"))])
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compare, result).drop("rank")


def score_search(train: DataFrame, cells: tuple[int, ...], probes: tuple[int, ...], k: int) -> DataFrame:
    """``cells``, ``probes``, ``mean_f1``, ``chosen``: the weighted F1 of a vote of ``k``, averaged over folds.

    Most votes win, ties go to the smaller class name; distance ties to the smaller image. The
    best score is chosen, of equal ones that with the fewest cells and probes.
    """
    grid = F.explode(F.array(*[F.lit(p) for p in probes])).alias("probes")
    found = grid_neighbors(train, cells, max(probes), k).select("*", grid).filter("probe <= probes")
    setting = ["cells", "probes", "query"]
    order = Window.partitionBy(*setting).orderBy("distance", "neighbor")
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    votes = found.groupBy(*setting, F.col("neighbor_label").alias("prediction")).agg(F.count(F.lit(1)).alias("votes"))
    won = votes.groupBy(*setting).agg(F.min(F.struct(-F.col("votes"), "prediction")).alias("won"))
    truth = train.select(F.col("image").alias("query"), "label", "fold")
    truth = truth.select("*", F.explode(F.array(*[F.lit(n) for n in cells])).alias("cells")).select("*", grid)
    scored = truth.join(won.select(*setting, "won.prediction"), setting, "left")
    folds = ev.weighted_f1(scored, by=["cells", "probes", "fold"])
    scores = folds.groupBy("cells", "probes").agg(F.avg("weighted_f1").alias("mean_f1"))
    # One row for each point of the grid; scores equal up to rounding noise tie.
    best = Window.orderBy(F.round("mean_f1", 12).desc(), "cells", "probes")
    return scores.withColumn("chosen", F.row_number().over(best) == 1)
