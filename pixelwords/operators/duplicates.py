"""Near-duplicate images: vectors that point in almost the same direction.

Cosine similarity s of two vectors is turned into a distance: on unit vectors
the squared Euclidean distance is 2 - 2s, so "cosine at least s" is "within
radius sqrt(2 - 2s)".
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.operators.graph import connected_groups
from pixelwords.operators.neighbors import pairs_within_radius
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Approximate search: hash tables, random lines per table, and the width of a step on a line.
TABLES = 24
HASHES = 6
WIDTH = 1.0


def unit_vectors(vectors: DataFrame, features: str = "features") -> DataFrame:
    """Vectors scaled to unit length; zero vectors have no direction and are left out."""
    norm = F.sqrt(F.aggregate(features, F.lit(0.0), lambda acc, v: acc + v * v))
    staged = vectors.withColumn("_norm", norm).filter(F.col("_norm") > 0)
    # The guard stays inside the expression: Spark may evaluate later filters before this one.
    scaled = F.when(F.col("_norm") > 0, F.transform(features, lambda v: v / F.col("_norm"))).otherwise(F.col(features))
    return staged.withColumn(features, scaled).drop("_norm")


def near_duplicate_groups(vectors: DataFrame, cosine: float, key: str = "image") -> DataFrame:
    """``(image, grp, size)`` for every image linked to another by cosine >= ``cosine``.

    Exact: a blocked radius join that keeps a spanning forest of each block
    pair's links, then connected groups; ``grp`` is the group's smallest id.
    """
    links = pairs_within_radius(unit_vectors(vectors), 2.0 - 2.0 * cosine, key=key, forest=True)
    groups = connected_groups(links.select(F.col("left").alias("a"), F.col("right").alias("b")))
    return groups.select(F.col("node").alias(key), F.col("group").alias("grp"), "size")


def candidate_pairs(
    unit: DataFrame, tables: int = TABLES, hashes: int = HASHES, width: float = WIDTH, seed: int = 1234, key: str = "image"
) -> DataFrame:
    """``(image_a, image_b)``, image_a < image_b: pairs of unit vectors that share a bucket in one of ``tables``.

    A bucket is a place on ``hashes`` random lines, each cut into steps of ``width``:
    close vectors mostly fall into the same steps, distant ones rarely do so on
    every line. Only bucket keys are shuffled, not vectors.
    """

    @F.pandas_udf("array<binary>")
    def buckets(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        rows, draw = np.stack(features.to_numpy()), np.random.default_rng(seed)
        lines, starts = draw.normal(size=(rows.shape[1], tables * hashes)), draw.random(tables * hashes)
        places = np.floor(rows @ lines / width + starts).astype("<i2").reshape(len(rows), tables, hashes)
        return pd.Series([[place.tobytes() for place in row] for row in places])

    keyed = unit.select(F.col(key).alias("image"), F.posexplode(buckets("features")).alias("table", "bucket"))
    left, right = (keyed.withColumnRenamed("image", f"image_{side}") for side in "ab")
    pairs = left.join(right, ["table", "bucket"]).filter(F.col("image_a") < F.col("image_b"))
    return pairs.select("image_a", "image_b").distinct()


def approx_near_duplicate_pairs(
    vectors: DataFrame,
    cosine: float,
    tables: int = TABLES,
    hashes: int = HASHES,
    width: float = WIDTH,
    seed: int = 1234,
    key: str = "image",
) -> DataFrame:
    """``(image_a, image_b, cosine)``, image_a < image_b: most pairs with cosine >= ``cosine``.

    Only the :func:`candidate_pairs` are compared, and every returned pair has
    its exact cosine checked. With the default settings, 99% of pairs at cosine
    0.95 are candidates, and more of the closer ones.
    """
    folder = new_run_dir(vectors.sparkSession, "pairs")
    unit = save_stage(unit_vectors(vectors).select(F.col(key).alias("image"), "features"), f"{folder}/unit")
    pairs = candidate_pairs(unit, tables, hashes, width, seed)
    for side in "ab":
        pairs = pairs.join(unit.select(F.col("image").alias(f"image_{side}"), F.col("features").alias(side)), f"image_{side}")
    dot = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)
    return pairs.select("image_a", "image_b", dot.alias("cosine")).filter(F.col("cosine") >= cosine)
