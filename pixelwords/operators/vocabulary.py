"""Visual vocabulary: its size, k-means fitting, word assignment and fit quality.

A vocabulary is a table ``(cluster int, centroid array<double>)``. Up to ``MAX_WORDS``
words are shipped whole to every task that assigns words; a larger vocabulary is
shipped in slices of that size, one after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelwords.functions.kernels import WordCells, nearest_rows
from pixelwords.operators.kmeans import fit_centres

#: Words that a task holds at a time (64 MB at 128 values a word), and words from which most are ruled out by groups.
MAX_WORDS = 1 << 16
GROUPED_WORDS = 4096

#: Keypoints per visual word when the vocabulary size is derived from the data.
KEYPOINTS_PER_WORD = 10_000


def vocabulary_size(keypoints: DataFrame, ratio: float = 1.0 / KEYPOINTS_PER_WORD, minimum: int = 2) -> DataFrame:
    """One row: keypoints (count), raw_k = floor(ratio * keypoints), k = max(minimum, raw_k).

    k-means needs at least two clusters, hence the floor of ``minimum``.
    """
    counted = keypoints.agg(F.count(F.lit(1)).alias("keypoints"))
    raw = F.floor(F.col("keypoints") * F.lit(ratio)).cast("bigint")
    return counted.select(
        "keypoints", raw.alias("raw_k"), F.greatest(raw, F.lit(minimum).cast("bigint")).alias("k")
    )


def centroid_matrix(centroids: DataFrame, cluster: str = "cluster", centroid: str = "centroid") -> np.ndarray:
    """The vocabulary as a dense matrix indexed by cluster id, after a size check."""
    rows = centroids.select(cluster, centroid).limit(MAX_WORDS + 1).collect()
    if len(rows) > MAX_WORDS:
        raise ValueError(f"vocabulary exceeds {MAX_WORDS} words; pass its table to assign_words")
    if not rows:
        raise ValueError("the vocabulary is empty")
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    if ids.min() < 0 or len(set(ids.tolist())) != len(ids):
        raise ValueError("cluster ids must be distinct and non-negative")
    dim = len(rows[0][1])
    mat = np.full((int(ids.max()) + 1, dim), np.inf)
    for cid, vec in zip(ids, (r[1] for r in rows)):
        if vec is None or len(vec) != dim:
            raise ValueError(f"centroid {cid} does not have {dim} values")
        mat[cid] = np.asarray(vec, dtype=np.float64)
    return mat


def _list_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """A fixed-length list column of an Arrow batch as an (n, dim) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, dim), dtype=np.float64)
    offsets = arr.offsets.to_numpy()
    values = arr.values.to_numpy(zero_copy_only=False).astype(np.float64)
    if not np.all(np.diff(offsets) == dim):
        raise ValueError(f"every vector must have {dim} values")
    return values[offsets[0] : offsets[0] + n * dim].reshape(n, dim)


def assign_words(
    df: DataFrame,
    centroids: DataFrame | np.ndarray,
    features: str = "descriptor",
    cluster: str = "cluster",
    distance: str | None = "distance",
) -> DataFrame:
    """Append the nearest word of every row and, optionally, the squared distance to it.

    Nearest is by squared Euclidean distance with ties to the lower cluster id.
    Runs on Arrow batches with no shuffle. A table of words may have any size: no
    task holds more than ``MAX_WORDS`` of them for a step. Rows must hold full-length vectors.
    """
    if isinstance(centroids, np.ndarray):
        return _assign(df, centroids, 0, features, cluster, distance)
    last = centroids.agg(F.max("cluster")).first()[0]
    if last is None or last < MAX_WORDS:
        return _assign(df, centroid_matrix(centroids), 0, features, cluster, distance)
    # Each slice of words is a step of its own over the same batches and keeps the better answer.
    found, low, known = df, distance or "_distance", False
    for start in range(0, last + 1, MAX_WORDS):
        part = centroids.filter(F.col("cluster").between(start, start + MAX_WORDS - 1))
        part = part.select((F.col("cluster") - start).alias("cluster"), "centroid")
        if part.isEmpty():
            continue
        found = _assign(found, centroid_matrix(part), start, features, "_cluster", "_low")
        if known:
            nearer = F.col("_low") < F.col(low)
            found = found.withColumn(cluster, F.when(nearer, F.col("_cluster")).otherwise(F.col(cluster)))
            found = found.withColumn(low, F.least(low, "_low")).drop("_cluster", "_low")
        else:
            found, known = found.withColumnsRenamed({"_cluster": cluster, "_low": low}), True
    return found if distance else found.drop(low)


def _assign(df: DataFrame, mat: np.ndarray, first: int, features: str, cluster: str, distance: str | None) -> DataFrame:
    """The nearest row of ``mat`` (its number plus ``first``) for every row of ``df``."""
    dim = mat.shape[1]
    usable = np.isfinite(mat).all(axis=1)
    ids = (np.flatnonzero(usable) + first).astype(np.int32)
    words = mat[usable]
    if len(words) > GROUPED_WORDS:
        shared = df.sparkSession.sparkContext.broadcast(WordCells(words))
        nearest = lambda x: shared.value.nearest(x)
    else:
        nearest = lambda x: nearest_rows(x, words)
    fields = list(df.schema.fields) + [T.StructField(cluster, T.IntegerType(), True)]
    if distance:
        fields.append(T.StructField(distance, T.DoubleType(), True))
    out_schema = T.StructType(fields)

    def run(batches):
        for batch in batches:
            x = _list_matrix(batch.column(features), dim)
            best, dist = nearest(x)
            cols = list(batch.columns) + [pa.array(ids[best], type=pa.int32())]
            if distance:
                cols.append(pa.array(dist, type=pa.float64()))
            yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in fields])

    return df.mapInArrow(run, out_schema)


def fit_vocabulary(
    keypoints: DataFrame,
    k: int,
    features: str = "features",
    max_iter: int = 100,
    seed: int = 1234,
    tol: float = 1e-4,
) -> DataFrame:
    """Fit k-means on the descriptors and return the vocabulary table.

    The start takes distant rows of the whole table, then rounds follow until no word
    moves further than ``tol``; see :mod:`pixelwords.operators.kmeans`. Only words and
    candidates for them reach Spark's driver. Vectors of bytes are kept as bytes.
    """
    spark = keypoints.sparkSession
    centres = fit_centres(keypoints, features, k, max_iter, seed, tol)
    rows = [(i, c) for i, c in enumerate(centres.tolist())]
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType(), False), T.StructField("centroid", T.ArrayType(T.DoubleType()), False)]
    )
    return spark.createDataFrame(rows, schema)


def save_vocabulary(centroids: DataFrame, path: str) -> DataFrame:
    """Save a vocabulary table as Parquet so new images are quantised without refitting."""
    centroids.coalesce(1).write.mode("overwrite").parquet(path)
    return centroids.sparkSession.read.parquet(path)


def load_vocabulary(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("cluster").cast("int"), F.col("centroid").cast("array<double>"))


def vocabulary_inertia(assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per word of the vocabulary, used or not: members, images, sse, mean_distance.

    ``assigned`` holds one row per keypoint with ``image``, ``cluster`` and
    ``distance``. The aggregate is partial, so skewed words and images are
    combined on the map side.
    """
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.countDistinct("image").alias("images"),
        F.sum("distance").alias("sse"),
    )
    words = centroids.select(F.col("cluster").cast("int").alias("cluster"))
    out = words.join(per, "cluster", "left")
    members = F.coalesce(F.col("members"), F.lit(0).cast("bigint"))
    return out.select(
        "cluster",
        members.alias("members"),
        F.coalesce(F.col("images"), F.lit(0).cast("bigint")).alias("images"),
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
        F.when(members > 0, F.col("sse") / members).alias("mean_distance"),
    )
