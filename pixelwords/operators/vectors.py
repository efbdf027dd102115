"""One vector per image, and the scalings fitted on train images.

Vectors are ``array<double>`` indexed by cluster id. An image's vector is built
from its rows of the long weight table, which hold at most one entry per word,
so no group is larger than the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def image_vectors(
    weights: DataFrame, size: int, value: str = "cfIif", key: str = "image", label: str = "label"
) -> DataFrame:
    """``(image, label, features)``: entry c of features is the image's weight of word c, else 0."""
    grouped = weights.groupBy(key, label).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("cluster").cast("int"), F.col(value)))).alias("_w")
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.col("_w")[i], F.lit(0.0)))
    return grouped.select(key, label, dense.alias("features"))


def wide_dictionary(weights: DataFrame, value: str = "cfIif") -> DataFrame:
    """The dictionary in wide form: image, one column per observed cluster id in string order, label.

    The column list is the distinct observed cluster ids, a set bounded by the
    vocabulary size; each cell is the (single) weight, gaps are 0.0.
    """
    ids = sorted({str(r[0]) for r in weights.select("cluster").distinct().collect()})
    keyed = weights.withColumn("_c", F.col("cluster").cast("string"))
    wide = keyed.groupBy("image", "label").pivot("_c", ids).agg(F.max(value)).na.fill(0.0, subset=ids)
    return wide.select("image", *[F.col(f"`{c}`") for c in ids], "label")


def l1_normalize(df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
    """Divide each vector by the sum of its absolute entries; a zero vector stays zero."""
    norm = F.aggregate(F.col(features), F.lit(0.0), lambda acc, v: acc + F.abs(v))
    scaled = F.when(norm > 0, F.transform(F.col(features), lambda v: v / norm)).otherwise(F.col(features))
    return df.withColumn(out, scaled)


def fit_standardizer(train: DataFrame, features: str = "features") -> DataFrame:
    """Per entry: position, mean and sample deviation over the train vectors.

    A partial aggregate over exploded entries; the result has one row per
    vector position.
    """
    entries = train.select(F.posexplode(features).alias("position", "v"))
    return entries.groupBy("position").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"))


def apply_standardizer(df: DataFrame, stats: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
    """Entry minus the fitted mean, over the fitted deviation; 0 where the deviation is 0 or undefined.

    The fitted statistics have one row per vector position, a bound set by the
    vector length, so they are turned into two constant arrays.
    """
    rows = sorted(stats.select("position", "mean", "stddev").collect())
    means = F.array(*[F.lit(float(r[1])) for r in rows])
    devs = F.array(*[F.lit(float(r[2]) if r[2] is not None else 0.0) for r in rows])
    scaled = F.transform(
        F.col(features),
        lambda v, i: F.when(devs[i] > 0, (v - means[i]) / devs[i]).otherwise(F.lit(0.0)),
    )
    return df.withColumn(out, scaled)


def fit_pca(train: DataFrame, k: int = 50, features: str = "features"):
    """Principal components of the train vectors (top-k eigenvectors of their sample covariance).

    Uses ``pyspark.ml.feature.PCA``: the covariance is summed across tasks and
    only the d x d matrix reaches the driver. At most ``min(k, d)`` components.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    dim = len(train.select(features).first()[0])
    vec = train.select(array_to_vector(F.col(features)).alias("_v"))
    return PCA(k=min(k, dim), inputCol="_v", outputCol="_p").fit(vec)


def apply_pca(df: DataFrame, model, features: str = "features", out: str = "features") -> DataFrame:
    """Dot products of each uncentred vector with the fitted components, in order."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    staged = df.withColumn("_v", array_to_vector(F.col(features)))
    projected = model.transform(staged)
    return projected.withColumn(out, vector_to_array(F.col("_p"))).drop("_v", "_p")
