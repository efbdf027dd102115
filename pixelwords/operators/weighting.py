"""CF-IIF weights of visual words in images.

For word ``c``, image ``i`` and ``N`` images with keypoints::

    cf(c, i)    = kpsCount(c, i) / kpsInCluster(c)     sums to 1 over a word's images
    iif(c)      = ln(N / imgsInCluster(c)) + offset     natural log, offset outside the log
    cfIif(c, i) = cf(c, i) * iif(c)

This is not TF-IDF: the count is divided by the word's total over all images,
not by the image's total, and the offset is added outside the logarithm.

All tables here are in long form, one row per observed (word, image), so their
size grows with the number of images and never with the vocabulary squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.functions.columns import parent_folder

#: Constant added outside the logarithm of the inverse image frequency.
IIF_OFFSET = 3.0


def word_counts(assigned: DataFrame) -> DataFrame:
    """``(cluster, image, label, kpsCount)``: keypoints of each word in each image.

    ``assigned`` holds one row per keypoint; the label is the image's parent
    folder. A partial aggregate: a skewed image is reduced to at most one row
    per word on the map side before the shuffle.
    """
    counted = assigned.groupBy("cluster", "image").agg(F.count(F.lit(1)).alias("kpsCount"))
    return counted.select("cluster", "image", parent_folder("image").alias("label"), "kpsCount")


def word_stats(counts: DataFrame) -> DataFrame:
    """``(cluster, imgsInCluster, kpsInCluster)``: images and keypoints of each word."""
    return counts.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("imgsInCluster"), F.sum("kpsCount").cast("bigint").alias("kpsInCluster")
    )


def image_count(counts: DataFrame) -> F.Column:
    """N, the number of images with keypoints, as a scalar subquery."""
    return counts.select(F.countDistinct("image")).scalar()


def iif(stats: DataFrame, corpus_size: F.Column | int, offset: float = IIF_OFFSET) -> DataFrame:
    """Adds ``iif = ln(N / imgsInCluster) + offset``."""
    n = corpus_size if isinstance(corpus_size, F.Column) else F.lit(corpus_size)
    return stats.withColumn("iif", F.log(n.cast("double") / F.col("imgsInCluster")) + F.lit(offset))


def cf_iif(assigned: DataFrame, corpus_size: int | None = None, offset: float = IIF_OFFSET) -> DataFrame:
    """The weight table: one row per observed (cluster, image).

    Columns: cluster, image, label, imgsInCluster, kpsInCluster, kpsCount, iif, cf, cfIif.
    ``corpus_size`` defaults to the number of images with keypoints.
    """
    return weights_from_counts(word_counts(assigned), corpus_size, offset)


def weights_from_counts(counts: DataFrame, corpus_size: int | None = None, offset: float = IIF_OFFSET) -> DataFrame:
    """The weight table from the word counts of :func:`word_counts`.

    Pass saved counts when the keypoints behind them are expensive: the image
    count N is a scalar subquery over ``counts`` and would otherwise repeat
    the whole keypoint pass.
    """
    n = F.lit(corpus_size) if corpus_size is not None else image_count(counts)
    stats = iif(word_stats(counts), n, offset)
    joined = counts.join(stats, "cluster")
    cf = F.col("kpsCount") / F.col("kpsInCluster")
    return joined.select(
        F.col("cluster").cast("int").alias("cluster"),
        "image",
        "label",
        F.col("imgsInCluster").cast("bigint").alias("imgsInCluster"),
        "kpsInCluster",
        F.col("kpsCount").cast("bigint").alias("kpsCount"),
        "iif",
        cf.alias("cf"),
        (cf * F.col("iif")).alias("cfIif"),
    )


def fit_word_stats(assigned_train: DataFrame, offset: float = IIF_OFFSET) -> DataFrame:
    """Word statistics fitted on a set of images, to weight images never seen in the fit.

    ``(cluster, imgsInCluster, kpsInCluster, iif, images)`` where ``images`` is
    the fitted N. Save it with :func:`pixelwords.sources.tables.save_stage`.
    """
    counts = word_counts(assigned_train)
    stats = iif(word_stats(counts), image_count(counts), offset)
    return stats.withColumn("images", image_count(counts))


def apply_word_stats(assigned: DataFrame, stats: DataFrame) -> DataFrame:
    """Weights of any images under frozen word statistics.

    One row per (cluster, image) the image has: cluster, image, label, kpsCount,
    cf (may exceed 1 for images outside the fit; null for a word unseen in it),
    cfIif (0 for a word unseen in the fit).
    """
    return weigh_counts(word_counts(assigned), stats)


def weigh_counts(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """The same as :func:`apply_word_stats`, from word counts."""
    joined = counts.join(stats.select("cluster", "kpsInCluster", "iif"), "cluster", "left")
    cf = F.col("kpsCount") / F.col("kpsInCluster")
    return joined.select(
        F.col("cluster").cast("int").alias("cluster"),
        "image",
        "label",
        F.col("kpsCount").cast("bigint").alias("kpsCount"),
        cf.alias("cf"),
        F.coalesce(cf * F.col("iif"), F.lit(0.0)).alias("cfIif"),
    )


def cluster_usage(counts: DataFrame, centroids: DataFrame, offset: float = IIF_OFFSET) -> DataFrame:
    """Per word of the vocabulary, used or not: images, keypoints, iif (null if unused), share.

    ``counts`` are the word counts of :func:`word_counts` (ideally saved, since
    the image count and the keypoint total are scalar subqueries over them).
    """
    stats = word_stats(counts)
    n = image_count(counts)
    total = counts.select(F.sum("kpsCount")).scalar()
    words = centroids.select(F.col("cluster").cast("int").alias("cluster"))
    out = words.join(stats, "cluster", "left")
    images = F.coalesce(F.col("imgsInCluster"), F.lit(0).cast("bigint"))
    kps = F.coalesce(F.col("kpsInCluster"), F.lit(0).cast("bigint"))
    return out.select(
        "cluster",
        images.alias("images"),
        kps.alias("keypoints"),
        F.when(images > 0, F.log(n.cast("double") / images) + F.lit(offset)).alias("iif"),
        (kps / total.cast("double")).alias("share"),
    )
