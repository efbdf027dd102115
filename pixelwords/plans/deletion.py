"""Take images whose photo was deleted out of every saved stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelwords.functions.columns import split_of
from pixelwords.operators.keypoints import valid_keypoints
from pixelwords.operators.upsert import merge_latest, read_current, remove_images
from pixelwords.operators.vectors import image_vectors
from pixelwords.operators.vocabulary import assign_words
from pixelwords.operators.weighting import weights_from_counts, word_counts
from pixelwords.plans.common import IMAGE_VECTORS_SQL, Corpus
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage


def forget_images(spark: SparkSession, table: str, counts: DataFrame, photos: DataFrame, size: int, folder: str) -> DataFrame:
    """Remove images that have no row in ``photos`` (column ``path``) from the keypoint table at ``table`` and from the stages after it.

    ``counts`` are the saved word counts of the collection. Saved below ``folder``: ``deleted`` (``image`` and its
    ``keypoints``, rows in the table), and without these images ``word_counts``, ``weights`` and ``dictionary``. The
    statistics of all words are taken anew from the counts, so no keypoint is read again. Returns ``deleted``.
    """
    held = read_current(spark, table).groupBy("image").agg(F.count(F.lit(1)).alias("keypoints"))
    gone = held.join(photos.select(F.col("path").alias("image")), "image", "left_anti")
    gone = save_stage(gone, f"{folder}/deleted")
    remove_images(spark, table, gone)
    counts = save_stage(counts.join(gone, "image", "left_anti").select(*counts.columns), f"{folder}/word_counts")
    weights = save_stage(weights_from_counts(counts), f"{folder}/weights")
    save_stage(image_vectors(weights, size).withColumn("split", split_of("image")), f"{folder}/dictionary")
    return gone


def remove_deleted_photos(spark: SparkSession, folder: str) -> DataFrame:
    """The weight table after all images without a photo were removed, as if the collection had never held them."""
    run = Corpus(spark, folder, "deletion")
    table = new_run_dir(spark, "current_keypoints")
    current = valid_keypoints(merge_latest(spark, table, run.table("keypoints"))).select("image", "descriptor")
    counts = run.save(word_counts(assign_words(current, run.vocabulary, distance=None)), "word_counts")
    forget_images(spark, table, counts, run.table("photo_files"), run.vocabulary_size, f"{run.run_dir}/left")
    return spark.read.parquet(f"{run.run_dir}/left/weights").select("cluster", "image", "kpsCount", "cfIif")


#: Reference SQL: weights of a collection that never held images without a photo.
REMAINING_WEIGHTS_SQL = (
    IMAGE_VECTORS_SQL
    + """, remaining AS (SELECT * FROM counts WHERE image IN (SELECT path FROM photo_files)),
used AS (SELECT cluster, count(*) AS imgs, sum(n) AS kps FROM remaining GROUP BY cluster)
SELECT cluster, image, n AS kpsCount,
       n / kps * (ln((SELECT count(DISTINCT image) FROM remaining) / imgs) + 3) AS cfIif
FROM remaining JOIN used USING (cluster)"""
)
