"""Keep a current keypoint table up to date with newly extracted runs.

Images are dealt over buckets by a hash of their path. A merge reads the newest
copy of the buckets that the incoming images fall into, combines them with the
incoming rows, keeps each image's newest run (each ``kp_id`` once) and writes
these buckets into a new folder, ``merge=<number>``. The merge counts from the
moment Spark marks that folder as complete: a merge that stops before then
leaves the table as it was, and is simply run again. Merging the same rows
again gives the same table, and a late older run never replaces a newer one.

Nothing is deleted, so tables that were read earlier stay readable. Bucket
folders for which a later complete merge has a newer copy can be removed once
no job reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelwords.operators.keypoints import current_keypoints
from pixelwords.sources.tables import matching_paths

#: Buckets of the current keypoint table; a merge rewrites only the buckets it touches.
BUCKETS = 64


def image_bucket(buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("image"), F.lit(buckets)).cast("int")


def _merge_number(folder: str) -> int:
    return int(folder.rsplit("merge=", 1)[1].split("/")[0])


def newest_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder with the newest complete copy of each bucket."""
    complete = {_merge_number(p) for p in matching_paths(spark, f"{path}/merge=*/_SUCCESS")}
    folders = [p for p in matching_paths(spark, f"{path}/merge=*/bucket=*") if _merge_number(p) in complete]
    return {int(p.rsplit("bucket=", 1)[1]): p for p in sorted(folders, key=_merge_number)}


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current table, or None before the first merge."""
    folders = newest_buckets(spark, path)
    return spark.read.parquet(*folders.values()) if folders else None


def merge_latest(spark: SparkSession, path: str, incoming: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``incoming`` keypoint rows into the table at ``path`` and return the whole current table.

    Rows that lack a column of an existing table are refused, and the table stays as it was.
    One merge at a time may write to a table.
    """
    folders = newest_buckets(spark, path)
    rows = incoming
    if folders:
        rows = incoming.select(*spark.read.parquet(*folders.values()).columns)
        # The touched buckets are at most ``buckets`` values.
        touched = [folders[r[0]] for r in rows.select(image_bucket(buckets)).distinct().collect() if r[0] in folders]
        if touched:
            rows = spark.read.parquet(*touched).unionByName(rows)
    number = 1 + max(map(_merge_number, matching_paths(spark, f"{path}/merge=*")), default=0)
    # Rebalancing by bucket lets adaptive execution split a bucket that holds a
    # very large image into several write tasks instead of one.
    merged = current_keypoints(rows).withColumn("bucket", image_bucket(buckets)).hint("rebalance", "bucket")
    merged.write.partitionBy("bucket").parquet(f"{path}/merge={number}")
    current = read_current(spark, path)
    return incoming.limit(0) if current is None else current


def remove_images(spark: SparkSession, path: str, images: DataFrame, buckets: int = BUCKETS) -> None:
    """Remove all keypoints of the images in column ``image`` from the table at ``path``.

    Only buckets that hold such images are written anew, and like a merge the removal counts once it is complete.
    """
    folders = newest_buckets(spark, path)
    # At most ``buckets`` values.
    touched = {r[0] for r in images.select(image_bucket(buckets)).distinct().collect()} & set(folders)
    if not touched:
        return
    rows = spark.read.parquet(*(folders[b] for b in sorted(touched)))
    kept = rows.join(images.select("image").distinct(), "image", "left_anti").select(*rows.columns)
    kept = kept.withColumn("bucket", image_bucket(buckets))
    folder = f"{path}/merge={1 + max(map(_merge_number, matching_paths(spark, f'{path}/merge=*')))}"
    # A bucket without rows needs an empty copy, or its older one would still hold.
    for bucket in sorted(touched - {r[0] for r in kept.select("bucket").distinct().collect()}):
        rows.limit(0).write.parquet(f"{folder}/bucket={bucket}")
    kept.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(folder)
