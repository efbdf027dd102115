"""A saved search index that grows by updates and is read in parts.

The index is a folder with three tables, each written anew for every update::

    words/update=<n>/bucket=<b>     image, cluster, weight, dealt by word
    vectors/update=<n>/bucket=<b>   the same rows, dealt by image
    images/update=<n>               image and length of its vector

An update counts once Spark marks its ``images`` as complete, which is written last.
Of an image in several updates the newest holds. A search reads the buckets of
the words and images it asks for, and nothing is rewritten when images are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelwords.operators.inverted import search_postings, vector_lengths
from pixelwords.sources.tables import matching_paths, save_stage

#: Folders into which words and images are dealt.
BUCKETS = 64

_ROWS = "image string, cluster int, weight double, update int, bucket int"


class SearchIndex:
    """The index in the folder ``path``, which need not exist yet. One writer at a time may add to it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def _bucket(self, column: str):
        return F.pmod(F.xxhash64(F.col(column)), F.lit(self.buckets)).cast("int")

    def _updates(self, pattern: str = "/_SUCCESS") -> list[int]:
        found = matching_paths(self.spark, f"{self.path}/images/update=*{pattern}")
        return sorted({int(p.rsplit("update=", 1)[1].split("/")[0]) for p in found})

    def add(self, weights: DataFrame) -> None:
        """Add images (``image``, ``cluster``, ``weight``, one row for a word) or replace those of the same name."""
        started = matching_paths(self.spark, f"{self.path}/*/update=*")
        number = 1 + max((int(p.rsplit("update=", 1)[1]) for p in started), default=-1)
        rows = weights.select("image", F.col("cluster").cast("int").alias("cluster"), F.col("weight").cast("double").alias("weight"))
        for table, key in (("vectors", "image"), ("words", "cluster")):
            dealt = rows.withColumn("bucket", self._bucket(key)).hint("rebalance", "bucket")
            saved = save_stage(dealt, f"{self.path}/{table}/update={number}", partition_by=["bucket"])
            rows = saved.select("image", "cluster", "weight") if not saved.isEmpty() else rows
        vector_lengths(rows).write.parquet(f"{self.path}/images/update={number}")

    def images(self) -> DataFrame:
        """``image``, ``length`` and ``update`` of every image as it is now."""
        parts = [f"{self.path}/images/update={n}" for n in self._updates()]
        if not parts:
            return self.spark.createDataFrame([], "image string, length double, update int")
        rows = self.spark.read.option("basePath", f"{self.path}/images").parquet(*parts)
        newest = rows.groupBy("image").agg(F.max(F.struct("update", "length")).alias("last"))
        return newest.select("image", "last.length", F.col("last.update").cast("int").alias("update"))

    def _rows(self, table: str, wanted: DataFrame, key: str) -> DataFrame:
        """Current rows of a table for the values of ``key`` in ``wanted``, from their buckets alone."""
        # At most as many numbers as there are buckets.
        buckets = [r[0] for r in wanted.select(self._bucket(key)).distinct().collect()]
        updates = self._updates()
        if not buckets or not updates:
            return self.spark.createDataFrame([], "image string, cluster int, weight double")
        rows = self.spark.read.schema(_ROWS).parquet(f"{self.path}/{table}")
        rows = rows.filter(F.col("bucket").isin(buckets) & F.col("update").isin(updates))
        return rows.join(self.images().select("image", "update"), ["image", "update"]).select("image", "cluster", "weight")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` nearest images to each query (``query``, ``cluster``, ``weight``); see :func:`search_postings`."""
        return search_postings(queries, self._rows("words", queries, "cluster"), k, self.images().select("image", "length"))

    def weights_of(self, images: DataFrame) -> DataFrame:
        """``query``, ``cluster``, ``weight`` of the indexed images in column ``image``."""
        rows = self._rows("vectors", images, "image").join(images.select("image").distinct(), "image", "left_semi")
        return rows.select(F.col("image").alias("query"), "cluster", "weight")
