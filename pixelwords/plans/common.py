"""The shared chain from a folder of tables to visual words, weights and image vectors.

Every job in ``pixelwords.plans`` takes ``(spark, folder)``, where ``folder``
holds the tables as ``<name>.parquet``, and returns a DataFrame. Jobs that save
stages write them under a fresh run folder below the session's work root
(see :mod:`pixelwords.session`) and continue from the saved copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelwords.functions.columns import parent_folder, split_of
from pixelwords.operators.keypoints import clean_keypoints, once_per_id
from pixelwords.operators.vectors import image_vectors
from pixelwords.operators.vocabulary import assign_words, centroid_matrix
from pixelwords.operators.weighting import weights_from_counts, word_counts
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import read_table, save_stage


@dataclass
class Corpus:
    """Lazily built stages of one run over a folder of tables."""

    spark: SparkSession
    folder: str
    name: str = "run"
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def run_dir(self) -> str:
        if "run_dir" not in self._cache:
            self._cache["run_dir"] = new_run_dir(self.spark, self.name)
        return self._cache["run_dir"]

    def save(self, df: DataFrame, stage: str) -> DataFrame:
        return save_stage(df, f"{self.run_dir}/{stage}")

    @property
    def vocabulary(self):
        if "vocab" not in self._cache:
            self._cache["vocab"] = centroid_matrix(self.table("centroids"))
        return self._cache["vocab"]

    @property
    def vocabulary_size(self) -> int:
        return int(self.vocabulary.shape[0])

    def keypoints(self, columns: list[str] | None = None) -> DataFrame:
        """Current valid keypoints, each kp_id once."""
        cols = columns or ["kp_id", "image", "extracted_at", "descriptor"]
        return clean_keypoints(self.table("keypoints"), cols)

    def images(self) -> DataFrame:
        """``image``: every image with a current valid keypoint, once. Only paths and run times are shuffled."""
        return clean_keypoints(self.table("keypoints"), ["image", "extracted_at"], once=False).select("image").distinct()

    def assigned(self) -> DataFrame:
        """``(kp_id, image, extracted_at, label, cluster, distance)`` per current valid keypoint.

        Words are assigned before repeated deliveries are removed, so the
        de-duplication shuffles narrow rows instead of descriptors.
        """
        kp = clean_keypoints(self.table("keypoints"), ["kp_id", "image", "extracted_at", "descriptor"], once=False)
        words = assign_words(kp, self.vocabulary).select("kp_id", "image", "extracted_at", "cluster", "distance")
        return once_per_id(words).withColumn("label", parent_folder("image")).select(
            "kp_id", "image", "extracted_at", "label", "cluster", "distance"
        )

    def counts(self) -> DataFrame:
        """Word counts per (cluster, image), saved once per run: later steps and their
        scalar subqueries start from this small table instead of the keypoints."""
        if "counts" not in self._cache:
            self._cache["counts"] = self.save(word_counts(self.assigned()), "word_counts")
        return self._cache["counts"]

    def weights(self) -> DataFrame:
        return weights_from_counts(self.counts())

    def vectors(self, saved: bool = True) -> DataFrame:
        """``(image, label, split, features)``: the image dictionary, saved once per run."""
        if "vectors" not in self._cache:
            vec = image_vectors(self.weights(), self.vocabulary_size).withColumn("split", split_of("image"))
            vec = vec.select("image", "label", "split", "features")
            self._cache["vectors"] = self.save(vec, "dictionary") if saved else vec
        return self._cache["vectors"]

    def train(self) -> DataFrame:
        return self.vectors().filter(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.vectors().filter(F.col("split") == "test")

    def train_class_sizes(self) -> DataFrame:
        """``(label, size)``: train images per class, the first vote tie-breaker."""
        return self.train().groupBy("label").agg(F.count(F.lit(1)).alias("size"))


#: Reference SQL (DuckDB dialect) for the chain above, as common table
#: expressions over the views ``keypoints`` and ``centroids``: ``words`` (one row
#: per current valid keypoint with its nearest word, by brute force over all
#: centroids), ``weights`` (the CF-IIF table) and ``vectors`` (image, label,
#: split, features). Tests append a final SELECT to check each job.
IMAGE_VECTORS_SQL = """
WITH latest AS (
  SELECT image, max(extracted_at) AS latest_at FROM keypoints GROUP BY image
), kp AS (
  SELECT DISTINCT k.kp_id, k.image, k.descriptor
  FROM keypoints k JOIN latest l ON k.image = l.image AND k.extracted_at = l.latest_at
  WHERE len(k.descriptor) = 128 AND k.energy >= 0.005 AND lower(k.energy::VARCHAR) NOT LIKE '%nan%'
), scored AS (
  SELECT kp.kp_id, kp.image, c.cluster,
         list_sum(list_transform(range(1, 129), lambda i: (kp.descriptor[i] - c.centroid[i]) ^ 2)) AS d
  FROM kp CROSS JOIN centroids c
), words AS (
  SELECT kp_id, image, string_split(image, '/')[-2] AS label, cluster, d AS distance
  FROM (SELECT *, row_number() OVER (PARTITION BY kp_id ORDER BY d, cluster) AS r FROM scored)
  WHERE r = 1
), counts AS (
  SELECT cluster, image, count(*) AS n FROM words GROUP BY cluster, image
), stats AS (
  SELECT cluster, count(*) AS imgs, sum(n) AS kps FROM counts GROUP BY cluster
), total AS (
  SELECT count(DISTINCT image) AS n_images FROM counts
), weights AS (
  SELECT c.cluster, c.image, string_split(c.image, '/')[-2] AS label, s.imgs, s.kps, c.n,
         ln(t.n_images / s.imgs) + 3 AS iif, c.n / s.kps AS cf,
         c.n / s.kps * (ln(t.n_images / s.imgs) + 3) AS cfiif
  FROM counts c JOIN stats s USING (cluster) CROSS JOIN total t
), wmap AS (
  SELECT image, map_from_entries(list(struct_pack(k := cluster, v := cfiif))) AS m
  FROM weights GROUP BY image
), vectors AS (
  SELECT image, string_split(image, '/')[-2] AS label,
         CASE WHEN ('0x' || substr(md5('1234:' || image), 1, 8))::BIGINT % 100 < 70
              THEN 'train' ELSE 'test' END AS split,
         list_transform(range(0, (SELECT max(cluster) + 1 FROM centroids)),
                        lambda i: coalesce(m[i], 0.0)::DOUBLE) AS features
  FROM wmap
)
"""

#: Reference SQL: every image's distance to every train image (all pairs).
TRAIN_PAIRS_SQL = """, pairs AS (
  SELECT q.image AS query, q.split, q.label, c.image AS neighbor, c.label AS neighbor_label,
         list_sum(list_transform(range(1, len(q.features) + 1),
                                 lambda i: (q.features[i] - c.features[i]) ^ 2)) AS distance
  FROM vectors q JOIN vectors c ON c.split = 'train'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY distance, neighbor) AS rank FROM pairs
), nearest AS (
  SELECT query AS image, split, label, neighbor_label AS prediction FROM ranked WHERE rank = 1
)
"""
