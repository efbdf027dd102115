"""The vocabulary and the CF-IIF weighting as ``pyspark.ml`` estimators.

With :class:`pixelwords.operators.classifier.KnnClassifier` they make the whole
chain one ``Pipeline``::

    Pipeline(stages=[VisualVocabulary(k=256), CfIifWeighting(), KnnClassifier(k=2)])

``VisualVocabulary`` fits k-means on descriptors and its model appends each
keypoint's word; ``CfIifWeighting`` fits the word statistics and its model turns
one row per keypoint into one CF-IIF vector per image. Both models save their
fitted tables as Parquet beside their parameters, so new images are weighted
with frozen statistics.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.functions.columns import sampled
from pixelwords.operators.vectors import image_vectors
from pixelwords.operators.vocabulary import KEYPOINTS_PER_WORD, assign_words, centroid_matrix, fit_vocabulary
from pixelwords.operators.weighting import apply_word_stats, fit_word_stats


class _TableWriter(MLWriter):
    """Saves a model's parameters and its fitted table (``instance.table``) as Parquet."""

    def __init__(self, instance) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.table.write.mode("overwrite").parquet(f"{path}/table")


class _TableReader(MLReader):
    def __init__(self, cls) -> None:
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        model = self.cls(self.sparkSession.read.parquet(f"{path}/table"))
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class _VocabularyParams(Params):
    k = Param(Params._dummy(), "k", "words (0: one per 10,000 keypoints, at least 2)", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "k-means iterations at most", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the k-means start and of the sample", TypeConverters.toInt)
    sampleRows = Param(Params._dummy(), "sampleRows", "fit on about this many rows (0: all)", TypeConverters.toInt)
    descriptorCol = Param(Params._dummy(), "descriptorCol", "descriptor column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "word column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(k=0, maxIter=100, seed=1234, sampleRows=0, descriptorCol="descriptor", outputCol="cluster")


class VisualVocabulary(Estimator, _VocabularyParams, MLWritable, MLReadable):
    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "VisualVocabularyModel":
        col = self.getOrDefault("descriptorCol")
        rows = dataset.select("kp_id", col)
        n = rows.count()
        if n == 0:
            raise ValueError("no descriptors to fit a vocabulary on")
        k = self.getOrDefault("k") or max(2, math.floor(n / KEYPOINTS_PER_WORD))
        sample = self.getOrDefault("sampleRows")
        if sample and n > sample:
            rows = rows.filter(sampled(str(self.getOrDefault("seed")), F.col("kp_id").cast("string"), sample / n))
        table = fit_vocabulary(rows, k, col, max_iter=self.getOrDefault("maxIter"), seed=self.getOrDefault("seed"))
        return self._copyValues(VisualVocabularyModel(table))

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class VisualVocabularyModel(Model, _VocabularyParams, MLWritable, MLReadable):
    """Holds the vocabulary table ``(cluster, centroid)``; appends each row's nearest word."""

    def __init__(self, table: DataFrame | None = None) -> None:
        super().__init__()
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assign_words(
            dataset, centroid_matrix(self.table), features=self.getOrDefault("descriptorCol"),
            cluster=self.getOrDefault("outputCol"),
        )

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class _WeightingParams(Params):
    size = Param(Params._dummy(), "size", "vector length (0: largest word id + 1)", TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(size=0)


class CfIifWeighting(Estimator, _WeightingParams, MLWritable, MLReadable):
    """Fits word statistics on rows of (image, cluster); the model gives (image, label, features)."""

    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CfIifModel":
        return self._copyValues(CfIifModel(fit_word_stats(dataset.select("image", "cluster"))))

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class CfIifModel(Model, _WeightingParams, MLWritable, MLReadable):
    """Holds the fitted word statistics; a word unseen in the fit weighs 0."""

    def __init__(self, table: DataFrame | None = None) -> None:
        super().__init__()
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        size = self.getOrDefault("size")
        if not size:
            top = dataset.agg(F.max("cluster")).first()[0]
            fitted = self.table.agg(F.max("cluster")).first()[0]
            size = int(max(v for v in (top, fitted, 0) if v is not None)) + 1
        weights = apply_word_stats(dataset.select("image", "cluster"), self.table)
        return image_vectors(weights, size)

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)
