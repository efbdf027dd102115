"""A k-nearest-neighbour classifier as a ``pyspark.ml`` estimator.

``KnnClassifier(k=2).fit(train)`` keeps the train rows (id, features, label);
the model's ``transform`` finds every input row's k nearest train rows with
the exact blocked join or the partitioned search, votes (ties to the class
with more train rows, then the smaller class name) and appends the
prediction to every input column. Because it is an ordinary estimator it fits
into ``Pipeline`` next to the built-in scalers and PCA. The model saves its
parameters and its train rows as Parquet beside them.

With classes numbered from 0, ``rawPredictionCol`` and ``probabilityCol`` add the
votes per class and their shares. An output whose column name is empty is left out.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
)
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pixelwords.operators.neighbors import knn_join, knn_join_partitioned, vote
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage


class _KnnParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol):
    k = Param(Params._dummy(), "k", "number of neighbours that vote", typeConverter=TypeConverters.toInt)
    idCol = Param(Params._dummy(), "idCol", "column that identifies a row", typeConverter=TypeConverters.toString)
    method = Param(
        Params._dummy(), "method", "exact or partitioned search", typeConverter=TypeConverters.toString
    )
    cells = Param(Params._dummy(), "cells", "cells of the partitioned search (0: derived)", TypeConverters.toInt)
    probes = Param(Params._dummy(), "probes", "cells each query visits at least (0: derived)", TypeConverters.toInt)
    excludeSelf = Param(
        Params._dummy(), "excludeSelf", "never use a row as its own neighbour", TypeConverters.toBoolean
    )
    sizeTies = Param(
        Params._dummy(), "sizeTies", "ties go to the class with more train rows first", TypeConverters.toBoolean
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            k=1,
            idCol="image",
            method="exact",
            cells=0,
            probes=0,
            excludeSelf=False,
            sizeTies=True,
            featuresCol="features",
            labelCol="label",
            predictionCol="prediction",
            probabilityCol="",
            rawPredictionCol="",
        )


def class_histogram(df: DataFrame, label: str = "label") -> DataFrame:
    """``(label, items, valid)`` for every distinct label, null included.

    A number is valid when it is whole and not negative, any other label when it is not null.
    """
    hist = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("items"))
    valid = F.col("label").isNotNull()
    if isinstance(df.schema[label].dataType, NumericType):
        valid = valid & (F.col("label") >= 0) & (F.col("label") == F.floor("label"))
    return hist.withColumn("valid", valid)


def class_count(hist: DataFrame) -> int:
    """Classes of a numeric :func:`class_histogram`: the highest valid label plus one."""
    highest = hist.filter("valid").agg(F.max("label")).first()[0]
    return 0 if highest is None else int(highest) + 1


def validate_labels(df: DataFrame, label: str = "label") -> DataFrame:
    """The :func:`class_histogram`; fails on an empty set and on invalid labels, saying how many rows have one."""
    hist = class_histogram(df, label)
    rows, bad = hist.agg(F.sum("items"), F.sum(F.when(~F.col("valid"), F.col("items")))).first()
    if not rows:
        raise ValueError("cannot fit a classifier on an empty training set")
    if bad:
        raise ValueError(f"{bad} of {rows} rows have an invalid class label: labels must be whole, non-negative numbers or names")
    return hist


class KnnClassifier(Estimator, _KnnParams, MLWritable, MLReadable):
    @keyword_only
    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "KnnClassificationModel":
        validate_labels(dataset, self.getLabelCol())
        train = dataset.select(
            F.col(self.getOrDefault("idCol")).alias("_id"),
            F.col(self.getFeaturesCol()).alias("_features"),
            F.col(self.getLabelCol()).alias("_label"),
        )
        model = KnnClassificationModel(train)
        return self._copyValues(model)

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class KnnClassificationModel(Model, _KnnParams, MLWritable, MLReadable):
    def __init__(self, train: DataFrame | None = None) -> None:
        super().__init__()
        self.train = train

    def _transform(self, dataset: DataFrame) -> DataFrame:
        id_col = self.getOrDefault("idCol")
        k = self.getOrDefault("k")
        corpus = self.train.withColumn("neighbor_label", F.col("_label"))
        queries = dataset.select(F.col(id_col).alias("_qid"), F.col(self.getFeaturesCol()).alias("_features"))
        common = dict(
            query_id="_qid",
            corpus_id="_id",
            features="_features",
            exclude_self=self.getOrDefault("excludeSelf"),
            carry=["neighbor_label"],
        )
        if self.getOrDefault("method") == "partitioned":
            cells = self.getOrDefault("cells") or None
            near = knn_join_partitioned(queries, corpus, k, cells=cells, probes=self.getOrDefault("probes") or None, **common)
        else:
            near = knn_join(queries, corpus, k, **common)
        outputs = [self.getPredictionCol(), self.getRawPredictionCol(), self.getProbabilityCol()]
        if any(outputs[1:]):
            # Saved, since the winner and the votes per class both read the neighbours.
            near = save_stage(near, new_run_dir(dataset.sparkSession, "neighbors"))
        sizes = self.train.groupBy(F.col("_label").alias("label")).agg(F.count(F.lit(1)).alias("size"))
        won = vote(near, class_sizes=sizes if self.getOrDefault("sizeTies") else None)
        if any(outputs[1:]):
            won = won.join(self._votes_per_class(near), "query")
        found = [F.col(c).alias(name) for c, name in zip(["prediction", "_raw", "_share"], outputs) if name]
        won = won.select(F.col("query").alias("_qid"), *found)
        return dataset.join(won, dataset[id_col].cast("string") == won["_qid"], "left").drop("_qid")

    def _votes_per_class(self, near: DataFrame) -> DataFrame:
        """``(query, _raw, _share)``: votes for each class number up to the highest in train, and their shares."""
        if not isinstance(self.train.schema["_label"].dataType, NumericType):
            raise ValueError("votes per class need classes numbered from 0")
        numbers = F.sequence(F.lit(0), F.lit(class_count(class_histogram(self.train, "_label")) - 1))
        # At most k labels per query.
        cast = near.groupBy("query").agg(F.collect_list("neighbor_label").alias("_cast"))
        votes = F.transform(numbers, lambda c: F.size(F.filter("_cast", lambda v: v == c)).cast("double"))
        cast = cast.withColumn("_raw", votes)
        return cast.select("query", "_raw", F.transform("_raw", lambda v: v / F.size("_cast")).alias("_share"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: KnnClassificationModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.train.write.mode("overwrite").parquet(f"{path}/train")


class _ModelReader(MLReader):
    def __init__(self, cls) -> None:
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> KnnClassificationModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        model = self.cls(self.sparkSession.read.parquet(f"{path}/train"))
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
