"""Jobs that train and compare classifiers on image vectors saved as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelwords.functions.columns import seeded_hash
from pixelwords.operators import evaluation as ev
from pixelwords.operators.classifier import (
    KnnClassificationModel,
    KnnClassifier,
    class_count,
    class_histogram,
)
from pixelwords.operators.neighbors import knn_join, knn_join_partitioned, vote
from pixelwords.operators.tuning import score_search
from pixelwords.operators.vectors import apply_pca, apply_standardizer, fit_pca, fit_standardizer, l1_normalize
from pixelwords.plans.common import Corpus
from pixelwords.plans.textio import SAVED_PAIRS_SQL, saved_vectors

#: Share of the largest component's variance below which a principal component is rounding noise.
NO_VARIANCE = 1e-12


def validate_class_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per numeric class label and whether it can be trained on; the number of classes is saved beside."""
    run = Corpus(spark, folder, "class_labels")
    hist = run.save(class_histogram(run.table("embeddings")), "histogram")
    run.save(spark.range(1).select(F.lit(class_count(hist)).alias("classes")), "classes")
    return hist


def classify_with_probabilities(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Every image's votes and probability per class beside its predicted class.

    Classes are numbered from 0, most images first. The classifier is fitted on
    train images, saved, and loaded again to predict.
    """
    run = Corpus(spark, folder, "probabilities")
    vectors = saved_vectors(run)
    sizes = vectors.groupBy("label").agg(F.count(F.lit(1)).alias("images"))
    # One row per class: the global ordering runs over a table bounded by the class count.
    number = F.row_number().over(Window.orderBy(F.col("images").desc(), "label")) - 1
    numbers = sizes.select("label", number.cast("double").alias("number"))
    vectors = vectors.join(numbers, "label").select("image", "split", F.col("number").alias("label"), "features")
    vectors = run.save(vectors, "numbered")
    knn = KnnClassifier(k=k, sizeTies=False, rawPredictionCol="rawPrediction", probabilityCol="probability")
    knn.fit(vectors.filter(F.col("split") == "train")).write().overwrite().save(f"{run.run_dir}/model")
    scored = KnnClassificationModel.load(f"{run.run_dir}/model").transform(vectors)
    return scored.select("image", "split", "label", "rawPrediction", "probability", "prediction")


def _principal(vectors: DataFrame, train: DataFrame) -> DataFrame:
    """Vectors on the top 50 principal components of ``train``, without those that have no variance."""
    model = fit_pca(train, 50)
    shares = model.explainedVariance.toArray()
    kept = int((shares > NO_VARIANCE * shares.max()).sum())
    return apply_pca(vectors, model).withColumn("features", F.slice("features", 1, kept))


def tune_partitioned_search(
    spark: SparkSession, folder: str, cells: tuple[int, ...] = (2, 4, 6, 8), probes: tuple[int, ...] = (1, 2), k: int = 3
) -> DataFrame:
    """Scores of the partitioned search for every number of cells and probes, by five-fold cross-validation on train images.

    The chosen settings are then used with all train images, and the predictions of train and test images are saved.
    """
    run = Corpus(spark, folder, "search_tuning")
    vectors = saved_vectors(run)
    train = vectors.filter("split = 'train'")
    scores = run.save(score_search(train.withColumn("fold", F.pmod(seeded_hash("fold", "image"), F.lit(5))), cells, probes, k), "scores")
    chosen = scores.filter("chosen").first()
    if chosen is not None:
        labelled = train.withColumn("neighbor_label", F.col("label"))
        near = knn_join_partitioned(vectors, labelled, k, cells=chosen["cells"], probes=chosen["probes"], carry=["neighbor_label"])
        won = vote(near).select(F.col("query").alias("image"), "prediction")
        run.save(vectors.select("image", "split", "label").join(won, "image", "left"), "predictions")
    return scores


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of five nearest-neighbour classifiers on the same test images.

    The classifiers differ in how vectors are scaled and how many neighbours
    vote; those on equal vectors share one search. All predictions are saved.
    """
    run = Corpus(spark, folder, "comparison")
    vectors = saved_vectors(run)
    train = vectors.filter(F.col("split") == "train")
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    spaces = {
        "plain": (vectors, {"naive": 1, "base": 2}),
        "l1": (l1_normalize(vectors), {"l1": 2}),
        "standard": (apply_standardizer(vectors, fit_standardizer(train)), {"standard": 2}),
        "pca": (_principal(vectors, train), {"pca": 3}),
    }
    answers = []
    for space, (scaled, models) in spaces.items():
        scaled = run.save(scaled, f"vectors_{space}")
        corpus = scaled.filter(F.col("split") == "train").withColumn("neighbor_label", F.col("label"))
        near = knn_join(scaled.filter(F.col("split") == "test"), corpus, max(models.values()), carry=["neighbor_label"])
        near = run.save(near, f"neighbors_{space}")
        answers += [vote(near, k, class_sizes=sizes).withColumn("model", F.lit(model)) for model, k in models.items()]
    won = reduce(DataFrame.unionByName, answers).select("model", F.col("query").alias("image"), "prediction")
    truth = vectors.filter(F.col("split") == "test").select("image", "label")
    pred = run.save(won.join(truth, "image"), "predictions")
    accuracy = pred.groupBy("model").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    return accuracy.join(ev.weighted_f1(pred, by=["model"]), "model").select("model", "accuracy", "weighted_f1")


#: Reference SQL: rows per class label.
CLASS_LABELS_SQL = """
SELECT label, count(*) AS items, coalesce(label >= 0, false) AS valid FROM embeddings GROUP BY label
"""

#: Reference SQL: votes and probability per class of the two nearest train images.
PROBABILITIES_SQL = (
    SAVED_PAIRS_SQL
    + """, n AS (SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS number FROM v GROUP BY label),
top AS (SELECT max(number) AS highest FROM n WHERE label IN (SELECT label FROM v WHERE split = 'train')),
cast_votes AS (SELECT r.image, list(n.number) AS votes FROM r JOIN n ON n.label = r.prediction WHERE rk <= 2 GROUP BY r.image),
raw AS (SELECT image, len(votes) AS total,
               list_transform(range(0, highest + 1), lambda c: len(list_filter(votes, lambda x: x = c))::DOUBLE) AS votes
        FROM cast_votes, top)
SELECT v.image, v.split, n.number::DOUBLE AS label, raw.votes AS "rawPrediction",
       list_transform(raw.votes, lambda x: x / total) AS probability,
       (list_position(raw.votes, list_max(raw.votes)) - 1)::DOUBLE AS prediction
FROM v JOIN n USING (label) JOIN raw USING (image)"""
)
