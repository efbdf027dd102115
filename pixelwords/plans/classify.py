"""Jobs that classify images by their nearest train images, and their scores.

Each image is in train or test by a hash of its path. Train images form the
corpus; an image gets the class that wins the vote among its k nearest train
images (a train image may be its own neighbour, as in an in-sample score).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelwords.functions.columns import parent_folder, seeded_hash, split_of

from pixelwords.operators import evaluation as ev
from pixelwords.operators.neighbors import knn_join, knn_join_partitioned, vote
from pixelwords.operators.vectors import (
    apply_pca,
    apply_standardizer,
    fit_pca,
    fit_standardizer,
    l1_normalize,
)
from pixelwords.plans.common import IMAGE_VECTORS_SQL, TRAIN_PAIRS_SQL, Corpus


def _predictions(
    run: Corpus,
    vectors: DataFrame,
    k: int,
    partitioned: bool = False,
    size_ties: bool = True,
    **search,
) -> DataFrame:
    """``(image, split, label, prediction)`` for every image of ``vectors``, voting over train rows."""
    train = vectors.filter(F.col("split") == "train").withColumn("neighbor_label", F.col("label"))
    join = knn_join_partitioned if partitioned else knn_join
    near = join(vectors, train, k, carry=["neighbor_label"], **search)
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("size")) if size_ties else None
    won = vote(near, class_sizes=sizes)
    return vectors.select("image", "split", "label").join(
        won.select(F.col("query").alias("image"), "prediction"), "image", "left"
    )


def _save_predictions(run: Corpus, pred: DataFrame, stage: str = "predictions") -> DataFrame:
    """Save train and test predictions (partitioned by split) and continue from the saved copy."""
    pred.write.mode("overwrite").partitionBy("split").parquet(f"{run.run_dir}/{stage}")
    saved = run.spark.read.parquet(f"{run.run_dir}/{stage}")
    ev.accuracy_by_split(saved).write.mode("overwrite").parquet(f"{run.run_dir}/{stage}_accuracy")
    return saved


def nearest_train_predictions(spark: SparkSession, folder: str, name: str = "naive") -> tuple[Corpus, DataFrame]:
    run = Corpus(spark, folder, name)
    return run, _predictions(run, run.vectors(), 1, size_ties=False)


def classify_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Every image gets the class of its single nearest train image (exact search).

    Saves train and test predictions and the accuracy of each split.
    """
    run, pred = nearest_train_predictions(spark, folder)
    pred = pred.withColumn("correct", F.coalesce(F.col("label") == F.col("prediction"), F.lit(False)))
    saved = _save_predictions(run, pred)
    return saved.select("image", "split", "label", "prediction", "correct")


def accuracy_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """How often the nearest-train-image class is right, in-sample on train and on test."""
    _, pred = nearest_train_predictions(spark, folder)
    return ev.accuracy_by_split(pred)


def _test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    _, pred = nearest_train_predictions(spark, folder)
    return pred.filter(F.col("split") == "test")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test images per (true class, predicted class) for the nearest-train-image classifier."""
    return ev.confusion_matrix(_test_predictions(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class on test images."""
    return ev.class_report(_test_predictions(spark, folder))


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted F1 on test images, the model-selection metric."""
    return ev.weighted_f1(_test_predictions(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every image with keypoints, its class and its split; the split depends on the path alone."""
    images = Corpus(spark, folder).images()
    return images.select("image", parent_folder("image").alias("label"), split_of("image").alias("split"))


def knn_join_exact(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k nearest train images of every test image, by exact search."""
    run = Corpus(spark, folder, "knn")
    return knn_join(run.test(), run.train(), k).select("query", "rank", "neighbor", "distance")


def knn_join_partitioned_search(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """About the k nearest train images of every test image, visiting only nearby cells."""
    run = Corpus(spark, folder, "knn")
    return knn_join_partitioned(run.test(), run.train(), k).select("query", "rank", "neighbor", "distance")


def _classify_with(
    spark: SparkSession, folder: str, name: str, k: int, transform=None, partitioned: bool = False
) -> DataFrame:
    run = Corpus(spark, folder, name)
    vectors = run.vectors()
    if transform is not None:
        vectors = run.save(transform(run, vectors), "scaled")
    pred = _predictions(run, vectors, k, partitioned=partitioned)
    saved = _save_predictions(run, pred)
    return saved.select("image", "split", "label", "prediction")


def classify_tree_knn(spark: SparkSession, folder: str) -> DataFrame:
    """The default classifier: a 2-nearest-neighbour vote over a partitioned search."""
    return _classify_with(spark, folder, "tree", 2, partitioned=True)


def classify_l1_knn(spark: SparkSession, folder: str) -> DataFrame:
    """A 2-nearest-neighbour vote after dividing each vector by its L1 norm."""
    return _classify_with(spark, folder, "l1", 2, lambda run, v: l1_normalize(v))


def _standardized(run: Corpus, vectors: DataFrame) -> DataFrame:
    stats = run.save(fit_standardizer(vectors.filter(F.col("split") == "train")), "scaler")
    return apply_standardizer(vectors, stats)


def classify_standardized_knn(spark: SparkSession, folder: str) -> DataFrame:
    """A 2-nearest-neighbour vote after standardising entries with train means and deviations."""
    return _classify_with(spark, folder, "standard", 2, _standardized)


def _projected(run: Corpus, vectors: DataFrame, k: int = 50) -> DataFrame:
    model = fit_pca(vectors.filter(F.col("split") == "train"), k)
    model.write().overwrite().save(f"{run.run_dir}/pca_model")
    return apply_pca(vectors, model)


def classify_pca_knn(spark: SparkSession, folder: str) -> DataFrame:
    """A 3-nearest-neighbour vote on at most 50 principal components fitted on train."""
    return _classify_with(spark, folder, "pca", 3, _projected)


def l1_normalize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each image vector divided by the sum of its absolute entries."""
    run = Corpus(spark, folder)
    return l1_normalize(run.vectors(saved=False)).select("image", "label", "features")


def standardize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry minus its train mean, over its train sample deviation (0 where that is 0)."""
    run = Corpus(spark, folder, "standard")
    return _standardized(run, run.vectors()).select("image", "split", "features")


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Image vectors projected on the top 50 principal components of the train vectors."""
    run = Corpus(spark, folder, "pca")
    return _projected(run, run.vectors()).select("image", "split", "features")


def knn_k_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """Test accuracy of the k-nearest-neighbour vote for each k, from one search for the largest k."""
    run = Corpus(spark, folder, "sweep")
    vectors = run.vectors()
    train = vectors.filter(F.col("split") == "train").withColumn("neighbor_label", F.col("label"))
    test = vectors.filter(F.col("split") == "test")
    near = knn_join(test, train, max(ks), carry=["neighbor_label"])
    near = run.save(near, "neighbors")
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    # A neighbour of rank r votes for every k >= r.
    per_k = near.withColumn("k", F.explode(F.sequence(F.col("rank"), F.lit(max(ks))))).filter(
        F.col("k").isin(list(ks))
    )
    votes = per_k.groupBy("k", "query", F.col("neighbor_label").alias("prediction")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    votes = votes.join(sizes.withColumnRenamed("label", "prediction"), "prediction", "left")
    w = Window.partitionBy("k", "query").orderBy(
        F.col("votes").desc(), F.coalesce(F.col("size"), F.lit(0)).desc(), F.col("prediction")
    )
    won = votes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    truth = test.select(F.col("image").alias("query"), "label")
    scored = truth.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks]))).join(
        won.select("k", "query", "prediction"), ["k", "query"], "left"
    )
    hit = F.coalesce((F.col("label") == F.col("prediction")).cast("int"), F.lit(0))
    return scored.groupBy("k").agg((F.sum(hit) / F.count(F.lit(1))).alias("accuracy"))


def cross_validate_knn(
    spark: SparkSession, folder: str, ks: tuple[int, ...] = (1, 3, 5, 7, 9), folds: int = 5
) -> DataFrame:
    """Choose k by five-fold cross-validation on train images, scored by weighted F1, then refit.

    One exact search gives every train image its nearest train images outside
    its own fold, for the largest k; each k then votes from a prefix of that
    list (most votes, ties to the smaller class name). The chosen k is refitted
    on all train images and its test predictions are saved.
    """
    run = Corpus(spark, folder, "cross_validation")
    vectors = run.vectors()
    train = vectors.filter(F.col("split") == "train").withColumn(
        "fold", F.pmod(seeded_hash("fold", "image"), F.lit(folds))
    )
    train = train.withColumn("neighbor_label", F.col("label"))
    near = knn_join(train, train, max(ks), query_group="fold", corpus_group="fold", carry=["neighbor_label"])
    near = run.save(near, "fold_neighbors")
    k_values = F.array(*[F.lit(k) for k in ks])
    per_k = near.withColumn("k", F.explode(F.filter(k_values, lambda k: k >= F.col("rank"))))
    votes = per_k.groupBy("k", "query", F.col("neighbor_label").alias("prediction")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    w = Window.partitionBy("k", "query").orderBy(F.col("votes").desc(), F.col("prediction"))
    won = votes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    truth = train.select(F.col("image").alias("query"), "label", "fold").withColumn("k", F.explode(k_values))
    pred = truth.join(won.select("k", "query", "prediction"), ["k", "query"], "left")
    per_fold = ev.weighted_f1(pred, by=["k", "fold"])
    scores = per_fold.groupBy("k").agg(F.avg("weighted_f1").alias("mean_f1"))
    # Scores equal up to rounding noise tie, and a tie goes to the smaller k.
    best = Window.orderBy(F.round("mean_f1", 12).desc(), F.col("k"))
    # One row per candidate k: the global ordering runs over a table of len(ks) rows.
    scores = scores.withColumn("chosen", F.row_number().over(best) == 1).select(
        F.col("k").cast("int").alias("k"), "mean_f1", "chosen"
    )
    scores = run.save(scores, "scores")
    chosen = scores.filter("chosen").first()
    if chosen is not None:
        test_pred = _predictions(run, vectors.filter(F.col("split") == "train").unionByName(
            vectors.filter(F.col("split") == "test")), int(chosen["k"]), size_ties=False)
        _save_predictions(run, test_pred.filter(F.col("split") == "test"), "test_predictions")
    return scores


#: Reference SQL: accuracy of the nearest-train-image class per split.
NEAREST_TRAIN_ACCURACY_SQL = (
    IMAGE_VECTORS_SQL
    + TRAIN_PAIRS_SQL
    + """
SELECT split, count(*) AS images, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS correct,
       sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM nearest GROUP BY split
"""
)

#: Reference SQL: nearest-train-image predictions for every image.
NEAREST_TRAIN_PREDICTIONS_SQL = (
    IMAGE_VECTORS_SQL
    + TRAIN_PAIRS_SQL
    + """
SELECT image, split, label, prediction, label = prediction AS correct FROM nearest
"""
)

#: Reference SQL: test images per true and predicted class.
NEAREST_TRAIN_CONFUSION_SQL = (
    IMAGE_VECTORS_SQL
    + TRAIN_PAIRS_SQL
    + """
SELECT label, prediction, count(*) AS images FROM nearest WHERE split = 'test' GROUP BY label, prediction
"""
)

_PER_CLASS_SQL = """, test AS (SELECT * FROM nearest WHERE split = 'test'),
classes AS (SELECT label FROM test UNION SELECT prediction FROM test),
per AS (
  SELECT c.label,
         (SELECT count(*) FROM test t WHERE t.label = c.label AND t.prediction = c.label) AS tp,
         (SELECT count(*) FROM test t WHERE t.prediction = c.label) AS predicted,
         (SELECT count(*) FROM test t WHERE t.label = c.label) AS support
  FROM classes c
)
"""

#: Reference SQL: precision, recall, F1 and support per class on test images.
NEAREST_TRAIN_CLASS_REPORT_SQL = (
    IMAGE_VECTORS_SQL
    + TRAIN_PAIRS_SQL
    + _PER_CLASS_SQL
    + """, pr AS (
  SELECT label, CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
         CASE WHEN support > 0 THEN tp / support END AS recall, support FROM per
)
SELECT label, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1, support
FROM pr
"""
)

#: Reference SQL: support-weighted F1 on test images.
NEAREST_TRAIN_WEIGHTED_F1_SQL = (
    IMAGE_VECTORS_SQL
    + TRAIN_PAIRS_SQL
    + _PER_CLASS_SQL
    + """, pr AS (
  SELECT label, support, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r FROM per
)
SELECT sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * support) / sum(support) AS weighted_f1 FROM pr
"""
)

#: Reference SQL: the five nearest train images of every test image.
TEST_KNN_SQL = (
    IMAGE_VECTORS_SQL
    + TRAIN_PAIRS_SQL
    + """
SELECT query, rank, neighbor, distance FROM ranked WHERE split = 'test' AND rank <= 5
"""
)

#: Reference SQL: the split of every image with keypoints.
SPLIT_SQL = IMAGE_VECTORS_SQL + "SELECT image, label, split FROM vectors"

#: Reference SQL: five-fold cross-validation of k over train images.
CROSS_VALIDATION_SQL = (
    IMAGE_VECTORS_SQL
    + """, tr AS (SELECT *, ('0x' || substr(md5('fold:' || image), 1, 8))::BIGINT % 5 AS fold
           FROM vectors WHERE split = 'train'),
pairs AS (SELECT q.image AS query, q.label, q.fold, c.image AS neighbor, c.label AS neighbor_label,
                 list_sum(list_transform(range(1, len(q.features) + 1),
                                         lambda i: (q.features[i] - c.features[i]) ^ 2)) AS distance
          FROM tr q JOIN tr c ON c.fold <> q.fold),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY distance, neighbor) AS rank FROM pairs),
ks AS (SELECT unnest([1, 3, 5, 7, 9]) AS k),
votes AS (SELECT ks.k, r.query, r.neighbor_label AS prediction, count(*) AS votes
          FROM ranked r JOIN ks ON r.rank <= ks.k GROUP BY ALL),
won AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, query ORDER BY votes DESC, prediction) AS r
                       FROM votes) WHERE r = 1),
pred AS (SELECT ks.k, t.image, t.label, t.fold, w.prediction FROM tr t CROSS JOIN ks
         LEFT JOIN won w ON w.k = ks.k AND w.query = t.image),
classes AS (SELECT DISTINCT k, fold, label FROM pred UNION SELECT DISTINCT k, fold, prediction FROM pred
            WHERE prediction IS NOT NULL),
per AS (SELECT c.k, c.fold, c.label,
               (SELECT count(*) FROM pred p WHERE p.k = c.k AND p.fold = c.fold AND p.label = c.label
                                            AND p.prediction = c.label) AS tp,
               (SELECT count(*) FROM pred p WHERE p.k = c.k AND p.fold = c.fold AND p.prediction = c.label) AS predicted,
               (SELECT count(*) FROM pred p WHERE p.k = c.k AND p.fold = c.fold AND p.label = c.label) AS support
        FROM classes c),
pr AS (SELECT k, fold, support, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
              CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r FROM per),
f AS (SELECT k, fold, sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * support) / sum(support) AS f1
      FROM pr GROUP BY k, fold),
m AS (SELECT k, avg(f1) AS mean_f1 FROM f GROUP BY k)
SELECT k, mean_f1, row_number() OVER (ORDER BY round(mean_f1, 12) DESC, k) = 1 AS chosen FROM m
"""
)


def _vote_sql(k: int) -> str:
    """Reference SQL tail: a k-nearest-train vote over the CTE ``scaled`` (image, split, label, features)."""
    return f""", pairs AS (
  SELECT q.image, c.image AS neighbor, c.label AS neighbor_label,
         list_sum(list_transform(range(1, len(q.features) + 1),
                                 lambda i: (q.features[i] - c.features[i]) ^ 2)) AS distance
  FROM scaled q JOIN scaled c ON c.split = 'train'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image ORDER BY distance, neighbor) AS rank FROM pairs
), sizes AS (
  SELECT label AS prediction, count(*) AS size FROM scaled WHERE split = 'train' GROUP BY label
), votes AS (
  SELECT image, neighbor_label AS prediction, count(*) AS votes FROM ranked WHERE rank <= {k} GROUP BY ALL
), won AS (
  SELECT image, prediction FROM (
    SELECT v.image, v.prediction,
           row_number() OVER (PARTITION BY v.image ORDER BY v.votes DESC, coalesce(s.size, 0) DESC, v.prediction) AS r
    FROM votes v LEFT JOIN sizes s ON s.prediction = v.prediction) WHERE r = 1
)
SELECT s.image, s.split, s.label, w.prediction FROM scaled s LEFT JOIN won w ON w.image = s.image
"""


_L1_SCALED_SQL = """, normed AS (
  SELECT *, list_sum(list_transform(features, lambda v: abs(v))) AS l1 FROM vectors
), scaled AS (
  SELECT image, split, label,
         CASE WHEN l1 > 0 THEN list_transform(features, lambda v: v / l1) ELSE features END AS features
  FROM normed
)
"""

_STANDARD_SCALED_SQL = """, entries AS (
  SELECT image, split, generate_subscripts(features, 1) AS pos, unnest(features) AS v FROM vectors
), st AS (
  SELECT pos, avg(v) AS mean, stddev_samp(v) AS sd FROM entries WHERE split = 'train' GROUP BY pos
), z AS (
  SELECT e.image, e.pos, CASE WHEN st.sd > 0 THEN (e.v - st.mean) / st.sd ELSE 0.0 END AS z
  FROM entries e JOIN st USING (pos)
), scaled AS (
  SELECT v.image, v.split, v.label, list(z.z ORDER BY z.pos) AS features
  FROM z JOIN vectors v USING (image) GROUP BY v.image, v.split, v.label
)
"""

#: Reference SQL: vectors divided by their L1 norm.
L1_NORMALIZE_SQL = IMAGE_VECTORS_SQL + _L1_SCALED_SQL + "SELECT image, label, features FROM scaled"

#: Reference SQL: entries standardised with train means and sample deviations.
STANDARDIZE_SQL = IMAGE_VECTORS_SQL + _STANDARD_SCALED_SQL + "SELECT image, split, features FROM scaled"

#: Reference SQL: 2-nearest-neighbour vote on L1-normalised vectors.
CLASSIFY_L1_SQL = IMAGE_VECTORS_SQL + _L1_SCALED_SQL + _vote_sql(2)

#: Reference SQL: 2-nearest-neighbour vote on standardised vectors.
CLASSIFY_STANDARDIZED_SQL = IMAGE_VECTORS_SQL + _STANDARD_SCALED_SQL + _vote_sql(2)

#: Reference SQL: test accuracy of the k-nearest-train vote for k = 1..10.
K_SWEEP_SQL = (
    IMAGE_VECTORS_SQL
    + """, pairs AS (
  SELECT q.image, q.label, c.image AS neighbor, c.label AS neighbor_label,
         list_sum(list_transform(range(1, len(q.features) + 1),
                                 lambda i: (q.features[i] - c.features[i]) ^ 2)) AS distance
  FROM vectors q JOIN vectors c ON c.split = 'train' WHERE q.split = 'test'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY image ORDER BY distance, neighbor) AS rank FROM pairs
), ks AS (SELECT unnest(range(1, 11)) AS k),
sizes AS (SELECT label AS prediction, count(*) AS size FROM vectors WHERE split = 'train' GROUP BY label),
votes AS (SELECT ks.k, r.image, r.neighbor_label AS prediction, count(*) AS votes
          FROM ranked r JOIN ks ON r.rank <= ks.k GROUP BY ALL),
won AS (SELECT k, image, prediction FROM (
  SELECT v.k, v.image, v.prediction, row_number() OVER (
    PARTITION BY v.k, v.image ORDER BY v.votes DESC, coalesce(s.size, 0) DESC, v.prediction) AS r
  FROM votes v LEFT JOIN sizes s ON s.prediction = v.prediction) WHERE r = 1),
tests AS (SELECT ks.k, v.image, v.label FROM vectors v CROSS JOIN ks WHERE v.split = 'test')
SELECT t.k, avg(CASE WHEN t.label = w.prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM tests t LEFT JOIN won w ON w.k = t.k AND w.image = t.image GROUP BY t.k
"""
)
