"""How the classifier would have done: every month is classified from the months before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelwords.functions.columns import utc_date
from pixelwords.operators.neighbors import knn_join
from pixelwords.operators.vectors import image_vectors
from pixelwords.operators.weighting import iif, image_count, weigh_counts, word_stats
from pixelwords.plans.common import IMAGE_VECTORS_SQL, Corpus


def month_predictions(counts: DataFrame, month: str, size: int) -> DataFrame:
    """``month``, ``image``, ``label``, ``prediction`` for the images of one month, from nothing but earlier months.

    ``counts`` are word counts with the ``month`` of their image. Word statistics and the nearest train image both
    come from earlier months; words unknown then weigh nothing.
    """
    past, present = counts.filter(F.col("month") < month), counts.filter(F.col("month") == month)
    stats = iif(word_stats(past), image_count(past))
    train, test = (image_vectors(weigh_counts(rows, stats), size) for rows in (past, present))
    near = knn_join(test, train.withColumn("neighbor_label", F.col("label")), 1, carry=["neighbor_label"])
    found = test.select("image", "label").join(near.select(F.col("query").alias("image"), F.col("neighbor_label").alias("prediction")), "image")
    return found.select(F.lit(month).alias("month"), "image", "label", "prediction")


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per UTC month of a nearest-image classifier fitted on all earlier months; predictions are saved for each month.

    The first month has nothing to learn from and gives no row. Later images never change a month's row.
    """
    run = Corpus(spark, folder, "backtest")
    words = run.assigned().withColumn("month", F.date_format(utc_date("extracted_at"), "yyyy-MM"))
    counts = run.save(words.groupBy("cluster", "image", "month").agg(F.count(F.lit(1)).alias("kpsCount")), "word_counts")
    counts = counts.withColumn("label", F.element_at(F.split("image", "/"), -2))
    images = counts.groupBy("month").agg(F.countDistinct("image").alias("test_images"))
    earlier = F.sum("test_images").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each month of the collection.
    images = run.save(images.withColumn("train_images", earlier).filter("train_images > 0"), "months")
    paths = []
    for month in sorted(r.month for r in images.select("month").collect()):
        paths.append(f"{run.run_dir}/predictions/{month}")
        month_predictions(counts, month, run.vocabulary_size).write.parquet(paths[-1])
    if not paths:
        return spark.createDataFrame([], "month string, train_images long, test_images long, correct long, accuracy double")
    hits = spark.read.parquet(*paths).groupBy("month").agg(F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    return images.join(hits, "month").select(
        "month", "train_images", "test_images", "correct", (F.col("correct") / F.col("test_images")).alias("accuracy")
    )


#: Reference SQL: the same by comparing every image with all images of earlier months, word by word.
BACKTEST_SQL = (
    IMAGE_VECTORS_SQL
    + """, dated AS (
  SELECT l.image, strftime(l.latest_at AT TIME ZONE 'UTC', '%Y-%m') AS month, string_split(l.image, '/')[-2] AS label
  FROM latest l WHERE l.image IN (SELECT image FROM counts)
), pairs AS (
  SELECT q.month, q.image, q.label, t.image AS train, t.label AS train_label FROM dated q JOIN dated t ON t.month < q.month
), sizes AS (
  SELECT month, count(DISTINCT train) AS train_images, count(DISTINCT image) AS test_images FROM pairs GROUP BY month
), fitted AS (
  SELECT s.month, c.cluster, (ln(any_value(s.train_images) / count(*)) + 3) / sum(c.n) AS factor
  FROM sizes s JOIN dated d ON d.month < s.month JOIN counts c ON c.image = d.image GROUP BY s.month, c.cluster
), far AS (
  SELECT p.month, p.image, p.label, p.train, p.train_label,
         sum((f.factor * (coalesce(a.n, 0) - coalesce(b.n, 0))) ^ 2) AS distance
  FROM pairs p JOIN fitted f ON f.month = p.month
  LEFT JOIN counts a ON a.image = p.image AND a.cluster = f.cluster
  LEFT JOIN counts b ON b.image = p.train AND b.cluster = f.cluster
  GROUP BY ALL
), nearest AS (
  SELECT *, row_number() OVER (PARTITION BY image ORDER BY distance, train) AS r FROM far
)
SELECT month, train_images, test_images, count(*) FILTER (label = train_label) AS correct,
       count(*) FILTER (label = train_label) / test_images AS accuracy
FROM nearest JOIN sizes USING (month) WHERE r = 1 GROUP BY month, train_images, test_images"""
)
