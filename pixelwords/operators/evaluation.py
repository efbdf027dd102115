"""Scores and reports over prediction and vector tables. All are aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy_by_split(pred: DataFrame, split: str = "split") -> DataFrame:
    """``(split, images, correct, accuracy)``; a missing prediction counts as wrong."""
    hit = F.coalesce((F.col("label") == F.col("prediction")).cast("int"), F.lit(0))
    agg = pred.groupBy(split).agg(F.count(F.lit(1)).alias("images"), F.sum(hit).cast("bigint").alias("correct"))
    return agg.select(
        F.col(split).alias("split"), "images", "correct", (F.col("correct") / F.col("images")).alias("accuracy")
    )


def accuracy(pred: DataFrame) -> DataFrame:
    """One row: images, correct, accuracy."""
    hit = F.coalesce((F.col("label") == F.col("prediction")).cast("int"), F.lit(0))
    agg = pred.agg(F.count(F.lit(1)).alias("images"), F.sum(hit).cast("bigint").alias("correct"))
    return agg.select("images", "correct", (F.col("correct") / F.col("images")).alias("accuracy"))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """``(label, prediction, images)`` for every pair that occurs."""
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("images"))


def _per_class(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, label, tp, predicted, support)`` for every class that is true or predicted."""
    by = by or []
    hit = F.coalesce((F.col("label") == F.col("prediction")).cast("int"), F.lit(0))
    truth = pred.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("support"), F.sum(hit).alias("tp"))
    guessed = pred.filter(F.col("prediction").isNotNull()).groupBy(*by, F.col("prediction").alias("label")).agg(
        F.count(F.lit(1)).alias("predicted")
    )
    both = truth.join(guessed, [*by, "label"], "full_outer")
    return both.select(
        *by,
        "label",
        F.coalesce(F.col("tp"), F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce(F.col("predicted"), F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"),
    )


def class_report(pred: DataFrame) -> DataFrame:
    """``(label, precision, recall, f1, support)``; a ratio with a zero denominator is null."""
    per = _per_class(pred)
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    staged = per.select("label", p.alias("precision"), r.alias("recall"), "support")
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return staged.select("label", "precision", "recall", f1.alias("f1"), "support")


def weighted_f1(pred: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The F1 of each class weighted by its true rows (precision 0 if never predicted); one row per ``by`` group."""
    by = by or []
    per = _per_class(pred, by)
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return per.groupBy(*by).agg((F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def label_distribution(images: DataFrame) -> DataFrame:
    """Distinct images per (split, label), per split (label null) and in total (both null)."""
    return (
        images.rollup("split", "label")
        .agg(F.countDistinct("image").alias("images"))
        .filter(F.col("images") > 0)
        .select("split", "label", "images")
    )


def feature_summary(df: DataFrame, features: str = "features", position: str = "position") -> DataFrame:
    """Per vector position: count, mean, sample deviation, minimum and maximum.

    Exploding keeps every aggregate partial: each task combines its rows into
    one running summary per position before the shuffle.
    """
    entries = df.select(F.posexplode(features).alias(position, "_v"))
    return entries.groupBy(position).agg(
        F.count("_v").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
