"""Classify images while their keypoints stream in.

Word statistics and train images are frozen and saved before the stream starts. For
every other image the stream keeps a state: its newest extraction run, the keypoints
seen of that run, and how often each word occurs. Rows of an older run are ignored and
a newer run starts afresh, so the final state does not depend on the order or size of
batches. An image whose state changes is classified again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelwords.functions.columns import is_valid_keypoint, parent_folder, split_of
from pixelwords.operators.inverted import search_postings
from pixelwords.operators.vocabulary import assign_words, centroid_matrix
from pixelwords.operators.weighting import apply_word_stats, fit_word_stats
from pixelwords.plans.common import Corpus
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import path_kind, read_table, save_stage
from pixelwords.streaming.jobs import run_until_caught_up, table_stream

_STATE = "run long, ids binary, counts binary, version long"
_COUNTS = "image string, version long, counts array<int>"


def count_words(words: int):
    """The state function: keypoints of an image's newest run per word, each ``kp_id`` once."""

    def update(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        run, ids, counts, version = state.get if state.exists else (None, b"", b"", 0)
        ids, counts = np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int32)
        counts = counts.copy() if len(counts) else np.zeros(words, np.int32)
        before = (run, len(ids))
        for rows in frames:
            newest = int(rows["run"].max())
            if run is None or newest > run:
                run, ids, counts = newest, np.zeros(0, np.int64), np.zeros(words, np.int32)
            rows = rows[(rows["run"] == run) & (rows["cluster"] >= 0)].drop_duplicates("kp_id")
            rows = rows[~np.isin(rows["kp_id"], ids)]
            ids = np.concatenate([ids, rows["kp_id"].to_numpy(np.int64)])
            counts += np.bincount(rows["cluster"], minlength=words).astype(np.int32)
        if (run, len(ids)) != before:
            state.update((run, ids.tobytes(), counts.tobytes(), version + 1))
            yield pd.DataFrame({"image": [key[0]], "version": [version + 1], "counts": [counts.tolist()]})

    return update


def classify_stream(
    keypoints: DataFrame, vocabulary: np.ndarray, stats: DataFrame, train: DataFrame, sink: str, checkpoint: str
) -> None:
    """Write to ``sink`` the class of the train image nearest to each image of the stream, again whenever it changes.

    ``stats`` are frozen word statistics, ``train`` has ``image``, ``cluster``, ``weight``. Rows have ``image``,
    ``version`` (the highest one counts), ``keypoints`` and ``prediction``. A batch that runs again writes the same rows.
    """
    # Invalid rows tell of a newer run too, so they stay, without a word.
    valid = F.coalesce(is_valid_keypoint(), F.lit(False))
    blank = F.transform(F.sequence(F.lit(1), F.lit(vocabulary.shape[1])), lambda _: F.lit(0).cast("tinyint"))
    rows = keypoints.select(
        "image", F.unix_micros("extracted_at").alias("run"), "kp_id", valid.alias("valid"),
        F.when(valid, F.col("descriptor")).otherwise(blank).alias("descriptor"),
    )
    rows = assign_words(rows, vocabulary, distance=None)
    rows = rows.select("image", "run", "kp_id", F.when(F.col("valid"), F.col("cluster")).otherwise(-1).alias("cluster"))
    counts = rows.groupBy("image").applyInPandasWithState(count_words(len(vocabulary)), _COUNTS, _STATE, "update", "NoTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = save_stage(batch, f"{sink}_counts/batch={batch_id}")
        factors = stats.select("cluster", (F.col("iif") / F.col("kpsInCluster")).alias("factor"))
        words = seen.select("image", F.posexplode("counts").alias("cluster", "n")).filter("n > 0")
        words = words.join(factors, "cluster", "left")
        asked = words.select(F.col("image").alias("query"), "cluster", (F.col("n") * F.coalesce("factor", F.lit(0.0))).alias("weight"))
        near = search_postings(asked, train, 1).select(F.col("query").alias("image"), parent_folder(F.col("image")).alias("prediction"))
        total = F.aggregate("counts", F.lit(0), lambda a, n: a + n).alias("keypoints")
        seen.select("image", "version", total).join(near, "image", "left").write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def latest_predictions(spark: SparkSession, sink: str) -> DataFrame:
    """``image``, ``label``, ``prediction`` of every image that has keypoints by now."""
    if path_kind(spark, sink) is None:
        return spark.createDataFrame([], "image string, label string, prediction string")
    newest = spark.read.parquet(sink).groupBy("image").agg(F.max(F.struct("version", "keypoints", "prediction")).alias("last"))
    newest = newest.filter("last.keypoints > 0")
    return newest.select("image", parent_folder("image").alias("label"), F.col("last.prediction").alias("prediction"))


def freeze_train(run: Corpus) -> tuple[DataFrame, DataFrame]:
    """Saved word statistics of the train images, and their weights (``image``, ``cluster``, ``weight``)."""
    train = run.save(run.assigned().filter(split_of("image") == "train").select("image", "cluster"), "train_words")
    stats = run.save(fit_word_stats(train), "word_stats")
    weights = apply_word_stats(train, stats).select("image", "cluster", F.col("cfIif").alias("weight"))
    return stats, run.save(weights, "train_weights")


def classify_new_images_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of held-out images as their keypoints stream in, with statistics and train images frozen beforehand."""
    base = new_run_dir(spark, "stream_classes")
    stats, train = freeze_train(Corpus(spark, folder, "stream_train"))
    arrivals = table_stream(spark, folder, "keypoints").filter(split_of("image") == "test")
    vocabulary = centroid_matrix(read_table(spark, folder, "centroids"))
    classify_stream(arrivals, vocabulary, stats, train, f"{base}/output", f"{base}/checkpoint")
    return latest_predictions(spark, f"{base}/output")
