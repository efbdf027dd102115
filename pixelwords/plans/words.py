"""Jobs on keypoints, the visual vocabulary and the CF-IIF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelwords.functions.columns import parent_folder, split_of
from pixelwords.operators import evaluation as ev
from pixelwords.operators.keypoints import (
    filter_keypoints as filter_rows,
    validation_reasons,
)
from pixelwords.operators.vectors import image_vectors, wide_dictionary
from pixelwords.operators.vocabulary import (
    assign_words,
    vocabulary_inertia as inertia,
    vocabulary_size as size_of,
)
from pixelwords.operators.weighting import apply_word_stats, cluster_usage, fit_word_stats
from pixelwords.plans.common import IMAGE_VECTORS_SQL, Corpus


def assign_visual_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every current valid keypoint with its nearest word of the saved vocabulary and the distance to it."""
    run = Corpus(spark, folder)
    return run.assigned().select("kp_id", "image", "label", "cluster", "distance")


def cf_iif_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The CF-IIF weight table, one row per (word, image), saved as a stage."""
    run = Corpus(spark, folder, "weights")
    return run.save(run.weights(), "weights")


def pivot_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One 256-entry CF-IIF vector per image with keypoints: the saved image dictionary."""
    run = Corpus(spark, folder, "dictionary")
    return run.vectors().select("image", "label", "features")


def export_dictionary_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary in wide form: image, one column per observed cluster id in string order, label."""
    run = Corpus(spark, folder)
    return wide_dictionary(run.weights())


def cluster_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, used or not: images and keypoints using it, its iif and its share of keypoints."""
    run = Corpus(spark, folder)
    return cluster_usage(run.counts(), run.table("centroids"))


def vocabulary_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: members, distinct images, summed and mean squared distance to the centroid."""
    run = Corpus(spark, folder)
    return inertia(run.assigned(), run.table("centroids"))


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary size for the current valid keypoints: one word per 10,000, at least 2."""
    run = Corpus(spark, folder)
    return size_of(run.keypoints(["kp_id", "image", "extracted_at"]))


def class_top_visual_words(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Each class's ten words with the highest summed weight over its images."""
    run = Corpus(spark, folder)
    scores = run.weights().groupBy("label", "cluster").agg(F.sum("cfIif").alias("score"))
    w = Window.partitionBy("label").orderBy(F.col("score").desc(), F.col("cluster"))
    ranked = scores.filter(F.col("score") > 0).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("label", "rank", "cluster", "score")


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every vector entry over all images."""
    run = Corpus(spark, folder)
    return ev.feature_summary(run.vectors(saved=False)).select("position", "count", "mean", "stddev", "min", "max")


def descriptor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each descriptor dimension."""
    run = Corpus(spark, folder)
    entries = run.keypoints().select(F.posexplode("descriptor").alias("dimension", "v"))
    return entries.groupBy("dimension").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").cast("int").alias("min"),
        F.max("v").cast("int").alias("max"),
    )


def approx_descriptor_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each descriptor dimension from mergeable quantile sketches.

    ``accuracy`` bounds the rank error to about 1/accuracy of the rows, with
    memory per dimension fixed by it rather than by the row count.
    """
    run = Corpus(spark, folder)
    entries = run.keypoints().select(F.posexplode("descriptor").alias("dimension", "v"))
    q = entries.groupBy("dimension").agg(F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"))
    return q.select("dimension", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_images_per_cluster(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct images per word from a HyperLogLog sketch of fixed size per word."""
    run = Corpus(spark, folder)
    return run.assigned().groupBy("cluster").agg(
        F.approx_count_distinct("image", rsd).cast("bigint").alias("images_estimate")
    )


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Classes numbered from 0 by images with keypoints, most first, ties by name."""
    run = Corpus(spark, folder)
    per = run.images().groupBy(parent_folder("image").alias("label")).agg(F.count("image").alias("images"))
    # One row per class: the global ordering runs over a table bounded by the class count.
    w = Window.orderBy(F.col("images").desc(), F.col("label"))
    return per.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Images per (split, class), per split and in total."""
    run = Corpus(spark, folder)
    images = run.images().select("image", parent_folder("image").alias("label"), split_of("image").alias("split"))
    return ev.label_distribution(images)


def filter_keypoints(spark: SparkSession, folder: str) -> DataFrame:
    """Valid keypoints of all runs, each kp_id once, with the descriptor as doubles."""
    return filter_rows(Corpus(spark, folder).table("keypoints"))


def latest_extraction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the keypoint log into an empty current table: each image's newest run, each kp_id once.

    The merge rewrites only the image buckets it touches and is idempotent, so
    a stopped merge is simply run again and merging again changes nothing.
    """
    from pixelwords.operators.upsert import merge_latest

    run = Corpus(spark, folder, "current_keypoints")
    return merge_latest(run.spark, f"{run.run_dir}/table", run.table("keypoints"))


def descriptor_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The first failing rule of every distinct keypoint record; good rows and failures are saved apart."""
    run = Corpus(spark, folder, "validation")
    checked = run.save(validation_reasons(run.table("keypoints")), "checked")
    clean = checked.filter(F.col("reason").isNull())
    clean.select("kp_id", "image", "label", "x", "y", "energy", "descriptor", "extracted_at").write.mode(
        "overwrite"
    ).parquet(f"{run.run_dir}/clean_keypoints")
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{run.run_dir}/quarantine")
    checked.groupBy("reason").count().write.mode("overwrite").parquet(f"{run.run_dir}/reason_counts")
    return checked.select("kp_id", "image", "copies", "reason")


def conflicting_image_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Images whose extractor-written labels differ from their class folder."""
    kp = Corpus(spark, folder).table("keypoints").select("image", "label")
    folder_name = parent_folder("image")
    per = kp.groupBy("image").agg(
        F.array_sort(F.collect_set("label")).alias("written"),
        F.sum((F.col("label").isNotNull() & (F.col("label") != folder_name)).cast("int")).alias("conflict_rows"),
    )
    return per.filter(F.col("conflict_rows") > 0).select(
        "image", folder_name.alias("folder"), "written", F.col("conflict_rows").cast("bigint")
    )


def _train_only(run: Corpus) -> tuple[DataFrame, DataFrame]:
    """Word statistics fitted on train images, saved, and the weights of all images under them."""
    assigned = run.save(run.assigned(), "assigned").withColumn("split", split_of("image"))
    stats = run.save(fit_word_stats(assigned.filter(F.col("split") == "train")), "word_stats")
    return assigned, stats


def cf_iif_train_only(spark: SparkSession, folder: str) -> DataFrame:
    """CF-IIF weights of every image under word statistics fitted on train images only."""
    run = Corpus(spark, folder, "train_stats")
    assigned, stats = _train_only(run)
    weights = apply_word_stats(assigned, stats)
    return weights.select("cluster", "image", split_of("image").alias("split"), "kpsCount", "cf", "cfIif")


def classify_new_images(spark: SparkSession, folder: str) -> DataFrame:
    """Test images classified by their nearest train image under statistics frozen on train.

    The fitted statistics and train vectors are saved and loaded back, as a
    service would load them to score images that arrive later.
    """
    from pixelwords.operators.neighbors import knn_join

    run = Corpus(spark, folder, "frozen")
    assigned, _ = _train_only(run)
    stats = run.spark.read.parquet(f"{run.run_dir}/word_stats")
    weights = apply_word_stats(assigned, stats)
    vectors = image_vectors(weights, run.vocabulary_size).withColumn("split", split_of("image"))
    vectors = run.save(vectors, "vectors")
    train = run.save(vectors.filter(F.col("split") == "train"), "train_vectors")
    train = run.spark.read.parquet(f"{run.run_dir}/train_vectors").withColumn("neighbor_label", F.col("label"))
    test = vectors.filter(F.col("split") == "test")
    near = knn_join(test, train, 1, carry=["neighbor_label"])
    return test.select("image", "label").join(
        near.select(F.col("query").alias("image"), F.col("neighbor_label").alias("prediction")), "image", "left"
    )


def _fit_and_assign(run: Corpus, sample_rows: int | None, k: int | None, max_iter: int, seed: int) -> DataFrame:
    """Fit k-means on the current valid keypoints (or a seeded sample), save the vocabulary, assign all."""
    import math

    from pixelwords.functions.columns import sampled
    from pixelwords.operators.vocabulary import (
        KEYPOINTS_PER_WORD,
        fit_vocabulary,
        load_vocabulary,
        save_vocabulary,
    )

    kp = run.save(run.keypoints(), "keypoints")
    n = kp.count()
    if n == 0:
        raise ValueError("no valid keypoints to fit a vocabulary on")
    k = k or max(2, math.floor(n / KEYPOINTS_PER_WORD))
    fit_rows = kp
    if sample_rows is not None and n > sample_rows:
        # A hash of the id picks the sample: the same rows on every run and every retry.
        fit_rows = kp.filter(sampled(str(seed), F.col("kp_id").cast("string"), sample_rows / n))
    fitted = fit_vocabulary(fit_rows, k, "descriptor", max_iter=max_iter, seed=seed)
    save_vocabulary(fitted, f"{run.run_dir}/vocabulary")
    words = load_vocabulary(run.spark, f"{run.run_dir}/vocabulary")
    assigned = assign_words(kp, words, distance=None)
    out = assigned.select("kp_id", "image", parent_folder("image").alias("label"), "cluster")
    return run.save(out, "clustered_keypoints")


def quantise_keypoints(
    spark: SparkSession, folder: str, k: int | None = None, max_iter: int = 100, seed: int = 1234
) -> DataFrame:
    """Fit a k-means vocabulary on all current valid keypoints and assign each its nearest word.

    k is one word per 10,000 keypoints (at least 2) unless given. The
    vocabulary and the clustered keypoints are saved; assigning again from the
    saved vocabulary gives the same clusters.
    """
    return _fit_and_assign(Corpus(spark, folder, "quantise"), None, k, max_iter, seed)


def sampled_vocabulary_fit(
    spark: SparkSession,
    folder: str,
    sample_rows: int = 100_000,
    k: int | None = None,
    max_iter: int = 100,
    seed: int = 1234,
) -> DataFrame:
    """Fit the vocabulary on a seeded sample of about ``sample_rows`` keypoints, then assign every keypoint.

    The fit costs the same however large the collection grows; assignment
    stays a single pass with no shuffle.
    """
    return _fit_and_assign(Corpus(spark, folder, "sampled_quantise"), sample_rows, k, max_iter, seed)


#: Reference SQL: the nearest word of every current valid keypoint.
ASSIGN_WORDS_SQL = IMAGE_VECTORS_SQL + "SELECT kp_id, image, label, cluster, distance FROM words"

#: Reference SQL: the CF-IIF weight table.
CF_IIF_WEIGHTS_SQL = (
    IMAGE_VECTORS_SQL
    + """SELECT cluster, image, label, imgs AS imgsInCluster, kps AS kpsInCluster, n AS kpsCount,
       iif, cf, cfiif AS cfIif FROM weights"""
)

#: Reference SQL: the image dictionary.
PIVOT_VECTORS_SQL = IMAGE_VECTORS_SQL + "SELECT image, label, features FROM vectors"

#: Reference SQL: word usage over the whole vocabulary.
CLUSTER_USAGE_SQL = (
    IMAGE_VECTORS_SQL
    + """SELECT c.cluster, coalesce(s.imgs, 0) AS images, coalesce(s.kps, 0) AS keypoints,
       CASE WHEN s.imgs > 0 THEN ln((SELECT n_images FROM total) / s.imgs) + 3 END AS iif,
       coalesce(s.kps, 0) / (SELECT count(*) FROM words) AS share
FROM centroids c LEFT JOIN stats s USING (cluster)"""
)

#: Reference SQL: members and squared error per word.
INERTIA_SQL = (
    IMAGE_VECTORS_SQL
    + """, per AS (SELECT cluster, count(*) AS members, count(DISTINCT image) AS images, sum(distance) AS sse
          FROM words GROUP BY cluster)
SELECT c.cluster, coalesce(p.members, 0) AS members, coalesce(p.images, 0) AS images,
       coalesce(p.sse, 0.0) AS sse, CASE WHEN p.members > 0 THEN p.sse / p.members END AS mean_distance
FROM centroids c LEFT JOIN per p USING (cluster)"""
)

#: Reference SQL: the vocabulary size rule.
VOCABULARY_SIZE_SQL = (
    IMAGE_VECTORS_SQL
    + """SELECT count(*) AS keypoints, floor(0.0001 * count(*))::BIGINT AS raw_k,
       greatest(2, floor(0.0001 * count(*)))::BIGINT AS k FROM kp"""
)

#: Reference SQL: each class's ten highest-scoring words.
CLASS_TOP_WORDS_SQL = (
    IMAGE_VECTORS_SQL
    + """, scores AS (SELECT label, cluster, sum(cfiif) AS score FROM weights GROUP BY label, cluster),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY score DESC, cluster) AS rank
           FROM scores WHERE score > 0)
SELECT label, rank, cluster, score FROM ranked WHERE rank <= 10"""
)

#: Reference SQL: per-entry summary of the image vectors.
FEATURE_SUMMARY_SQL = (
    IMAGE_VECTORS_SQL
    + """, entries AS (SELECT generate_subscripts(features, 1) - 1 AS position, unnest(features) AS v FROM vectors)
SELECT position, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM entries GROUP BY position"""
)

#: Reference SQL: per-dimension summary of current valid descriptors.
DESCRIPTOR_SUMMARY_SQL = (
    IMAGE_VECTORS_SQL
    + """, entries AS (SELECT generate_subscripts(descriptor, 1) - 1 AS dimension, unnest(descriptor) AS v FROM kp)
SELECT dimension, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v)::INT AS min, max(v)::INT AS max
FROM entries GROUP BY dimension"""
)

#: Reference SQL: class numbering by image count.
INDEX_LABELS_SQL = (
    IMAGE_VECTORS_SQL
    + """, per AS (SELECT string_split(image, '/')[-2] AS label, count(DISTINCT image) AS images FROM kp GROUP BY 1)
SELECT label, images, (row_number() OVER (ORDER BY images DESC, label) - 1)::DOUBLE AS label_index FROM per"""
)

#: Reference SQL: class sizes per split with totals.
LABEL_DISTRIBUTION_SQL = (
    IMAGE_VECTORS_SQL
    + """, imgs AS (SELECT DISTINCT image, string_split(image, '/')[-2] AS label,
                CASE WHEN ('0x' || substr(md5('1234:' || image), 1, 8))::BIGINT % 100 < 70
                     THEN 'train' ELSE 'test' END AS split FROM kp)
SELECT split, label, count(DISTINCT image) AS images FROM imgs GROUP BY ROLLUP (split, label)"""
)

#: Reference SQL: valid keypoints of all runs as double vectors.
FILTER_KEYPOINTS_SQL = """
SELECT DISTINCT kp_id, image, string_split(image, '/')[-2] AS label, extracted_at,
       list_transform(descriptor, lambda v: v::DOUBLE) AS features
FROM keypoints
WHERE len(descriptor) = 128 AND energy >= 0.005 AND lower(energy::VARCHAR) NOT LIKE '%nan%'
"""

#: Reference SQL: each image's newest run, each kp_id once.
LATEST_UPSERT_SQL = """
WITH latest AS (SELECT image, max(extracted_at) AS latest_at FROM keypoints GROUP BY image)
SELECT DISTINCT k.kp_id, k.image, k.label, k.x, k.y, k.energy, k.descriptor, k.extracted_at
FROM keypoints k JOIN latest l ON k.image = l.image AND k.extracted_at = l.latest_at
"""

#: Reference SQL: the first failing validation rule of each keypoint record.
VALIDATION_SQL = """
WITH latest AS (SELECT image, max(extracted_at) AS latest_at FROM keypoints GROUP BY image),
per AS (SELECT kp_id, any_value(image) AS image, count(*) AS copies, any_value(extracted_at) AS extracted_at,
               any_value(descriptor) AS descriptor, any_value(energy) AS energy, any_value(label) AS label
        FROM keypoints GROUP BY kp_id)
SELECT p.kp_id, p.image, p.copies,
       CASE WHEN p.extracted_at < l.latest_at THEN 'superseded'
            WHEN p.descriptor IS NULL THEN 'no_descriptor'
            WHEN len(p.descriptor) <> 128 THEN 'bad_length'
            WHEN p.energy IS NULL OR lower(p.energy::VARCHAR) LIKE '%nan%' THEN 'bad_energy'
            WHEN p.energy < 0.005 THEN 'low_energy'
            WHEN p.label IS NULL OR trim(p.label) = '' THEN 'no_label' END AS reason
FROM per p JOIN latest l ON p.image = l.image
"""

#: Reference SQL: images whose written labels differ from their folder.
CONFLICTING_LABELS_SQL = """
WITH k AS (SELECT image, label, string_split(image, '/')[-2] AS folder FROM keypoints)
SELECT image, any_value(folder) AS folder, list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS written,
       count(*) FILTER (WHERE label IS NOT NULL AND label <> folder) AS conflict_rows
FROM k GROUP BY image HAVING count(*) FILTER (WHERE label IS NOT NULL AND label <> folder) > 0
"""

_TRAIN_STATS_SQL = """, tw AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('1234:' || image), 1, 8))::BIGINT % 100 < 70
                 THEN 'train' ELSE 'test' END AS split FROM words
), tcounts AS (
  SELECT cluster, image, count(*) AS n FROM tw WHERE split = 'train' GROUP BY ALL
), tstats AS (
  SELECT cluster, count(*) AS imgs, sum(n) AS kps FROM tcounts GROUP BY cluster
), tn AS (SELECT count(DISTINCT image) AS n_images FROM tcounts),
allcounts AS (SELECT cluster, image, split, count(*) AS n FROM tw GROUP BY ALL),
frozen AS (
  SELECT a.cluster, a.image, a.split, a.n AS kpsCount, a.n / s.kps AS cf,
         coalesce(a.n / s.kps * (ln(t.n_images / s.imgs) + 3), 0.0) AS cfIif
  FROM allcounts a LEFT JOIN tstats s USING (cluster) CROSS JOIN tn t
)
"""

#: Reference SQL: weights of every image under statistics fitted on train images.
CF_IIF_TRAIN_ONLY_SQL = IMAGE_VECTORS_SQL + _TRAIN_STATS_SQL + "SELECT * FROM frozen"

#: Reference SQL: test images classified under frozen train statistics.
CLASSIFY_NEW_IMAGES_SQL = (
    IMAGE_VECTORS_SQL
    + _TRAIN_STATS_SQL
    + """, fmap AS (
  SELECT image, any_value(split) AS split, map_from_entries(list(struct_pack(k := cluster, v := cfIif))) AS m
  FROM frozen GROUP BY image
), fv AS (
  SELECT image, split, string_split(image, '/')[-2] AS label,
         list_transform(range(0, (SELECT max(cluster) + 1 FROM centroids)),
                        lambda i: coalesce(m[i], 0.0)::DOUBLE) AS features FROM fmap
), pairs AS (
  SELECT q.image, q.label, c.label AS prediction, c.image AS neighbor,
         list_sum(list_transform(range(1, len(q.features) + 1),
                                 lambda i: (q.features[i] - c.features[i]) ^ 2)) AS distance
  FROM fv q JOIN fv c ON c.split = 'train' WHERE q.split = 'test'
)
SELECT image, label, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY image ORDER BY distance, neighbor) AS r FROM pairs) WHERE r = 1
"""
)
