"""Query-by-example retrieval, the similarity graph, near-duplicates and retrieval quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelwords.functions.columns import trim_space, utc_date
from pixelwords.operators import duplicates as dup
from pixelwords.operators.inverted import search_postings
from pixelwords.operators.keypoints import valid_keypoints
from pixelwords.operators.neighbors import knn_join
from pixelwords.operators.search_index import SearchIndex
from pixelwords.operators.vocabulary import assign_words
from pixelwords.operators.weighting import apply_word_stats, iif, image_count, word_stats
from pixelwords.plans.common import IMAGE_VECTORS_SQL, Corpus
from pixelwords.sources.keypoint_text import parse_keypoint_lines

#: Default number of results of a search request without k.
DEFAULT_K = 10

#: Cosine similarity from which two images count as near-duplicates.
NEAR_DUPLICATE_COSINE = 0.95


def _others(run: Corpus, k: int) -> DataFrame:
    """Every image's k nearest other images, with the neighbour's class."""
    vectors = run.vectors().withColumn("neighbor_label", F.col("label"))
    return knn_join(vectors, vectors, k, exclude_self=True, carry=["neighbor_label"])


def image_knn_graph(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each image linked to its five nearest other images, saved as a graph table."""
    run = Corpus(spark, folder, "knn_graph")
    graph = _others(run, k).select(F.col("query").alias("image"), "rank", "neighbor", "distance")
    return run.save(graph, "graph")


def leave_one_out_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per class, how often an image's nearest other image has its class."""
    run = Corpus(spark, folder, "loo")
    near = _others(run, 1).select(F.col("query").alias("image"), F.col("neighbor_label").alias("prediction"))
    scored = run.vectors().select("image", "label").join(near, "image", "left")
    hit = F.coalesce((F.col("label") == F.col("prediction")).cast("int"), F.lit(0))
    per = scored.groupBy("label").agg(F.count(F.lit(1)).alias("images"), F.sum(hit).cast("bigint").alias("correct"))
    return per.withColumn("accuracy", F.col("correct") / F.col("images"))


def retrieval_precision_at_k(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per class, the mean share of an image's five most similar images that share its class."""
    run = Corpus(spark, folder, "precision")
    near = _others(run, k)
    truth = run.vectors().select(F.col("image").alias("query"), "label")
    per_image = near.join(truth, "query").groupBy("query", "label").agg(
        F.avg((F.col("neighbor_label") == F.col("label")).cast("double")).alias("precision")
    )
    images = truth.join(per_image.select("query", "precision"), "query", "left")
    return images.groupBy("label").agg(
        F.count(F.lit(1)).alias("images"), F.avg("precision").alias("mean_precision")
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Each request_id once, image trimmed (case kept), a missing k set to the default."""
    # Retries repeat a request exactly, so a distinct over the row keeps one.
    return requests.distinct().select(
        "request_id",
        trim_space("image").alias("image"),
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).cast("int").alias("k"),
        "requested_at",
        "source",
    )


def request_status(requests: DataFrame, known_images: DataFrame) -> DataFrame:
    """Adds ``status``: bad_k (k < 1), else unknown_image (no keypoints), else ok."""
    known = known_images.select(F.col("image").alias("_known")).distinct()
    joined = requests.join(known, requests["image"] == known["_known"], "left")
    status = F.when(F.col("k") < 1, "bad_k").when(F.col("_known").isNull(), "unknown_image").otherwise("ok")
    return joined.withColumn("status", status).drop("_known")


def answer_requests(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(request_id, rank, image, distance)`` for requests with status ok.

    The search runs once per distinct query image, for the largest k asked of
    it, so a popular image costs one search however many requests name it.
    """
    wanted = requests.filter(F.col("status") == "ok").groupBy("image").agg(F.max("k").alias("_kmax"))
    queries = vectors.join(wanted, "image")
    k_cap = wanted.agg(F.max("_kmax")).first()[0] or 0
    if k_cap == 0:
        return requests.sparkSession.createDataFrame([], "request_id bigint, rank int, image string, distance double")
    near = knn_join(queries, vectors, int(k_cap), exclude_self=True, k_col="_kmax")
    ok = requests.filter(F.col("status") == "ok").select("request_id", F.col("image").alias("query"), "k")
    out = ok.join(near, "query").filter(F.col("rank") <= F.col("k"))
    return out.select("request_id", "rank", F.col("neighbor").alias("image"), "distance")


def retrieve_similar_images(spark: SparkSession, folder: str) -> DataFrame:
    """For each search request, the k images most similar to its query image; rejected requests are reported."""
    run = Corpus(spark, folder, "retrieve")
    vectors = run.vectors()
    requests = request_status(clean_requests(run.table("search_requests")), vectors)
    requests = run.save(requests, "requests")
    requests.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{run.run_dir}/rejected")
    return answer_requests(requests, vectors)


def _new_image_weights(run: Corpus) -> tuple[DataFrame, DataFrame]:
    """Word weights (``image``, ``cluster``, ``weight``) of the images in the keypoint text files, and of the collection.

    Both use the collection's word statistics. Rejected lines and keypoints are saved with a reason.
    """
    rows, bad_lines, bad_keypoints = parse_keypoint_lines(run.table("keypoint_lines"))
    run.save(bad_lines, "rejected_lines")
    run.save(bad_keypoints, "rejected_keypoints")
    words = assign_words(valid_keypoints(rows).select("image", "descriptor"), run.vocabulary, distance=None)
    counts = run.counts()
    stats = run.save(iif(word_stats(counts), image_count(counts)), "word_stats")
    columns = ["image", "cluster", F.col("cfIif").alias("weight")]
    return run.save(apply_word_stats(words, stats).select(*columns), "new_weights"), run.weights().select(*columns)


def search_by_new_images(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` collection images most similar to each image in the keypoint text files, by an inverted index from words to images."""
    run = Corpus(spark, folder, "new_images")
    new, collection = _new_image_weights(run)
    return search_postings(new.withColumnRenamed("image", "query"), run.save(collection, "postings"), k)


def update_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to the search requests from a saved index of the collection, after the images of the keypoint text files are added to it."""
    run = Corpus(spark, folder, "search_index")
    new, collection = _new_image_weights(run)
    index = SearchIndex(spark, f"{run.run_dir}/index")
    index.add(collection)
    index.add(new)
    requests = run.save(request_status(clean_requests(run.table("search_requests")), index.images()), "requests")
    good = requests.filter("status = 'ok'")
    most = good.agg(F.max("k")).first()[0] or 0
    # One search for each image asked for, however many requests name it.
    near = run.save(index.search(run.save(index.weights_of(good), "queries"), most), "answers")
    near = good.select("request_id", F.col("image").alias("query"), "k").join(near, "query").filter("rank <= k")
    return near.select("request_id", "rank", "image", "distance")


def top_requested_images(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The five most requested query images per UTC day, ties to the smaller path."""
    requests = clean_requests(Corpus(spark, folder).table("search_requests"))
    # Requests are distinct after cleaning, so a plain count is a distinct count.
    per = requests.groupBy(utc_date("requested_at").alias("day"), "image").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("image"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("day", "rank", "image", "requests")


def near_duplicate_groups(spark: SparkSession, folder: str, cosine: float = NEAR_DUPLICATE_COSINE) -> DataFrame:
    """Connected groups of images whose vectors have cosine similarity of at least 0.95."""
    run = Corpus(spark, folder, "near_duplicates")
    return dup.near_duplicate_groups(run.vectors(), cosine)


def approx_near_duplicate_pairs(spark: SparkSession, folder: str, cosine: float = NEAR_DUPLICATE_COSINE) -> DataFrame:
    """Most pairs of near-duplicate images, found by locality-sensitive hashing instead of all pairs."""
    run = Corpus(spark, folder, "lsh")
    return dup.approx_near_duplicate_pairs(run.vectors(), cosine)


_ALL_PAIRS_SQL = """, pairs AS (
  SELECT q.image AS query, q.label, c.image AS neighbor, c.label AS neighbor_label,
         list_sum(list_transform(range(1, len(q.features) + 1),
                                 lambda i: (q.features[i] - c.features[i]) ^ 2)) AS distance
  FROM vectors q JOIN vectors c ON c.image <> q.image
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY distance, neighbor) AS rank FROM pairs
)
"""

#: Reference SQL: each image's five nearest other images.
KNN_GRAPH_SQL = (
    IMAGE_VECTORS_SQL + _ALL_PAIRS_SQL + "SELECT query AS image, rank, neighbor, distance FROM ranked WHERE rank <= 5"
)

#: Reference SQL: leave-one-out accuracy per class.
LEAVE_ONE_OUT_SQL = (
    IMAGE_VECTORS_SQL
    + _ALL_PAIRS_SQL
    + """, p AS (SELECT v.image, v.label, r.neighbor_label AS prediction FROM vectors v
         LEFT JOIN ranked r ON r.query = v.image AND r.rank = 1)
SELECT label, count(*) AS images, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS correct,
       sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy FROM p GROUP BY label"""
)

#: Reference SQL: mean precision at five per class.
PRECISION_AT_5_SQL = (
    IMAGE_VECTORS_SQL
    + _ALL_PAIRS_SQL
    + """, per AS (SELECT query, avg(CASE WHEN neighbor_label = label THEN 1.0 ELSE 0.0 END) AS precision
           FROM ranked WHERE rank <= 5 GROUP BY query)
SELECT v.label, count(*) AS images, avg(p.precision) AS mean_precision
FROM vectors v LEFT JOIN per p ON p.query = v.image GROUP BY v.label"""
)

#: Reference SQL: answers to search requests.
RETRIEVE_SQL = (
    IMAGE_VECTORS_SQL
    + _ALL_PAIRS_SQL
    + """, req AS (SELECT DISTINCT request_id, regexp_replace(image, '^\\s+|\\s+$', '', 'g') AS image,
                  coalesce(k, 10) AS k FROM search_requests)
SELECT q.request_id, r.rank, r.neighbor AS image, r.distance
FROM req q JOIN ranked r ON r.query = q.image AND r.rank <= q.k"""
)

#: Reference SQL: five most requested images per day.
TOP_REQUESTED_SQL = """
WITH req AS (SELECT DISTINCT request_id, regexp_replace(image, '^\\s+|\\s+$', '', 'g') AS image,
                    CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM search_requests),
per AS (SELECT day, image, count(DISTINCT request_id) AS requests FROM req GROUP BY day, image),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, image) AS rank FROM per)
SELECT day, rank, image, requests FROM ranked WHERE rank <= 5
"""

#: Reference SQL: near-duplicate pairs by exact cosine over all pairs.
NEAR_DUPLICATE_PAIRS_SQL = (
    IMAGE_VECTORS_SQL
    + """, cos AS (
  SELECT a.image AS image_a, b.image AS image_b,
         list_dot_product(a.features, b.features) /
         sqrt(list_dot_product(a.features, a.features) * list_dot_product(b.features, b.features)) AS cosine
  FROM vectors a JOIN vectors b ON a.image < b.image)
SELECT image_a, image_b, cosine FROM cos WHERE cosine >= 0.95"""
)
