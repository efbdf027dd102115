"""Small worked examples with hand-computed answers: CF-IIF, the wide dictionary, neighbours and votes, scalings."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelwords.operators import evaluation as ev
from pixelwords.operators.neighbors import knn_join, vote
from pixelwords.operators.vectors import (
    apply_pca,
    apply_standardizer,
    fit_pca,
    fit_standardizer,
    image_vectors,
    l1_normalize,
    wide_dictionary,
)
from pixelwords.operators.weighting import cf_iif

# (cluster, image, keypoints of that word in that image); images a, b are cars and c, d bicycles.
COUNTS = [(0, "a", 3), (0, "b", 1), (2, "a", 1), (2, "b", 1), (2, "c", 2), (2, "d", 4), (10, "c", 4), (10, "d", 1)]
FOLDER = {"a": "car", "b": "car", "c": "bicycle", "d": "bicycle"}


@pytest.fixture
def assigned(spark):
    rows = []
    kp = 0
    for cluster, image, n in COUNTS:
        for _ in range(n):
            rows.append((kp, f"/d/{FOLDER[image]}/{image}", cluster))
            kp += 1
    return spark.createDataFrame(rows, "kp_id long, image string, cluster int")


def test_cf_iif_worked_example(assigned):
    got = {(r.cluster, r.image.split("/")[-1]): r for r in cf_iif(assigned).collect()}
    expected = {
        (0, "a"): (2, 4, 3, 3.693147, 0.75, 2.769860),
        (0, "b"): (2, 4, 1, 3.693147, 0.25, 0.923287),
        (2, "a"): (4, 8, 1, 3.0, 0.125, 0.375),
        (2, "d"): (4, 8, 4, 3.0, 0.5, 1.5),
        (10, "c"): (2, 5, 4, 3.693147, 0.8, 2.954518),
    }
    for key, (imgs, kps, n, iif, cf, w) in expected.items():
        r = got[key]
        assert (r.imgsInCluster, r.kpsInCluster, r.kpsCount) == (imgs, kps, n)
        assert math.isclose(r.iif, iif, abs_tol=1e-6) and math.isclose(r.cf, cf) and math.isclose(r.cfIif, w, abs_tol=1e-6)
    fixed = {(r.cluster, r.image.split("/")[-1]): r.cfIif for r in cf_iif(assigned, corpus_size=45).collect()}
    assert math.isclose(fixed[(0, "a")], 4.585136, abs_tol=1e-6)
    assert math.isclose(fixed[(10, "d")], 1.222703, abs_tol=1e-6)


def test_wide_dictionary_and_neighbours(assigned):
    weights = cf_iif(assigned)
    wide = wide_dictionary(weights)
    assert wide.columns == ["image", "0", "10", "2", "label"]
    row_a = [r for r in wide.collect() if r.image.endswith("/a")][0]
    assert math.isclose(row_a["0"], 2.769860, abs_tol=1e-6) and row_a["10"] == 0.0 and row_a["label"] == "car"
    vectors = image_vectors(weights, 11)
    near = knn_join(vectors, vectors, 1, exclude_self=True).collect()
    pairs = {r.query.split("/")[-1]: (r.neighbor.split("/")[-1], r.distance) for r in near}
    assert {k: v[0] for k, v in pairs.items()} == {"a": "b", "b": "d", "c": "d", "d": "b"}
    assert math.isclose(pairs["a"][1], 3.409834, abs_tol=1e-6)
    assert math.isclose(pairs["b"][1], 2.663657, abs_tol=1e-6)
    labelled = vectors.withColumn("neighbor_label", F.col("label"))
    loo = knn_join(labelled, labelled, 1, exclude_self=True, carry=["neighbor_label"])
    pred = vectors.select(F.col("image").alias("query"), "label").join(
        loo.select("query", F.col("neighbor_label").alias("prediction")), "query"
    )
    assert ev.accuracy(pred).first().accuracy == 0.5
    self_near = knn_join(labelled, labelled, 1, carry=["neighbor_label"])
    pred = vectors.select(F.col("image").alias("query"), "label").join(
        self_near.select("query", F.col("neighbor_label").alias("prediction")), "query"
    )
    assert ev.accuracy(pred).first().accuracy == 1.0


def test_neighbours_ties_and_votes(spark):
    train = spark.createDataFrame(
        [("1", [0.0, 0.0], "car"), ("2", [2.0, 0.0], "bicycle"), ("3", [0.0, 3.0], "car"),
         ("4", [10.0, 10.0], "motorbike"), ("5", [3.0, 0.0], "bicycle")],
        "image string, features array<double>, neighbor_label string",
    )
    queries = spark.createDataFrame(
        [("q1", [0.0, 1.0], "car"), ("q2", [1.0, 0.0], "bicycle"), ("q3", [9.0, 9.0], "motorbike")],
        "image string, features array<double>, label string",
    )
    near = knn_join(queries, train, 3, carry=["neighbor_label"]).collect()
    order = {}
    for r in sorted(near, key=lambda r: (r.query, r.rank)):
        order.setdefault(r.query, []).append((r.neighbor, r.distance))
    assert order["q1"] == [("1", 1.0), ("3", 4.0), ("2", 5.0)]
    assert order["q2"] == [("1", 1.0), ("2", 1.0), ("5", 4.0)]
    assert order["q3"] == [("4", 2.0), ("3", 117.0), ("5", 117.0)]
    near_df = knn_join(queries, train, 3, carry=["neighbor_label"])
    sizes = train.groupBy(F.col("neighbor_label").alias("label")).agg(F.count(F.lit(1)).alias("size"))
    # With the class sizes as tie-breaker: car and bicycle have two train images each, motorbike one.
    got = {k: {r.query: r.prediction for r in vote(near_df, k=k, class_sizes=sizes).collect()} for k in (1, 2, 3)}
    assert got[1] == {"q1": "car", "q2": "car", "q3": "motorbike"}
    assert got[2] == {"q1": "car", "q2": "bicycle", "q3": "car"}
    assert got[3] == {"q1": "car", "q2": "bicycle", "q3": "bicycle"}
    pred = queries.select(F.col("image").alias("query"), "label").join(
        vote(near_df, k=1).select("query", "prediction"), "query"
    )
    assert math.isclose(ev.accuracy(pred).first().accuracy, 2 / 3)
    assert math.isclose(ev.weighted_f1(pred).first().weighted_f1, 0.555556, abs_tol=1e-6)


def test_scalings(spark):
    df = spark.createDataFrame([("x", [1.0, -3.0]), ("z", [0.0, 0.0])], "image string, features array<double>")
    got = {r.image: r.features for r in l1_normalize(df).collect()}
    assert got == {"x": [0.25, -0.75], "z": [0.0, 0.0]}
    rows = spark.createDataFrame(
        [("r1", [1.0, 5.0, 1.0]), ("r2", [2.0, 5.0, 2.0]), ("r3", [3.0, 5.0, 3.0])], "image string, features array<double>"
    )
    scaled = {r.image: r.features for r in apply_standardizer(rows, fit_standardizer(rows)).collect()}
    assert scaled == {"r1": [-1.0, 0.0, -1.0], "r2": [0.0, 0.0, 0.0], "r3": [1.0, 0.0, 1.0]}
    model = fit_pca(rows, 1)
    proj = sorted(abs(r.features[0]) for r in apply_pca(rows, model).collect())
    assert np.allclose(proj, [1.4142, 2.8284, 4.2426], atol=1e-4)
