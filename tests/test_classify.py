"""Nearest-train-image classification against brute-force reference SQL."""

import pytest

from pixelwords.plans import classify as c
from tests.conftest import assert_same_rows, data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_accuracy_by_split(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(c.accuracy_by_split(spark, folder), c.NEAREST_TRAIN_ACCURACY_SQL, folder, ["split"])


@pytest.mark.parametrize("scale", SCALES)
def test_classify_naive(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(c.classify_naive(spark, folder), c.NEAREST_TRAIN_PREDICTIONS_SQL, folder, ["image"])


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_reports(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(c.confusion_matrix(spark, folder), c.NEAREST_TRAIN_CONFUSION_SQL, folder, ["label", "prediction"])
    assert_same_rows(c.class_report(spark, folder), c.NEAREST_TRAIN_CLASS_REPORT_SQL, folder, ["label"])
    assert_same_rows(c.weighted_f1(spark, folder), c.NEAREST_TRAIN_WEIGHTED_F1_SQL, folder, [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_knn_join_exact(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(c.knn_join_exact(spark, folder), c.TEST_KNN_SQL, folder, ["query", "rank"])


def test_split(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(c.train_test_split(spark, folder), c.SPLIT_SQL, folder, ["image"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cross_validate_knn(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(c.cross_validate_knn(spark, folder), c.CROSS_VALIDATION_SQL, folder, ["k"])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_partitioned_search_recall(spark, scale):
    from tests.conftest import duck

    folder = data_dir(scale)
    exact = duck(folder).execute(c.TEST_KNN_SQL).fetchall()
    kth = {}
    for q, rank, n, d in exact:
        kth[q] = max(kth.get(q, 0.0), d)
    got = c.knn_join_partitioned_search(spark, folder).collect()
    counts = {}
    for r in got:
        counts[r.query] = counts.get(r.query, 0) + 1
    assert counts == {q: sum(1 for x in exact if x[0] == q) for q in kth}
    inside = sum(1 for r in got if r.distance <= kth[r.query] + 1e-9)
    assert inside >= 0.9 * len(got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_tree_classifier_agrees_with_exact(spark, scale):
    folder = data_dir(scale)
    tree = {r.image: r.prediction for r in c.classify_tree_knn(spark, folder).collect() if r.split == "test"}
    run = c.Corpus(spark, folder)
    exact = {r.image: r.prediction for r in c._predictions(run, run.vectors(), 2).collect() if r.split == "test"}
    assert sum(tree[i] == exact[i] for i in exact) >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,key",
    [
        ("l1_normalize_vectors", ["image"]),
        ("standardize_vectors", ["image"]),
        ("classify_l1_knn", ["image"]),
        ("classify_standardized_knn", ["image"]),
        ("knn_k_sweep", ["k"]),
    ],
)
def test_scaled_and_voting_jobs(spark, scale, name, key):
    sql = {
        "l1_normalize_vectors": c.L1_NORMALIZE_SQL,
        "standardize_vectors": c.STANDARDIZE_SQL,
        "classify_l1_knn": c.CLASSIFY_L1_SQL,
        "classify_standardized_knn": c.CLASSIFY_STANDARDIZED_SQL,
        "knn_k_sweep": c.K_SWEEP_SQL,
    }[name]
    folder = data_dir(scale)
    assert_same_rows(getattr(c, name)(spark, folder), sql, folder, key)


def test_pca_projection_against_numpy(spark):
    import numpy as np

    folder = data_dir("sf0.01")
    rows = c.pca_project(spark, folder).collect()
    run = c.Corpus(spark, folder)
    vec = {r.image: (r.split, np.array(r.features)) for r in run.vectors().collect()}
    train = np.array([v for s, v in vec.values() if s == "train"])
    cov = np.cov(train, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    k = min(50, train.shape[1])
    comps = vecs[:, order[:k]]
    got = {r.image: np.array(r.features) for r in rows}
    assert set(got) == set(vec)
    projected = {img: v @ comps for img, (s, v) in vec.items()}
    # Components whose eigenvalue is repeated or zero have no unique direction; compare the rest.
    distinct = [
        j for j in range(k)
        if vals[order[j]] > 1e-9 and all(abs(vals[order[j]] - vals[order[i]]) > 1e-9 for i in range(k) if i != j)
    ]
    for j in distinct:
        a = np.array([got[i][j] for i in sorted(got)])
        b = np.array([projected[i][j] for i in sorted(got)])
        sign = 1.0 if np.dot(a, b) >= 0 else -1.0
        assert np.allclose(a, sign * b, rtol=1e-6, atol=1e-6)
