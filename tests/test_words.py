"""Keypoint, vocabulary and weight jobs against reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from pixelwords.plans import words as w
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (w.assign_visual_words, w.ASSIGN_WORDS_SQL, ["kp_id"]),
    (w.cf_iif_weights, w.CF_IIF_WEIGHTS_SQL, ["cluster", "image"]),
    (w.pivot_word_vectors, w.PIVOT_VECTORS_SQL, ["image"]),
    (w.cluster_usage_report, w.CLUSTER_USAGE_SQL, ["cluster"]),
    (w.vocabulary_inertia, w.INERTIA_SQL, ["cluster"]),
    (w.vocabulary_size, w.VOCABULARY_SIZE_SQL, []),
    (w.class_top_visual_words, w.CLASS_TOP_WORDS_SQL, ["label", "rank"]),
    (w.feature_summary, w.FEATURE_SUMMARY_SQL, ["position"]),
    (w.descriptor_summary, w.DESCRIPTOR_SUMMARY_SQL, ["dimension"]),
    (w.index_labels, w.INDEX_LABELS_SQL, ["label"]),
    (w.label_distribution, w.LABEL_DISTRIBUTION_SQL, ["split", "label"]),
    (w.filter_keypoints, w.FILTER_KEYPOINTS_SQL, ["kp_id"]),
    (w.latest_extraction_upsert, w.LATEST_UPSERT_SQL, ["kp_id"]),
    (w.descriptor_validation_quarantine, w.VALIDATION_SQL, ["kp_id"]),
    (w.conflicting_image_labels, w.CONFLICTING_LABELS_SQL, ["image"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, scale, job, sql, key):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder, key)


def test_cf_sums_to_one_and_iif_at_least_offset(spark):
    rows = w.cf_iif_weights(spark, data_dir("sf0.01")).collect()
    per = {}
    for r in rows:
        per[r.cluster] = per.get(r.cluster, 0.0) + r.cf
        assert r.iif >= 3.0
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in per.values())


def test_upsert_is_idempotent(spark):
    from pixelwords.operators.upsert import merge_latest
    from pixelwords.session import new_run_dir

    kp = spark.read.parquet(f"{data_dir('odd')}/keypoints.parquet")
    path = f"{new_run_dir(spark, 'upsert-test')}/table"
    first = {r.kp_id for r in merge_latest(spark, path, kp).collect()}
    again = {r.kp_id for r in merge_latest(spark, path, kp).collect()}
    assert first == again
    # Older rows arriving late change nothing either.
    older = kp.orderBy("extracted_at").limit(100)
    assert {r.kp_id for r in merge_latest(spark, path, older).collect()} == first


def test_approximate_counts_within_bounds(spark):
    folder = data_dir("sf0.01")
    est = {r.cluster: r.images_estimate for r in w.approx_images_per_cluster(spark, folder).collect()}
    exact = {r.cluster: r.images for r in w.cluster_usage_report(spark, folder).collect() if r.images > 0}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.15 * exact[c] for c in exact)


@pytest.mark.parametrize("sampled", [False, True])
def test_quantise_laws(spark, sampled):
    import numpy as np

    from pixelwords.plans.common import Corpus

    folder = data_dir("sf0.01")
    if sampled:
        out = w.sampled_vocabulary_fit(spark, folder, sample_rows=2000)
    else:
        out = w.quantise_keypoints(spark, folder)
    rows = out.collect()
    run_dir = out.inputFiles()[0].split("/clustered_keypoints")[0].replace("file:", "")
    vocab = sorted(spark.read.parquet(f"{run_dir}/vocabulary").collect())
    cents = np.array([v.centroid for v in vocab])
    k = len(cents)
    desc = {r.kp_id: np.array(r.descriptor, dtype=float) for r in Corpus(spark, folder).keypoints().collect()}
    assert {r.kp_id for r in rows} == set(desc)
    assert k == max(2, len(desc) // 10000)
    members = {c: [] for c in range(k)}
    for r in rows:
        d = ((cents - desc[r.kp_id]) ** 2).sum(axis=1)
        assert r.cluster == int(np.argmin(d))
        members[r.cluster].append(desc[r.kp_id])
    if not sampled:
        for c, m in members.items():
            if m:
                assert np.allclose(np.mean(m, axis=0), cents[c], rtol=1e-4, atol=1e-3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frozen_statistics(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(w.cf_iif_train_only(spark, folder), w.CF_IIF_TRAIN_ONLY_SQL, folder, ["cluster", "image"])
    assert_same_rows(w.classify_new_images(spark, folder), w.CLASSIFY_NEW_IMAGES_SQL, folder, ["image"])


def test_descriptor_quantiles_within_rank_bound(spark):
    import math

    import numpy as np

    from pixelwords.plans.common import Corpus

    folder = data_dir("sf0.01")
    desc = np.array([r.descriptor for r in Corpus(spark, folder).keypoints().collect()], dtype=int)
    n = len(desc)
    got = {r.dimension: (r.p50, r.p90) for r in w.approx_descriptor_quantiles(spark, folder).collect()}
    assert set(got) == set(range(128))
    for dim in range(128):
        col = np.sort(desc[:, dim])
        for q, value in zip((0.5, 0.9), got[dim]):
            target = math.ceil(q * n)
            positions = np.flatnonzero(col == value) + 1
            assert len(positions) and np.min(np.abs(positions - target)) <= 0.01 * n


def test_merge_refuses_rows_without_a_column(spark):
    from pyspark.errors import AnalysisException

    from pixelwords.operators.upsert import merge_latest
    from pixelwords.session import new_run_dir

    rows = spark.read.parquet(f"{data_dir('sf0.001')}/keypoints.parquet")
    path = f"{new_run_dir(spark, 'refused')}/table"
    before = merge_latest(spark, path, rows).count()
    with pytest.raises(AnalysisException):
        merge_latest(spark, path, rows.drop("label"))
    assert spark.read.parquet(path).count() == before


def test_stopped_merge_leaves_the_table_as_it_was(spark):
    from pixelwords.operators.upsert import merge_latest, read_current
    from pixelwords.session import new_run_dir

    rows = spark.read.parquet(f"{data_dir('sf0.001')}/keypoints.parquet")
    early = rows.filter("pmod(hash(image), 2) = 0")
    path = f"{new_run_dir(spark, 'stopped')}/table"
    before = {r.kp_id for r in merge_latest(spark, path, early).collect()}
    # A merge that wrote some of its buckets and then stopped: Spark never marked its folder as complete.
    part = rows.limit(5).withColumn("bucket", F.lit(0))
    part.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("bucket").parquet(f"{path}/merge=2")
    assert {r.kp_id for r in read_current(spark, path).collect()} == before
    after = {r.kp_id for r in merge_latest(spark, path, rows).collect()}
    whole = {r.kp_id for r in merge_latest(spark, f"{path}-whole", rows).collect()}
    assert after == whole and before < after
