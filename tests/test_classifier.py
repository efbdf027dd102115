"""The k-nearest-neighbour estimator: same answers as the job, in a Pipeline, after save and load."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from pixelwords.operators.classifier import KnnClassificationModel, KnnClassifier, validate_labels
from pixelwords.plans import classify as c
from pixelwords.plans.common import Corpus
from pixelwords.session import new_run_dir
from tests.conftest import data_dir


def test_estimator_matches_job_and_round_trips(spark):
    folder = data_dir("sf0.01")
    vectors = Corpus(spark, folder).vectors()
    train = vectors.filter(F.col("split") == "train")
    model = Pipeline(stages=[KnnClassifier(k=1)]).fit(train)
    got = {r.image: r.prediction for r in model.transform(vectors).collect()}
    want = {r.image: r.prediction for r in c.classify_naive(spark, folder).collect()}
    assert got == want
    path = new_run_dir(spark, "knn-model")
    knn = model.stages[0]
    knn.write().overwrite().save(path)
    again = KnnClassificationModel.load(path)
    assert again.getOrDefault("k") == 1
    assert {r.image: r.prediction for r in again.transform(vectors).collect()} == got
    tree = KnnClassifier(k=2, method="partitioned").fit(train).transform(vectors)
    assert tree.count() == vectors.count()


def test_label_validation(spark):
    ok = spark.createDataFrame([(1, 0.0), (2, 2.0)], "id int, label double")
    assert {r.label: r["items"] for r in validate_labels(ok).collect()} == {0.0: 1, 2.0: 1}
    with pytest.raises(ValueError):
        validate_labels(spark.createDataFrame([(1, -1.0)], "id int, label double"))
    with pytest.raises(ValueError):
        validate_labels(spark.createDataFrame([(1, 0.5)], "id int, label double"))
    with pytest.raises(ValueError):
        validate_labels(spark.createDataFrame([], "id int, label string"))


def test_whole_chain_as_one_pipeline(spark):
    from pixelwords.operators.stages import CfIifModel, CfIifWeighting, VisualVocabulary, VisualVocabularyModel
    from pixelwords.operators.weighting import cf_iif
    from pixelwords.operators.vocabulary import assign_words, centroid_matrix

    folder = data_dir("sf0.01")
    kp = Corpus(spark, folder).keypoints()
    pipe = Pipeline(stages=[VisualVocabulary(k=6, seed=7), CfIifWeighting(), KnnClassifier(k=1)])
    model = pipe.fit(kp)
    out = model.transform(kp).collect()
    images = {r.image for r in kp.select("image").distinct().collect()}
    assert {r.image for r in out} == images and all(r.prediction is not None for r in out)
    # Fitted on all images, the weighting equals the CF-IIF table.
    vocab, weighting = model.stages[0], model.stages[1]
    assigned = vocab.transform(kp)
    vectors = {r.image: list(r.features) for r in weighting.transform(assigned).collect()}
    table = cf_iif(assign_words(kp, centroid_matrix(vocab.table)))
    for r in table.collect():
        assert abs(vectors[r.image][r.cluster] - r.cfIif) < 1e-9
    path = new_run_dir(spark, "stages")
    vocab.write().overwrite().save(f"{path}/vocab")
    weighting.write().overwrite().save(f"{path}/weights")
    again = CfIifModel.load(f"{path}/weights").transform(VisualVocabularyModel.load(f"{path}/vocab").transform(kp))
    assert {r.image: list(r.features) for r in again.collect()} == vectors
