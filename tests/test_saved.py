"""Classifiers on saved vectors against reference SQL and NumPy."""

import numpy as np
import pytest

from pixelwords.operators.classifier import KnnClassifier, class_count, class_histogram
from pixelwords.plans import saved
from pixelwords.plans.common import Corpus
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_class_labels(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(saved.validate_class_labels(spark, folder), saved.CLASS_LABELS_SQL, folder, ["label"])


def test_class_count_and_invalid_labels(spark):
    rows = spark.createDataFrame([(0,), (4,), (4,), (-1,), (None,)], "label int")
    hist = class_histogram(rows)
    assert {r.label: (r["items"], r.valid) for r in hist.collect()} == {
        0: (1, True), 4: (2, True), -1: (1, False), None: (1, False)
    }
    assert class_count(hist) == 5 and class_count(class_histogram(rows.limit(0))) == 0
    with pytest.raises(ValueError, match="2 of 5 rows"):
        KnnClassifier().fit(rows.selectExpr("label as image", "array(1.0D) as features", "label"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_probabilities(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(saved.classify_with_probabilities(spark, folder), saved.PROBABILITIES_SQL, folder, ["image"])


def test_outputs_can_be_left_out(spark):
    rows = spark.createDataFrame([("a", [0.0], 0.0), ("b", [1.0], 2.0)], "image string, features array<double>, label double")
    only = KnnClassifier(predictionCol="", probabilityCol="p").fit(rows).transform(rows)
    assert {r.image: r.p for r in only.collect()} == {"a": [1.0, 0.0, 0.0], "b": [0.0, 0.0, 1.0]}
    assert only.columns == [*rows.columns, "p"]
    named = rows.selectExpr("image", "features", "image as label")
    with pytest.raises(ValueError, match="numbered"):
        KnnClassifier(probabilityCol="p").fit(named).transform(named)
