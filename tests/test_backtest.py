"""Classifying each month from earlier months, against reference SQL."""

import pytest
from pyspark.sql import functions as F

from pixelwords.plans import backtest
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_equals_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(backtest.backtest_by_month(spark, folder), backtest.BACKTEST_SQL, folder, ["month"])


def test_later_images_change_nothing(spark):
    rows = [("/a/x/1", "2026-01", 0, 3), ("/a/y/2", "2026-01", 1, 2), ("/a/x/3", "2026-02", 0, 2), ("/a/y/4", "2026-02", 5, 1)]
    later = [("/a/z/5", "2026-03", 0, 2)]
    schema = "image string, month string, cluster int, kpsCount long"
    found = []
    for table in (rows, rows + later):
        counts = spark.createDataFrame(table, schema).withColumn("label", F.element_at(F.split("image", "/"), -2))
        found.append({r.image: r.prediction for r in backtest.month_predictions(counts, "2026-02", 6).collect()})
    # Image 4 has only a word unknown before, so it is a zero vector, and the shorter train vector is nearest.
    assert found[0] == found[1] and found[0]["/a/x/3"] == "x" and len(found[0]) == 2
