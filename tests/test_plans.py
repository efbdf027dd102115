"""Physical plans: the scan reads only needed columns, limits run before shuffles, small sides broadcast."""

from pixelwords.operators.neighbors import _rerank
from pixelwords.plans.common import Corpus
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keypoint_scan_is_pruned_and_filtered(spark):
    run = Corpus(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = run.assigned()._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "keypoints" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[-1]
        fields = schema[len("struct<") : -1].split(",")
        names = {f.split(":")[0] for f in fields}
        assert not names & {"x", "y", "label"}, schema
    assert any("PushedFilters: [" in line and "energy" in line for line in scans)


def test_top_k_is_limited_before_the_shuffle(spark):
    pairs = spark.createDataFrame(
        [("q", "n1", 1.0), ("q", "n2", 0.5), ("r", "n1", 2.0)], "query string, neighbor string, distance double"
    )
    plan = _plan(_rerank(pairs, 1))
    assert "WindowGroupLimit" in plan


def test_word_statistics_are_broadcast(spark):
    run = Corpus(spark, data_dir("sf0.01"))
    plan = run.weights()._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
