"""Images without a photo leave every saved stage."""

import datetime

import pytest

from pixelwords.operators.upsert import merge_latest, read_current
from pixelwords.plans import deletion
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_remaining_weights_equal_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(deletion.remove_deleted_photos(spark, folder), deletion.REMAINING_WEIGHTS_SQL, folder, ["cluster", "image"])


def test_deleted_images_stay_away(spark, tmp_path):
    at = datetime.datetime(2026, 1, 1)
    rows = [(n, f"/a/x/{n % 4}", at) for n in range(10)]
    table = str(tmp_path / "table")
    merge_latest(spark, table, spark.createDataFrame(rows, "kp_id long, image string, extracted_at timestamp"))
    counts = spark.createDataFrame([(0, f"/a/x/{i}", "x", 2) for i in range(4)], "cluster int, image string, label string, kpsCount long")
    photos = spark.createDataFrame([("/a/x/1",), ("/a/x/3",), ("/a/x/9",)], "path string")
    gone = deletion.forget_images(spark, table, counts, photos, 2, str(tmp_path / "first"))
    # Each image has a bucket of its own here, so whole buckets become empty.
    assert {r.image: r.keypoints for r in gone.collect()} == {"/a/x/0": 3, "/a/x/2": 2}
    assert sorted(r.kp_id for r in read_current(spark, table).collect()) == [1, 3, 5, 7, 9]
    assert {r.image: r.imgsInCluster for r in spark.read.parquet(str(tmp_path / "first/weights")).collect()} == {"/a/x/1": 2, "/a/x/3": 2}
    assert {r.image for r in spark.read.parquet(str(tmp_path / "first/dictionary")).collect()} == {"/a/x/1", "/a/x/3"}
    left = spark.read.parquet(str(tmp_path / "first/word_counts"))
    assert deletion.forget_images(spark, table, left, photos, 2, str(tmp_path / "second")).count() == 0
    nothing = deletion.forget_images(spark, table, left, photos.limit(0), 2, str(tmp_path / "third"))
    assert nothing.count() == 2 and read_current(spark, table).count() == 0
