"""Manifest catalogue jobs against reference SQL."""

import pytest

from pixelwords.plans import catalogue as c
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (c.read_manifest, c.READ_MANIFEST_SQL, ["manifest", "line_no"]),
    (c.merge_manifests_catalogue, c.MERGE_MANIFESTS_SQL, ["image"]),
    (c.duplicate_manifests, c.DUPLICATE_MANIFESTS_SQL, ["manifest"]),
    (c.keypoint_summary, c.KEYPOINT_SUMMARY_SQL, ["image"]),
    (c.catalogue_coverage_check, c.COVERAGE_SQL, ["image"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_matches_reference(spark, scale, job, sql, key):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder, key)


def test_line_ranks_skip_blank_lines(spark):
    rows = [("m1", 0, "a "), ("m1", 1, "  "), ("m1", 2, "b"), ("m2", 0, "a"), ("m2", 5000, "b")]
    df = spark.createDataFrame(rows, "manifest string, line_no int, line string")
    got = {(r.manifest, r.line_no): r.rank for r in c._line_ranks(df).collect()}
    assert got == {("m1", 0): 1, ("m1", 2): 2, ("m2", 0): 1, ("m2", 5000): 2}
