"""k-means over packed rows, against plain comparisons."""

import numpy as np
import pytest
from pixelwords.operators.vocabulary import fit_vocabulary


@pytest.mark.parametrize("kind", ["tinyint", "double"])
def test_centres_are_the_means_of_their_rows(spark, kind):
    draw = np.random.default_rng(3)
    places = draw.integers(-100, 100, (12, 16))
    x = places[draw.integers(0, 12, 3000)] + draw.integers(-4, 5, (3000, 16))
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "v array<int>").selectExpr(f"cast(v as array<{kind}>) v").repartition(5)
    centres = np.array([r.centroid for r in fit_vocabulary(rows, 12, "v").orderBy("cluster").collect()])
    near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
    assert len(centres) == 12
    assert all(np.allclose(x[near == c].mean(0), centres[c]) for c in range(12))


def test_no_more_centres_than_different_rows(spark):
    rows = spark.createDataFrame([([float(i % 3)],) for i in range(30)], "v array<double>")
    assert sorted(r.centroid for r in fit_vocabulary(rows, 5, "v").collect()) == [[0.0], [1.0], [2.0]]
