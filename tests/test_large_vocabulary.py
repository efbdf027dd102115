"""Word assignment with vocabularies that one comparison can't hold, against brute force."""

import numpy as np
import pytest

from pixelwords.functions import kernels
from pixelwords.operators import vocabulary


def brute(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.array([((words - row) ** 2).sum(1).argmin() for row in x])


def clustered(draw, n: int, dim: int = 16) -> np.ndarray:
    """Made-up vectors around 200 places, in whole numbers, so that ties are exact."""
    places = draw.integers(-100, 100, (200, dim))
    return (places[draw.integers(0, 200, n)] + draw.integers(-3, 4, (n, dim))).astype(float)


def test_groups_of_words_give_the_full_comparison(monkeypatch):
    draw = np.random.default_rng(1)
    both = clustered(draw, 100_300)
    words, x = both[:100_000], np.concatenate([both[100_000:], both[:5], np.full((1, 16), 1e4)])
    words[70_000:70_005] = words[:5]  # equal words: the lower id wins
    cells, compared = kernels.WordCells(words), []
    plain = kernels.nearest_rows
    monkeypatch.setattr(kernels, "nearest_rows", lambda a, b: (compared.append(a.shape[0] * b.shape[0]), plain(a, b))[1])
    best, low = cells.nearest(x)
    want = brute(x, words)
    assert best.tolist() == want.tolist()
    assert low == pytest.approx(((x - words[want]) ** 2).sum(1))
    assert sum(compared) < len(x) * len(words) / 4
    assert [len(r) for r in cells.nearest(x[:0])] == [0, 0]


def test_vocabulary_in_slices(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_WORDS", 300)
    monkeypatch.setattr(vocabulary, "GROUPED_WORDS", 100)
    draw = np.random.default_rng(2)
    words, x = clustered(draw, 1000, 4), clustered(draw, 200, 4)
    words[900:910] = words[:10]
    table = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(words) if not 300 <= i < 600], "cluster int, centroid array<double>")
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id int, descriptor array<double>")
    words[300:600] = np.inf
    want = brute(x, words)
    for distance in ("distance", None):
        found = vocabulary.assign_words(rows, table, distance=distance)
        assert found.columns == ["id", "descriptor", "cluster", *([distance] if distance else [])]
        assert [r.cluster for r in found.orderBy("id").collect()] == want.tolist()
