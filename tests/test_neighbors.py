"""Blocked exact search, partitioned search and radius pairs against NumPy brute force."""

import tracemalloc

import numpy as np
import pytest

from pixelwords.functions.kernels import block_top_k, nearest_rows
from pixelwords.operators import neighbors
from pixelwords.operators.neighbors import knn_join, knn_join_partitioned, pairs_within_radius, vote


def _table(spark, rng, n, dim, prefix, dup=0):
    vecs = rng.integers(0, 4, size=(n, dim)).astype(float)
    if dup:
        vecs[:dup] = vecs[dup : 2 * dup]
    rows = [(f"{prefix}{i:03d}", [float(x) for x in v], i % 3) for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "image string, features array<double>, grp int"), rows


def _brute(queries, corpus, k, exclude_self=False, same_group=False):
    out = {}
    for q, qv, qg in queries:
        cands = []
        for c, cv, cg in corpus:
            if exclude_self and c == q:
                continue
            if same_group and cg == qg:
                continue
            cands.append((float(((np.array(qv) - np.array(cv)) ** 2).sum()), c))
        out[q] = [c for _, c in sorted(cands)[:k]]
    return out


@pytest.mark.parametrize("adaptive,broadcast_bytes", [("true", 0), ("false", 0), ("true", 1 << 20)])
def test_blocked_exact_search(spark, adaptive, broadcast_bytes):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rng = np.random.default_rng(3)
        qdf, qrows = _table(spark, rng, 23, 5, "q", dup=3)
        cdf, crows = _table(spark, rng, 31, 5, "c", dup=4)
        got = knn_join(qdf, cdf, 4, block_rows=6, broadcast_bytes=broadcast_bytes).collect()
        by = {}
        for r in sorted(got, key=lambda r: (r.query, r.rank)):
            by.setdefault(r.query, []).append(r.neighbor)
        assert by == _brute(qrows, crows, 4)
        both, rows = _table(spark, rng, 19, 4, "x", dup=5)
        got = knn_join(both, both, 3, exclude_self=True, block_rows=5, broadcast_bytes=broadcast_bytes).collect()
        by = {}
        for r in sorted(got, key=lambda r: (r.query, r.rank)):
            by.setdefault(r.query, []).append(r.neighbor)
        assert by == _brute(rows, rows, 3, exclude_self=True)
        got = knn_join(
            both, both, 3, query_group="grp", corpus_group="grp", block_rows=4, broadcast_bytes=broadcast_bytes
        ).collect()
        by = {}
        for r in sorted(got, key=lambda r: (r.query, r.rank)):
            by.setdefault(r.query, []).append(r.neighbor)
        assert by == _brute(rows, rows, 3, same_group=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_partitioned_search_probing_every_cell_is_exact(spark):
    rng = np.random.default_rng(5)
    qdf, qrows = _table(spark, rng, 17, 6, "q")
    cdf, crows = _table(spark, rng, 40, 6, "c")
    got = knn_join_partitioned(qdf, cdf, 3, cells=5, probes=5, block_rows=4).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r.query, r.rank)):
        by.setdefault(r.query, []).append(r.neighbor)
    assert by == _brute(qrows, crows, 3)
    few = knn_join_partitioned(qdf, cdf, 3, cells=8, probes=1).collect()
    counts = {}
    for r in few:
        counts[r.query] = counts.get(r.query, 0) + 1
    assert set(counts.values()) == {3}


def test_partitioned_search_cuts_many_queries_of_a_cell_into_blocks(spark, monkeypatch):
    kernel = neighbors._local_top_k

    def checked(*args):
        search = kernel(*args)

        def run(left, right):
            assert len(left) <= 20, "too many queries at once"
            return search(left, right)

        return run

    monkeypatch.setattr(neighbors, "_local_top_k", checked)
    rng = np.random.default_rng(8)
    qdf, qrows = _table(spark, rng, 60, 5, "q", dup=9)
    cdf, crows = _table(spark, rng, 9, 5, "c")
    by = {}
    for r in sorted(knn_join_partitioned(qdf, cdf, 2, cells=2, probes=2, block_rows=4).collect(), key=lambda r: (r.query, r.rank)):
        by.setdefault(r.query, []).append(r.neighbor)
    assert by == _brute(qrows, crows, 2)


def test_kernels_hold_a_bounded_number_of_distances():
    rng = np.random.default_rng(4)
    q, c = rng.integers(0, 9, (6000, 3)).astype(float), rng.integers(0, 9, (5000, 3)).astype(float)
    q_ids, c_ids = np.arange(len(q)), np.arange(len(c))
    tracemalloc.start()
    rows, found, distance = block_top_k(q, q_ids, c, c_ids, 1)
    best, low = nearest_rows(q, c)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all distances at once are 240 MB
    assert (rows == q_ids).all() and (found == best).all() and (distance == low).all()
    assert low[17] == ((c - q[17]) ** 2).sum(1).min()


def test_partitioned_search_recall_with_many_cells(spark):
    rng = np.random.default_rng(6)
    vecs = rng.normal(size=(2000, 12))
    rows = [(f"c{i:04d}", [float(x) for x in v]) for i, v in enumerate(vecs)]
    corpus = spark.createDataFrame(rows, "image string, features array<double>")
    queries = corpus.filter("image < 'c0100'")
    got = {(r.query, r.neighbor) for r in knn_join_partitioned(queries, corpus, 5, cells=60).collect()}
    want = {(r.query, r.neighbor) for r in knn_join(queries, corpus, 5).collect()}
    assert len(got & want) >= 0.9 * len(want)


def test_radius_pairs(spark):
    rng = np.random.default_rng(9)
    df, rows = _table(spark, rng, 30, 3, "p", dup=6)
    got = {(r.left, r.right) for r in pairs_within_radius(df, 1.0, block_rows=7).collect()}
    want = {
        (a, b)
        for a, av, _ in rows
        for b, bv, _ in rows
        if a < b and ((np.array(av) - np.array(bv)) ** 2).sum() <= 1.0
    }
    assert got == want


def test_vote_ties(spark):
    near = spark.createDataFrame(
        [("q1", 1, "car"), ("q1", 2, "bike"), ("q2", 1, "bike"), ("q2", 2, "bike"), ("q3", 1, "van"), ("q3", 2, "bike")],
        "query string, rank int, neighbor_label string",
    )
    sizes = spark.createDataFrame([("car", 5), ("bike", 3), ("van", 3)], "label string, size long")
    got = {r.query: r.prediction for r in vote(near, class_sizes=sizes).collect()}
    assert got == {"q1": "car", "q2": "bike", "q3": "bike"}
    got = {r.query: r.prediction for r in vote(near).collect()}
    assert got == {"q1": "bike", "q2": "bike", "q3": "bike"}
