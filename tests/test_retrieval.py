"""Retrieval, graph and near-duplicate jobs against reference SQL and brute force."""

import itertools

import pytest

from pixelwords.operators.graph import connected_groups
from pixelwords.plans import retrieval as r
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (r.image_knn_graph, r.KNN_GRAPH_SQL, ["image", "rank"]),
    (r.leave_one_out_accuracy, r.LEAVE_ONE_OUT_SQL, ["label"]),
    (r.retrieval_precision_at_k, r.PRECISION_AT_5_SQL, ["label"]),
    (r.retrieve_similar_images, r.RETRIEVE_SQL, ["request_id", "rank"]),
    (r.top_requested_images, r.TOP_REQUESTED_SQL, ["day", "rank"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, scale, job, sql, key):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder, key)


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_near_duplicates_against_brute_force(spark, scale):
    folder = data_dir(scale)
    pairs = [(a, b) for a, b, _ in duck(folder).execute(r.NEAR_DUPLICATE_PAIRS_SQL).fetchall()]
    want = _components(pairs)
    got = {x.image: (x.grp, x.size) for x in r.near_duplicate_groups(spark, folder).collect()}
    assert got == want
    approx = {(x.image_a, x.image_b): x.cosine for x in r.approx_near_duplicate_pairs(spark, folder).collect()}
    assert set(approx) <= set(pairs)
    assert all(c >= 0.95 for c in approx.values())
    if pairs:
        assert len(approx) >= 0.9 * len(pairs)


def test_connected_groups_long_chain(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = list(zip(nodes[::-1][:-1], nodes[::-1][1:])) + [("x1", "x2"), ("x3", "x2")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {x.node: (x.group, x.size) for x in connected_groups(df).collect()}
    assert got == _components(edges)
    assert not list(itertools.islice((n for n in got if got[n][0] != min(got[n][0], n)), 1))


def test_near_duplicates_on_made_up_vectors(spark):
    import numpy as np

    from pixelwords.operators import duplicates as dup

    rng = np.random.default_rng(11)
    base = rng.random((12, 16))
    rows = []
    for i, v in enumerate(base):
        rows.append((f"img{i:02d}a", [float(x) for x in v]))
        if i % 3 == 0:
            # Made-up near copies: small noise on a third of the images, chained for one of them.
            rows.append((f"img{i:02d}b", [float(x) for x in v + rng.normal(0, 0.01, 16)]))
            rows.append((f"img{i:02d}c", [float(x) for x in v * 2.0]))
    rows.append(("zero", [0.0] * 16))
    df = spark.createDataFrame(rows, "image string, features array<double>")
    vec = {a: np.array(v) for a, v in rows if any(v)}
    cos = {
        (a, b): float(vec[a] @ vec[b] / np.linalg.norm(vec[a]) / np.linalg.norm(vec[b]))
        for a in vec
        for b in vec
        if a < b
    }
    pairs = [(a, b) for (a, b), s in cos.items() if s >= 0.95]
    want = _components(pairs)
    got = {r.image: (r.grp, r.size) for r in dup.near_duplicate_groups(df, 0.95).collect()}
    assert got == want and got
    approx = {(r.image_a, r.image_b): r.cosine for r in dup.approx_near_duplicate_pairs(df, 0.95).collect()}
    assert set(approx) <= set(pairs)
    assert len(approx) >= 0.9 * len(pairs)
    assert all(abs(approx[p] - cos[p]) < 1e-9 for p in approx)


def test_connected_groups_chain_with_its_ends_far_apart(spark):
    edges = [(0, 200)] + [(i + 1, i) for i in range(1, 200)]
    got = {(r.group, r.size) for r in connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(0, 201)}
    assert connected_groups(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_approximate_pairs_compare_few_of_all_pairs(spark):
    import numpy as np

    from pixelwords.operators import duplicates as dup

    # Made-up word vectors: sparse and never negative, each tenth with a near copy at cosine 0.95 to 0.96.
    rng = np.random.default_rng(5)
    base = rng.random((600, 256)) * (rng.random((600, 256)) < 0.2)
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise = rng.normal(size=(60, 256))
    noise -= (noise * base[:60]).sum(1, keepdims=True) * base[:60]
    noise *= np.tan(np.arccos(0.955)) / np.linalg.norm(noise, axis=1, keepdims=True)
    vectors = np.concatenate([base, base[:60] + noise])
    df = spark.createDataFrame([(f"i{i:03d}", v.tolist()) for i, v in enumerate(vectors)], "image string, features array<double>")
    found = {(x.image_a, x.image_b) for x in dup.approx_near_duplicate_pairs(df, 0.95).collect()}
    planted = {(f"i{i:03d}", f"i{600 + i:03d}") for i in range(60)}
    assert found <= planted and len(found) >= 54
    assert dup.candidate_pairs(dup.unit_vectors(df)).count() < 0.1 * 660 * 659 / 2
    assert dup.approx_near_duplicate_pairs(df.limit(0), 0.95).count() == 0
