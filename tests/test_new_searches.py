"""Search by new images, classification on a stream, and tuning of the partitioned search, against NumPy."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixelwords.operators import inverted, tuning
from pixelwords.operators.search_index import SearchIndex
from pixelwords.plans import retrieval, saved
from pixelwords.plans.common import Corpus
from pixelwords.plans.words import classify_new_images
from pixelwords.sources.tables import read_table
from pixelwords.streaming import classify
from tests.conftest import data_dir


def nearest(asked: np.ndarray, stored: np.ndarray, names: list[str], k: int, skip: str = ""):
    distance = ((stored - asked) ** 2).sum(1)
    order = sorted((round(d, 9), n) for d, n in zip(distance.tolist(), names) if n != skip)
    return order[:k]


def long_form(spark, matrix: np.ndarray, names: list[str], key: str):
    rows = [(n, int(c), float(row[c])) for n, row in zip(names, matrix) for c in np.flatnonzero(row)]
    return spark.createDataFrame(rows, f"{key} string, cluster int, weight double")


def test_images_that_all_share_a_word_give_few_rows_for_each_query(spark, monkeypatch):
    monkeypatch.setattr(inverted, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(3)
    vectors = draw.integers(1, 5, (200, 4)).astype(float)  # many equal ones, and every word in every image
    rows = [(f"i{i:03d}", w, float(v)) for i, vector in enumerate(vectors) for w, v in enumerate(vector)]
    postings = spark.createDataFrame(rows, "image string, cluster int, weight double")
    queries = postings.withColumnRenamed("image", "query").filter("query < 'i060'")
    found = {}
    for r in inverted.search_postings(queries, postings, 3).orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append((r.distance, r.image))
    for i in range(60):
        others = [(((vectors[i] - vectors[j]) ** 2).sum(), f"i{j:03d}") for j in range(200) if j != i]
        assert found[f"i{i:03d}"] == sorted(others)[:3]
    products = inverted.shared_word_products(queries, postings, best=4)
    assert products.count() <= 60 * 4 * 4  # of 60 * 200 pairs


def test_inverted_index_equals_exact_search_and_compares_few_pairs(spark):
    """Made-up images that use few of many words, as with a large vocabulary; some are equal, some share no word."""
    draw = np.random.default_rng(1)
    stored = np.zeros((300, 2000))
    for row in stored:
        row[draw.choice(2000, 12, replace=False)] = draw.integers(1, 5, 12)
    stored[50] = stored[51] = stored[7]
    names = [f"i{k:03d}" for k in range(300)]
    asked = np.concatenate([stored[:8], np.zeros((1, 2000))])
    asked[8, 1999], stored[:, 1999] = 0.5, 0
    queries = long_form(spark, asked, names[:8] + ["far"], "query")
    postings = long_form(spark, stored, names, "image")
    found = defaultdict(list)
    for r in inverted.search_postings(queries, postings, 5).orderBy("query", "rank").collect():
        found[r["query"]].append((round(r.distance, 9), r.image))
    for name, vector in zip(names[:8] + ["far"], asked):
        assert found[name] == nearest(vector, stored, names, 5, name)
    assert inverted.shared_word_products(queries, postings).count() < 9 * 300 / 5


def test_saved_index_takes_updates_and_is_read_in_parts(spark, tmp_path):
    """Made-up images with few of many words; some are replaced by an update."""
    draw = np.random.default_rng(3)
    stored = np.zeros((80, 500))
    for row in stored:
        row[draw.choice(500, 6, replace=False)] = draw.integers(1, 5, 6)
    names = [f"i{k:02d}" for k in range(60)]
    index = SearchIndex(spark, str(tmp_path / "index"))
    assert index.images().count() == 0
    index.add(long_form(spark, stored[:60], names, "image"))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "index").rglob("*.parquet")}
    index.add(long_form(spark, stored[60:], names[:5] + [f"n{k}" for k in range(15)], "image"))
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())  # nothing is rewritten
    (tmp_path / "index/words/update=2").mkdir()  # a stopped update, which doesn't count
    now = dict(zip(names, stored)) | dict(zip(names[:5] + [f"n{k}" for k in range(15)], stored[60:]))
    asked = spark.createDataFrame([("i01",), ("n3",), ("unknown",)], "image string")
    queries = index.weights_of(asked)
    found = defaultdict(list)
    result = index.search(queries, 4)
    for r in result.orderBy("query", "rank").collect():
        found[r["query"]].append((round(r.distance, 9), r.image))
    assert found == {n: nearest(now[n], np.array(list(now.values())), list(now), 4, n) for n in ("i01", "n3")}
    plan = index._rows("words", queries, "cluster")._jdf.queryExecution().executedPlan().toString()
    folders = re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (?:IN|INSET) \(?([\d, ]+)", plan)
    assert folders and 0 < len(re.findall(r"\d+", folders[1])) <= 12 < index.buckets


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_answered_from_the_updated_index(spark, scale):
    folder = data_dir(scale)
    answers = retrieval.update_search_index(spark, folder).collect()
    new = {r["query"] for r in retrieval.search_by_new_images(spark, folder).collect()}
    plain = defaultdict(dict)
    for r in retrieval.retrieve_similar_images(spark, folder).collect():
        plain[r.request_id][r.image] = r.distance
    assert {r.request_id for r in answers} >= set(plain)
    # New images take places; all others keep the distance that a search of the collection gives.
    assert {r.image for r in answers} & new
    for r in answers:
        if r.image not in new and r.image in plain[r.request_id]:
            assert r.distance == pytest.approx(plain[r.request_id][r.image], abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_by_new_images(spark, scale):
    folder = data_dir(scale)
    run = Corpus(spark, folder)
    words = pq.read_table(f"{folder}/centroids.parquet").to_pylist()
    centroids = np.zeros((len(words), 128))
    for w in words:
        centroids[w["cluster"]] = w["centroid"]
    counts = run.counts().toPandas()
    factor = np.zeros(len(words))
    for cluster, rows in counts.groupby("cluster"):
        factor[cluster] = (np.log(counts["image"].nunique() / len(rows)) + 3) / rows["kpsCount"].sum()
    names = sorted(set(counts["image"]))
    stored = np.zeros((len(names), len(words)))
    for r in counts.itertuples():
        stored[names.index(r.image), r.cluster] = r.kpsCount * factor[r.cluster]
    asked = defaultdict(lambda: np.zeros(len(words)))
    for row in pq.read_table(f"{folder}/keypoint_lines.parquet").to_pylist():
        chunks = [c.split() for c in row["line"].split("\t") if c.strip()]
        if not chunks or len(chunks[0]) not in (2, 6) or any(len(c) != 4 for c in chunks[1:]):
            continue
        for token in [chunks[0][2:]] * (len(chunks[0]) == 6) + chunks[1:]:
            if re.fullmatch("[0-9a-f]{256}", token[3]) and float(token[2]) >= 0.005:
                values = np.frombuffer(bytes.fromhex(token[3]), np.uint8).astype(float) - 128
                asked[chunks[0][0]][((centroids - values) ** 2).sum(1).argmin()] += 1
    found = defaultdict(list)
    for r in retrieval.search_by_new_images(spark, folder).orderBy("query", "rank").collect():
        found[r["query"]].append((r.image, r.distance))
    assert set(found) == set(asked)
    for name, vector in asked.items():
        want = nearest(vector * factor, stored, names, 10, name)
        assert [d for _, d in found[name]] == pytest.approx([d for d, _ in want], abs=1e-6)
        assert len({i for i, _ in found[name]}) == len(want)


def test_stream_gives_the_batch_answer_in_any_order_and_after_a_restart(spark, tmp_path):
    folder = data_dir("sf0.01")
    want = {r.image: r.prediction for r in classify_new_images(spark, folder).collect()}
    stats, train = classify.freeze_train(Corpus(spark, folder))
    run = Corpus(spark, folder)
    test = read_table(spark, folder, "keypoints").filter(classify.split_of("image") == "test")
    arrivals, sink, checkpoint = (str(tmp_path / n) for n in ("arrivals", "sink", "checkpoint"))
    # Rows arrive shuffled, so every image's keypoints and runs are spread over all files, and some come twice.
    parts = test.unionByName(test.sample(0.1, 3)).repartition(4, F.xxhash64("kp_id", F.rand(5)))
    parts = parts.withColumn("part", F.spark_partition_id()).persist()
    for stop in (2, 4):  # the second start goes on from the checkpoint
        for part in range(stop - 2, stop):
            parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(test.schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        classify.classify_stream(stream, run.vocabulary, stats, train, sink, checkpoint)
    parts.unpersist()
    assert {r.image: r.prediction for r in classify.latest_predictions(spark, sink).collect()} == want


def test_a_late_older_run_changes_nothing(spark):
    """Made-up rows: the state function on batches in every order."""
    import pandas as pd

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    runs = [pd.DataFrame({"run": [t] * 3, "kp_id": [10 * t, 10 * t + 1, 10 * t + 1], "cluster": [t, -1, t]}) for t in (1, 2, 2, 3)]
    runs[3]["cluster"] = [0, 1, 1]
    for order in ([0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]):
        state, update = State(), classify.count_words(5)
        rows = [r for i in order for r in update(("x",), iter([runs[i]]), state)]
        assert rows[-1]["counts"][0] == [1, 1, 0, 0, 0] and len(rows) <= 4


def test_search_settings_are_scored_as_by_hand(spark):
    draw, rows = random.Random(2), []
    for k in range(120):
        label = "abc"[k % 3]
        rows.append((f"i{k:03d}", label, [draw.gauss(ord(label) - 97, 0.8) for _ in range(4)], k % 5))
    train = spark.createDataFrame(rows, "image string, label string, features array<double>, fold int")
    scores = {(r.cells, r.probes): r.mean_f1 for r in tuning.score_search(train, (1, 2, 6), (1, 2), 3).collect()}
    vectors = np.array([r[2] for r in rows])
    labels = np.array([r[1] for r in rows])
    total = []
    for fold in range(5):
        inside = np.array([r[3] == fold for r in rows])
        stored, names = vectors[~inside], [r[0] for r in rows if r[3] != fold]
        known = dict(zip(names, labels[~inside]))
        guess = []
        for vector in vectors[inside]:
            votes = Counter(known[n] for _, n in nearest(vector, stored, names, 3))
            guess.append(min(votes, key=lambda c: (-votes[c], c)))
        guess, truth, score = np.array(guess), labels[inside], 0
        for c in "abc":
            hit = ((guess == c) & (truth == c)).sum()
            score += 2 * hit / max(1, (guess == c).sum() + (truth == c).sum()) * (truth == c).mean()
        total.append(score)
    for exact in ((1, 1), (1, 2), (2, 2)):  # every cell is visited
        assert scores[exact] == pytest.approx(np.mean(total))
    assert len(scores) == 6 and all(0 < s <= 1 for s in scores.values())


def test_tuning_over_saved_vectors(spark):
    scores = saved.tune_partitioned_search(spark, data_dir("sf0.01")).collect()
    assert {(r.cells, r.probes) for r in scores} == {(c, p) for c in (2, 4, 6, 8) for p in (1, 2)}
    assert [r for r in scores if r.chosen][0].mean_f1 == pytest.approx(max(r.mean_f1 for r in scores))
    assert sum(r.chosen for r in scores) == 1
