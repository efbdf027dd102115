"""The corpus pipeline on made-up documents, from stage to stage."""

import random

import corpus_pipeline
from pixelwords.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, part string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def run(spark, folder, rows, labels):
    spark.createDataFrame([(*r, 0, "x", "y") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if name != "packing":
            assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    return kept


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [(i, words(i, 60), ["en", None][i % 2], ["a", "b", None][i % 3]) for i in range(200)]
    toxic = [(200 + i, words(200 + i, 30) + " vileword " + words(500 + i, 30), "en", "a") for i in range(60)]
    near = words(3, 60).split()
    near[30] = "changed"
    odd = [(300, clean[1][1].upper(), "en", "a"), (301, " ".join(near * 1), "en", "b"), (302, None, None, None), (303, "", "en", "a"), (None, words(900, 50), "en", "a")]
    labels = [(i, 1, 0) for i in range(0, 200, 2)] + [(200 + i, 0, 1) for i in range(0, 60, 2)]
    kept = run(spark, tmp_path, clean + toxic + odd, labels)
    gone = set(range(200, 260)) - set(kept["toxicity"])
    assert len(gone) >= 50 and len([i for i in kept["toxicity"] if i is not None and i < 200]) >= 190
    exact = kept["exact duplicates"]
    assert (1 in exact) + (300 in exact) == 1 and (302 in exact) + (303 in exact) == 1 and None in exact
    assert set(kept["near duplicates"]) <= set(exact) and len(kept["near duplicates"]) >= len(exact) - 3
    assert 0 < len(kept["mixing"]) < len(kept["near duplicates"])
    assert set(kept["packing"]) == set(kept["mixing"])


def test_no_documents(spark, tmp_path):
    assert all(not ids for ids in run(spark, tmp_path, [], []).values())


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rows = [(1, words(1, 60)), (2, words(1, 60)), (2, words(2, 60)), (2, words(2, 60))]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in left) == sorted([rows[0], *rows[2:]])
