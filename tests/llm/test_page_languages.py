"""Languages of made-up pages: markup that never ends, odd tables, and counts against a direct calculation."""

import random
import re
import time

import numpy as np
import pytest

from pixelwords.llm import language

SCHEMA = "page_id long, url string, html string, host string, lang string, evidence int, _name string"


def text(lang: str, seed: int, n: int = 60) -> str:
    """Invented words of two letter sets that stand for two languages."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices({"aa": "abcdeo", "zz": "uvwxyzi"}[lang], k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(lang, text(lang, i)) for lang in ("aa", "zz") for i in range(30)] + [(None, "x"), ("aa", None), ("zz", "")]
    return spark.createDataFrame(rows * 2, "lang string, text string")


@pytest.mark.parametrize("piece", ["<script ", "<!--", "<", "<html ", "&lt", "<style>", "<!-- > ", "lang = "])
def test_time_grows_with_the_length_alone(piece):
    html = piece * (3_000_000 // len(piece))
    start = time.process_time()
    language.visible_text(html)
    language.declared_language(html)
    assert time.process_time() - start < 20


def test_visible_text_is_that_of_a_direct_reading():
    plain = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;")
    draw = random.Random(1)
    pieces = ["<b>", "</b>", "<script>", "</SCRIPT >", "<!--", "-->", "<", ">", "word ", "&amp;", "<style a>", "</style>", "é"]
    for _ in range(3000):
        html = "".join(draw.choices(pieces, k=8))
        assert language.visible_text(html).split() == plain.sub(" ", html).split(), html


def test_model_counts_each_text_once(labelled):
    langs, table = language.train_text_model(labelled)
    counts = np.ones((language.BUCKETS, 2))
    for i, lang in enumerate(("aa", "zz")):
        for t in [text(lang, k) for k in range(30)] + [""] * i:
            np.add.at(counts[:, i], language.trigrams(t), 1)
    assert langs == ["aa", "zz"] and np.allclose(table, np.log(counts / counts.sum(0)), atol=1e-5)


def test_odd_pages(spark, labelled):
    pages = [(i, f"http://h{i % 3}.aa/x", f"<html lang=aa><p>{text('aa', 100 + i)}</p>") for i in range(12)]
    pages += [(i, "https://one.zz", f"<HTML LANG='zz'>{text('zz', i)}") for i in range(20, 32)]
    pages += [(40, "http://h0.aa/", None), (41, None, ""), (42, "no address", "<html lang=zz>"), (0, *pages[0][1:]), (None, *pages[1][1:])]
    rows = spark.createDataFrame([(*p, "x", "y", 1, "z") for p in pages], SCHEMA)
    found = language.identify_languages(rows, labelled).collect()
    assert sorted(r.page_id or -1 for r in found) == sorted(p[0] or -1 for p in pages)
    best = {r.page_id: r.lang for r in found}
    assert all(best[i] == "aa" for i in [*range(12), 40, None]) and all(best[i] == "zz" for i in range(20, 32))
    assert all(0.5 <= r.probability <= 1 + 1e-9 for r in found)


def test_empty_tables(spark, labelled):
    none = spark.createDataFrame([], SCHEMA)
    assert language.identify_languages(none, labelled).count() == 0
    page = spark.createDataFrame([(1, None, "text", "x", "y", 1, "z")], SCHEMA)
    assert [r.lang for r in language.identify_languages(page, labelled.limit(0)).collect()] == ["und"]
