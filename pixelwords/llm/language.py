"""Language of web pages from text, markup and address evidence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelwords.llm.components import join_spread
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Labelled texts of each language that the text model learns from, and characters of each.
MAX_PER_LANGUAGE = 500
MAX_TRAIN_CHARS = 20_000

#: Languages that the text model can hold.
MAX_LANGUAGES = 1000

#: Buckets of hashed byte trigrams; overlapping trigrams repeat evidence, so each counts a third.
BUCKETS = 1 << 16
TRIGRAM_SHARE = 1 / 3

#: Pages that the next wider level counts for in a host's or suffix's share of languages.
PRIOR_PAGES = 5.0

OPENS = re.compile(r"(?i)<(script|style)\b")
CLOSES = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style")}
ENTITY = re.compile(r"&\w+;")
HTML = re.compile(r"(?i)<html\b")
DECLARED = re.compile(r"""(?i)\blang\s*=\s*["']?([a-z]{2,3})""")


def visible_text(html: str) -> str:
    """The text of a page without tags, comments, scripts, styles and entities.

    What is never closed counts as text, but for the tag itself. Every kind of end is
    looked for only until it was missed once, so the time grows with the length alone.
    """
    parts, at, missed = [], 0, set()

    def after(kind: str, start: int) -> int:
        """The place behind the next end of this kind, or 0."""
        if kind in missed:
            return 0
        if kind in CLOSES:
            found = CLOSES[kind].search(html, start)
            end = found.end() if found else 0
        else:
            end = html.find(kind, start) + len(kind)
            end = end if end >= len(kind) + start else 0
        if not end:
            missed.add(kind)
        return end

    while (tag := html.find("<", at)) >= 0:
        parts.append(html[at:tag])
        opened = OPENS.match(html, tag)
        end = after("-->", tag + 4) if html.startswith("<!--", tag) else after(opened[1].lower(), tag) if opened else 0
        end = end or after(">", tag)
        if not end:  # nothing is closed from here on
            at = tag
            break
        parts.append(" ")
        at = end
    parts.append(html[at:])
    return ENTITY.sub(" ", "".join(parts))


def declared_language(html: str) -> str | None:
    """The language that the page's first html tag names, in lower case."""
    tag = HTML.search(html)
    end = html.find(">", tag.end()) if tag else -1
    found = DECLARED.search(html, tag.end(), end) if end >= 0 else None
    return found and found[1].lower()


def trigrams(text: str) -> np.ndarray:
    """Buckets of the byte trigrams of a text in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> 16


def train_text_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities of each trigram bucket in each of them.

    Learns from a bounded sample by hash of rows that name their language, each text once,
    and refuses more than ``MAX_LANGUAGES`` of them. All texts are read twice, however many
    languages there are: once for hashes, and once for the texts of the sample.
    """
    rows = docs.select(F.substring(text_col, 1, MAX_TRAIN_CHARS).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.filter("text is not null and lang is not null").withColumn("key", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("key")
    keys = rows.select("lang", "key").distinct().withColumn("place", F.row_number().over(order))
    sample = rows.join(keys.filter(F.col("place") <= MAX_PER_LANGUAGE).select("lang", "key"), ["lang", "key"])

    def count(table: pa.Table) -> pa.Table:
        found = sum((np.bincount(trigrams(t.as_py()), minlength=BUCKETS) for t in table["text"]), np.zeros(BUCKETS, np.int64))
        return pa.table({"lang": table["lang"][:1], "counts": pa.array([found.tobytes()], pa.binary())})

    counted = sample.dropDuplicates(["lang", "key"]).select("lang", "text").groupBy("lang")
    found = sorted(counted.applyInArrow(count, "lang string, counts binary").limit(MAX_LANGUAGES + 1).collect())
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"column {lang_col} has more than {MAX_LANGUAGES} languages")
    counts = np.ones((BUCKETS, max(1, len(found))))
    for i, row in enumerate(found):
        counts[:, i] += np.frombuffer(row["counts"], np.int64)
    return [r["lang"] for r in found] or ["und"], np.log(counts / counts.sum(0)).astype(np.float32)


def text_evidence(pages: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """``page_id``, ``url``, ``declared`` and ``evidence``: a log-likelihood for each language."""
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, declared = [], []
            for html in batch["html"].to_pylist():
                html = html or ""
                found = trigrams(" ".join(visible_text(html).split()))
                sums = sum((shared.value[found[i : i + 100_000]].sum(0, dtype=float) for i in range(0, len(found), 100_000)), np.zeros(table.shape[1]))
                evidence.append((sums * TRIGRAM_SHARE).tolist())
                declared.append(declared_language(html))
            columns = [batch["page_id"], batch["url"], pa.array(declared, pa.string())]
            columns.append(pa.array(evidence, pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "declared", "evidence"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(scan, "page_id long, url string, declared string, evidence array<double>")


def host_of(url: str | Column) -> Column:
    """Host of an address in lower case; empty where there is none."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The most probable language of every page (``page_id``, ``url``, ``html``).

    ``labelled`` has texts with their languages (``text``, ``lang``). The posterior
    joins three kinds of evidence: the likelihood of the visible text; how often
    pages whose text is in a language declare what this page declares; and the
    languages of the other pages of its host, smoothed towards those of its address
    suffix and these towards all pages. Counts come from grouped aggregation over
    all pages, and a page is left out of its own prior.

    Returns ``page_id``, ``host``, ``suffix``, ``declared``, ``text_lang``, ``lang`` and
    ``probability``. A null or empty page has no text evidence and goes by the rest. Of equally
    probable languages the first in alphabetical order is taken. Repeated pages each have a row.
    """
    langs, table = train_text_model(labelled)
    rows = text_evidence(pages, langs, table)
    best = F.array_position("evidence", F.array_max("evidence"))
    rows = rows.withColumn("host", host_of("url")).withColumn("suffix", F.substring_index("host", ".", -1))
    rows = rows.withColumn("text_lang", F.element_at(F.array(*map(F.lit, langs)), best.cast("int"))).drop("url")
    rows = save_stage(rows, f"{new_run_dir(pages.sparkSession, 'languages')}/evidence")
    is_in = [(F.col("text_lang") == lang).cast("double") for lang in langs]
    count = lambda by, name: rows.groupBy(*by).agg(F.array(*(F.sum(x) for x in is_in)).alias(name))
    hosts, suffixes = count(["host"], "_host"), count(["suffix"], "_suffix")
    declared = count(["declared"], "_declared").select(F.coalesce("declared", F.lit("")).alias("_name"), "_declared")
    everywhere = count([], "_all")
    # A host, suffix or declared language may hold most pages.
    found = join_spread(join_spread(rows, hosts, ["host"], "page_id"), suffixes, ["suffix"], "page_id").crossJoin(everywhere)
    found = join_spread(found.withColumn("_name", F.coalesce("declared", F.lit(""))), declared, ["_name"], "page_id")
    found = found.withColumn("_own", F.array(*is_in))
    scores = []
    for i in range(len(langs)):
        others = lambda name: F.col(name)[i] - F.col("_own")[i]
        total = lambda name: F.aggregate(name, F.lit(0.0), lambda a, x: a + x) - 1
        share = (others("_all") + 1) / (total("_all") + len(langs))
        for level in ("_suffix", "_host"):
            share = (others(level) + PRIOR_PAGES * share) / (total(level) + PRIOR_PAGES)
        says = (others("_declared") + 0.5) / (others("_all") + 0.5 * (len(langs) + 1))
        scores.append(F.col("evidence")[i] + F.log(share) + F.log(says))
    found = found.withColumn("_score", F.array(*scores)).withColumn("_top", F.array_max("_score"))
    odds = F.aggregate("_score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_top")))
    place = F.array_position("_score", F.col("_top")).cast("int")
    return found.select(
        "page_id",
        "host",
        "suffix",
        "declared",
        "text_lang",
        F.element_at(F.array(*map(F.lit, langs)), place).alias("lang"),
        (1 / odds).alias("probability"),
    )
