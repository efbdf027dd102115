"""Near duplicates by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelwords.llm.components import components, join_spread
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Seed of the shingle hashes, words in a shingle, and differing bits that still link two documents.
SEED = 42
SHINGLE = 3
MAX_BITS = 2

#: Shingles whose bits are counted at a time; bounds the memory that a very long text needs.
CHUNK = 65_536


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text; zero when it has no words.

    A-Z are lower-cased, words are runs without ASCII white space, and a bit is set
    when more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, last, CHUNK):
        part = words[start : min(start + CHUNK, last) + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([digest(s, SEED) for s in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed integer) per row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fingerprint"]
            )

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(scan, "doc_id long, text_hash long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that connect all pairs within ``max_bits``.

    Every fingerprint emits itself and all variants within half of ``max_bits``: two
    fingerprints that are close enough have a variant in common. Conversely, all
    that share a variant are within ``max_bits`` of each other, so linking each to the
    next one connects them without listing every pair. A variant has at most as
    many fingerprints as a fingerprint has variants. Links are verified.
    """
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4: half of it is the radius of the variants")
    flips = [0, *(1 << i for i in range(64))]
    if max_bits == 4:
        flips += [1 << i | 1 << j for i in range(64) for j in range(i)]
    masks = F.array(*(F.lit(np.uint64(m).astype(np.int64).item()) for m in flips))
    balls = prints.select("fingerprint", F.explode(masks).alias("mask"))
    balls = balls.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    pairs = balls.select(F.col("fingerprint").alias("a"), before.alias("b")).filter(F.col("b").isNotNull())
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """The rows of :func:`fingerprints` with ``component_id``."""
    folder = new_run_dir(docs.sparkSession, "simhash")
    rows = save_stage(fingerprints(docs, shingle, id_col, text_col), f"{folder}/fingerprints")
    nodes = save_stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/nodes")
    groups = components(near_links(nodes, max_bits)).withColumnsRenamed({"node": "fingerprint", "component": "group"})
    nodes = nodes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    heads = nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    heads = nodes.join(heads, "group").select("fingerprint", "component_id")
    return join_spread(rows, heads, ["fingerprint"], "doc_id")


def near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` bits. Equal fingerprints are one node, so a
    large group of copies costs no more than one document once it is counted. Null
    and empty texts have fingerprint zero and link like any other; a component
    whose rows all lack an id has a null ``component_id``.
    """
    return _grouped(docs, shingle, max_bits, id_col, text_col).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents with the smallest id of each component; all columns are kept.

    Rows are told apart by id and text: rows that have both in common stay or go
    together, and rows without an id stay.
    """
    found = _grouped(docs, shingle, max_bits, id_col, text_col).filter(F.col("doc_id") != F.col("component_id"))
    gone = found.select(F.col("doc_id").alias("_gone"), F.col("text_hash").alias("_hash")).distinct()
    same = (docs[id_col].cast("long") == gone["_gone"]) & (F.xxhash64(docs[text_col].cast("string")) == gone["_hash"])
    return docs.join(gone, same, "left_anti")
