"""Near duplicates by MinHash: similar sets of word sequences, found by banding and confirmed on the full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.llm.components import components, join_spread
from pixelwords.llm.memory import word_hashes
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Words in a shingle, and the similarity in percent from which two documents are linked.
SHINGLE = 3
SIMILARITY = 85

#: Bands and minima in each. Two sets of similarity 0.85 share a band with all but 1e-8 probability.
BANDS, ROWS = 25, 4

#: Equal minima that a pair needs before its full sets are compared. At similarity 0.85, 85 of 100 are
#: expected, and fewer than these occur with a probability under 1e-8.
LEAST_EQUAL = 62

#: Sets that are compared with as many others in one task, their shingles together, and different ones looked at at a time.
BLOCK, BLOCK_SHINGLES, WIDTH = 1000, 1_000_000, 4096

#: Shingles that are hashed at a time.
CHUNK = 32_768

ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all bits depending on all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Distinct 64-bit hashes of the word sequences of a text, ascending.

    A-Z are lower-cased and words end at ASCII white space. With fewer words than
    ``size`` the whole text is one sequence; without words there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes, n = word_hashes(words), min(size, len(words))
    codes = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        codes = mixed(codes * np.uint64(ODD[0]) + hashes[k : len(words) - n + 1 + k])
    return np.unique(codes)


def universal(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands of ``count`` universal hash functions x -> (a x + b) mod 2**64."""
    draw = np.random.default_rng(7)
    return draw.integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1), draw.integers(0, 1 << 63, count, np.uint64)


def minima(sets: list[np.ndarray], factors: np.ndarray, summands: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each set, as its upper 32 bits; zeros for an empty set."""
    found = np.zeros((len(sets), len(factors)), np.uint64)
    sizes = np.array([len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    # Sets are taken together up to a size that stays within the processor's cache.
    turns = np.cumsum(sizes[filled]) // CHUNK
    for together in np.split(filled, np.flatnonzero(np.diff(turns)) + 1) if len(filled) else []:
        codes = np.concatenate([sets[i] for i in together])
        starts = np.cumsum(sizes[together]) - sizes[together]
        values = np.empty_like(codes)
        for k in range(len(factors)):
            np.multiply(codes, factors[k], out=values)
            np.add(values, summands[k], out=values)
            found[together, k] = np.minimum.reduceat(values, starts)
    return (found >> np.uint64(32)).astype(np.uint32)


def sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """One row per document: ``row`` (a number of its own), ``doc_id``, ``text_hash``, ``n_shingles``, a digest of the
    set (``one``, ``two``), ``minima`` and ``bands``."""
    factors, summands = universal(BANDS * ROWS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sets = [shingles(text.as_py(), size) for text in part["text"]]
                found = minima(sets, factors, summands)
                ones = [s.sum(dtype=np.uint64) for s in sets]
                twos = [mixed(s * np.uint64(ODD[1])).sum(dtype=np.uint64) for s in sets]
                keys = np.arange(BANDS, dtype=np.uint64) * np.uint64(ODD[2])
                for k in range(ROWS):
                    keys = mixed(keys * np.uint64(ODD[0]) + found[:, k::ROWS])
                bands = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(part.num_rows)),
                        part["doc_id"],
                        part["text_hash"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(ones, np.uint64).view(np.int64)),
                        pa.array(np.array(twos, np.uint64).view(np.int64)),
                        pa.array([f.tobytes() for f in found], pa.binary()),
                        bands,
                    ],
                    ["row", "doc_id", "text_hash", "n_shingles", "one", "two", "minima", "bands"],
                )
                row += part.num_rows

    return _texts(docs, id_col, text_col).mapInArrow(
        scan,
        "row long, doc_id long, text_hash long, n_shingles long, one long, two long, minima binary, bands array<long>",
    )


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def texts_of(docs: DataFrame, sets: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``set`` and the ``text`` that stands for it; ``sets`` names its document and the hash of its text."""
    rows = _texts(docs, id_col, text_col)
    sets = sets.select("set", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = rows["doc_id"].eqNullSafe(F.col("_id")) & (rows["text_hash"] == F.col("_hash"))
    return rows.join(sets, same).select("set", "text").dropDuplicates(["set"])


def hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each member of a bucket with the member that meets the most others over all buckets.

    Of copies that all differ somewhere, the text they were made from meets most, and
    is near to all of them, so these few pairs connect most of what belongs together.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("met"))
    known = join_spread(members, sizes, ["bucket"], "set")
    known = known.join(known.groupBy("set").agg(F.sum("met").alias("meets")), "set")
    hubs = known.groupBy("bucket").agg(F.max(F.struct("meets", (-F.col("set")).alias("minus"))).alias("hub"))
    pairs = join_spread(known.select("bucket", "set"), hubs, ["bucket"], "set")
    return pairs.select(F.col("set").alias("a"), (-F.col("hub.minus")).alias("b")).filter("a != b").distinct()


def likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` with at least ``LEAST_EQUAL`` equal minima."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("left", "right")
            )
            yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(1) >= LEAST_EQUAL))

    side = lambda key, name: nodes.select(F.col("set").alias(key), F.col("minima").alias(name))
    both = join_spread(pairs.join(side("a", "left"), "a"), side("b", "right"), ["b"], "a")
    return both.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Those of ``pairs`` whose full sets have ``similarity`` percent of their union in common."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, right = None, None
        for batch in batches:
            keep = []
            for b, one, two in zip(batch["b"].to_pylist(), batch["left"], batch["right"]):
                if b != before:  # the join leaves pairs of one b together
                    before, right = b, shingles(two.as_py(), size)
                left = shingles(one.as_py(), size)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= similarity * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda key, name: texts.select(F.col("set").alias(key), F.col("text").alias(name))
    both = join_spread(pairs.join(side("a", "left"), "a"), side("b", "right"), ["b"], "a")
    return both.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def common_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every set on the left with every set on the right."""
    found = np.zeros((len(left), len(right)), np.float32)
    codes = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    shared = np.intersect1d(*codes)
    places = [np.searchsorted(shared, c) for c in codes]
    known = [p < len(shared) for p in places]
    for side in (0, 1):
        known[side][known[side]] = shared[places[side][known[side]]] == codes[side][known[side]]
    for start in range(0, len(shared), WIDTH):
        tables = []
        for side, rows in ((0, left), (1, right)):
            here = known[side] & (places[side] >= start) & (places[side] < start + WIDTH)
            table = np.zeros((len(rows), min(WIDTH, len(shared) - start)), np.float32)
            table[owners[side][here], places[side][here] - start] = 1
            tables.append(table)
        found += tables[0] @ tables[1].T
    return found


def family_links(members: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links between the components of one ``family``, by comparing all sets that are in different ones so far.

    ``members`` has ``set``, ``family``, ``component`` and ``n_shingles``. A family is cut into blocks
    of bounded size, large components into blocks of their own, and every two blocks
    that hold more than one component meet in a task of their own. Of the links found
    there, as many are returned as it takes to connect the same components.
    """
    weight = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES).alias("weight")
    parts = members.groupBy("family", "component").agg(weight)
    parts = parts.withColumn("whole", F.col("weight") >= 0.5)
    opened = parts.groupBy("family").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(~F.col("whole"), F.col("weight"))).alias("small")
    )
    parts = parts.join(opened.filter("n > 1"), "family").select(
        "component", "whole", F.ceil(F.when(F.col("whole"), F.col("weight")).otherwise(F.col("small"))).alias("blocks")
    )
    rows = join_spread(members, parts, ["component"], "set").filter("blocks is not null")
    dealt = F.pmod(F.xxhash64(F.when(F.col("whole"), F.col("set")).otherwise(F.col("component"))), F.col("blocks"))
    only = F.when(F.col("whole"), F.col("component")).otherwise(F.lit(-1)).alias("only")
    rows = rows.select("family", "set", "component", F.struct(only, dealt.alias("number")).alias("block"))
    blocks = rows.select("family", "block").distinct()
    meet = blocks.withColumnRenamed("block", "x").join(blocks.withColumnRenamed("block", "y"), "family")
    meet = meet.filter("x <= y and (x.only != y.only or x.only = -1)")
    rows = rows.join(texts, "set")
    sides = [
        rows.join(meet.withColumn("block", F.col(side)).filter(keep), ["family", "block"]).withColumn("right", F.lit(side == "y"))
        for side, keep in (("x", "true"), ("y", "x != y"))
    ]

    def compare(table: pa.Table) -> pa.Table:
        parts = table["component"].to_numpy()
        sets = [shingles(t.as_py(), size) for t in table["text"]]
        right = np.flatnonzero(table["right"].to_numpy())
        left = np.flatnonzero(~table["right"].to_numpy())
        right = right if len(right) else left  # a block that meets itself
        sizes = np.array([len(s) for s in sets], np.float32)
        common = common_sizes([sets[i] for i in left], [sets[i] for i in right])
        linked = 100 * common >= similarity * (sizes[left][:, None] + sizes[right] - common)
        linked &= parts[left][:, None] != parts[right]
        a, b = np.nonzero(linked)
        a, b, head = left[a], right[b], np.arange(len(parts))
        while True:  # the smallest place that links lead to
            low = np.minimum(head[a], head[b])
            new = head.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            if (new == head).all():
                break
            head = new
        moved = np.flatnonzero(head != np.arange(len(parts)))
        pairs = np.unique(np.column_stack([parts[moved], parts[head[moved]]]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    both = sides[0].unionByName(sides[1]).select("family", "x", "y", "component", "text", "right")
    return both.groupBy("family", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, similarity: int = SIMILARITY
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``size``-word sequences have at least
    ``similarity`` percent of their union in common; ``component_id`` is the smallest
    id reachable over links. Documents with equal sets are one node. Sets that agree
    in a band of minima meet in a bucket. First each member is compared with the
    best-connected one of its bucket; then all sets that these links leave apart are
    compared in blocks.

    Documents without words, null texts included, are linked with nothing. A
    component whose rows all lack an id has a null ``component_id``; a row without
    an id is never ``kept`` beside rows that have one.
    """
    folder = new_run_dir(docs.sparkSession, "minhash")
    rows = save_stage(sketches(docs, id_col, text_col, size), f"{folder}/sketches")
    filled = rows.filter("n_shingles > 0")
    sets = filled.groupBy("one", "two", "n_shingles").agg(F.min("row").alias("set"), F.min("doc_id").alias("first_id"))
    sets = save_stage(sets, f"{folder}/sets")
    nodes = filled.join(sets.select(F.col("set").alias("row")), "row").withColumnRenamed("row", "set")
    members = nodes.select("set", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = save_stage(members.join(shared, "bucket"), f"{folder}/members")
    met = members.select("set", "n_shingles").distinct()
    texts = save_stage(texts_of(docs, nodes.join(met.select("set"), "set"), id_col, text_col), f"{folder}/texts")
    pairs = save_stage(hub_pairs(members), f"{folder}/pairs")
    links = save_stage(confirmed(likely(pairs, nodes), texts, size, similarity), f"{folder}/links")
    # Whoever meets in a bucket is in one family, however unlike the pairs are.
    families = components(pairs).select(F.col("node").alias("set"), F.col("component").alias("family"))
    families = met.join(families, "set").join(components(links).withColumnRenamed("node", "set"), "set", "left")
    families = save_stage(families.withColumn("component", F.coalesce("component", "set")), f"{folder}/families")
    rest = save_stage(family_links(families, texts, size, similarity), f"{folder}/rest")
    merged = components(rest).withColumnsRenamed({"component": "whole", "node": "component"})
    groups = families.select("set", "component").join(merged, "component", "left")
    groups = groups.select("set", F.coalesce("whole", "component").alias("component"))
    sets = sets.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    heads = sets.groupBy("component").agg(F.min("first_id").alias("component_id"))
    sets = sets.join(heads, "component").select("one", "two", "n_shingles", "component_id")
    found = join_spread(rows.select("row", "doc_id", "n_shingles", "one", "two"), sets, ["one", "two", "n_shingles"], "row")
    alone = F.col("n_shingles") == 0
    found = found.withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
