"""k nearest neighbours between two tables of vectors, and the class vote.

Exact search (:func:`knn_join`) broadcasts a corpus whose vectors fit
``BROADCAST_BYTES`` (checked from its row count first) to the tasks holding the
queries. A larger corpus is joined by a blocked nested-loop join: both sides
are hashed into blocks so that every group holds a bounded number of rows,
each query block meets every corpus block once, and a NumPy kernel keeps only
the k best of each block pair. No pair of rows is ever materialised as a row.

Partitioned search (:func:`knn_join_partitioned`) avoids meeting every corpus
block: the corpus is split into cells around pivot vectors, and each query only
visits its nearest cells. Large cells are split further, and so are the queries that
visit a cell, so that no group holds more than a bounded number of rows of either
side, however skewed the cells are.

Distances are exact squared Euclidean distances; ties go to the smaller
neighbour id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelwords.functions.columns import seeded_hash
from pixelwords.functions.kernels import block_top_k, nearest_k_rows, nearest_rows, pairs_within, stack_vectors

#: Most rows of one side that a single block pair holds.
BLOCK_ROWS = 2048

#: Most pivots that are shipped to every task by the partitioned search.
MAX_PIVOTS = 1 << 14

#: Share of all cells that a query visits, and the least number, unless told otherwise. A share,
#: since recall falls where more and smaller cells are visited by the same number.
PROBE_SHARE, LEAST_PROBES = 1 / 3, 3

#: Queries that are sent to their cells at a time, and most rows of one output batch.
QUERY_ROWS, OUTPUT_ROWS = 1024, 8192

#: Largest corpus (rows x dimensions x 8 bytes) that exact search broadcasts
#: instead of joining block by block.
BROADCAST_BYTES = 32 << 20


def _pair_schema(carry: list[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("query", T.StringType(), False),
            T.StructField("rank", T.IntegerType(), False),
            T.StructField("neighbor", T.StringType(), False),
            T.StructField("distance", T.DoubleType(), False),
        ]
        + carry
    )


def _empty_pairs(names: list[str]) -> pd.DataFrame:
    """An empty result with the column types of a pair table."""
    kinds = {"rank": np.int32, "distance": np.float64}
    return pd.DataFrame({n: np.array([], dtype=kinds.get(n, object)) for n in names})


def _local_top_k(k: int, groups: bool, carry: list[str], schema: T.StructType, per_query_k: bool = False):
    names = [f.name for f in schema.fields]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return _empty_pairs(names)
        q = stack_vectors(left["_qv"].tolist())
        c = stack_vectors(right["_cv"].tolist())
        q_ids = left["query"].to_numpy(dtype=object)
        c_ids = right["neighbor"].to_numpy(dtype=object)
        ks = left["_k"].to_numpy(dtype=np.int64) if per_query_k else k
        qg = left["_qg"].to_numpy(dtype=object) if groups else None
        cg = right["_cg"].to_numpy(dtype=object) if groups else None
        qi, ci, dist = block_top_k(q, q_ids, c, c_ids, ks, qg, cg)
        rank = np.ones(len(qi), dtype=np.int32)
        if len(qi):
            starts = np.r_[True, qi[1:] != qi[:-1]]
            group_start = np.maximum.accumulate(np.where(starts, np.arange(len(qi)), 0))
            rank = (np.arange(len(qi)) - group_start + 1).astype(np.int32)
        out = {"query": q_ids[qi], "rank": rank, "neighbor": c_ids[ci], "distance": dist}
        for name in carry:
            out[name] = right[name].to_numpy(dtype=object)[ci]
        return pd.DataFrame(out, columns=names)

    return run


def _broadcast_top_k(
    q: DataFrame, c: DataFrame, k: int, groups: bool, carry: list[str], schema: T.StructType, per_query_k: bool
) -> DataFrame:
    """Exact top k against a corpus small enough to broadcast; queries stay where they are."""
    rows = c.collect()
    corpus = {
        "vectors": stack_vectors([r["_cv"] for r in rows]),
        "ids": np.array([r["neighbor"] for r in rows], dtype=object),
        "groups": np.array([r["_cg"] for r in rows], dtype=object) if groups else None,
        "carry": {name: np.array([r[name] for r in rows], dtype=object) for name in carry},
    }
    shared = q.sparkSession.sparkContext.broadcast(corpus)
    names = [f.name for f in schema.fields]

    def run(batches):
        data = shared.value
        for left in batches:
            if left.empty:
                continue
            qv = stack_vectors(left["_qv"].tolist())
            q_ids = left["query"].to_numpy(dtype=object)
            ks = left["_k"].to_numpy(dtype=np.int64) if per_query_k else k
            qg = left["_qg"].to_numpy(dtype=object) if groups else None
            qi, ci, dist = block_top_k(qv, q_ids, data["vectors"], data["ids"], ks, qg, data["groups"])
            rank = np.ones(len(qi), dtype=np.int32)
            if len(qi):
                starts = np.r_[True, qi[1:] != qi[:-1]]
                group_start = np.maximum.accumulate(np.where(starts, np.arange(len(qi)), 0))
                rank = (np.arange(len(qi)) - group_start + 1).astype(np.int32)
            out = {"query": q_ids[qi], "rank": rank, "neighbor": data["ids"][ci], "distance": dist}
            for name in carry:
                out[name] = data["carry"][name][ci]
            yield pd.DataFrame(out, columns=names)

    return q.mapInPandas(run, schema)


def _rerank(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the k best candidates of every query, ordered by distance and then neighbour id.

    Each query has at most k candidates per block, so the window groups are
    small; Spark applies the limit partially before the shuffle.
    """
    w = Window.partitionBy("query").orderBy("distance", "neighbor")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _sides(queries, corpus, query_id, corpus_id, features, carry, exclude_self, query_group, corpus_group, k_col):
    q_cols = [F.col(query_id).cast("string").alias("query"), F.col(features).alias("_qv")]
    c_cols = [F.col(corpus_id).cast("string").alias("neighbor"), F.col(features).alias("_cv"), *carry]
    groups = exclude_self or query_group is not None
    if groups:
        q_cols.append((F.col(query_id) if exclude_self else F.col(query_group)).cast("string").alias("_qg"))
        c_cols.append((F.col(corpus_id) if exclude_self else F.col(corpus_group)).cast("string").alias("_cg"))
    if k_col:
        q_cols.append(F.col(k_col).cast("bigint").alias("_k"))
    return queries.select(*q_cols), corpus.select(*c_cols), groups


def _row_counts(q: DataFrame, c: DataFrame) -> tuple[int, int, int]:
    """Row counts of both sides and the corpus vector length, in one job, to size the search."""
    both = q.select(F.lit(0).alias("_side"), F.lit(0).alias("_dim")).unionByName(
        c.select(F.lit(1).alias("_side"), F.size("_cv").alias("_dim"))
    )
    stats = both.groupBy("_side").agg(F.count(F.lit(1)).alias("n"), F.max("_dim").alias("dim")).collect()
    got = {r["_side"]: (r["n"], r["dim"]) for r in stats}
    n_q = int(got.get(0, (0, 0))[0])
    n_c, dim = got.get(1, (0, 0))
    return n_q, int(n_c), int(dim or 0)


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    query_id: str = "image",
    corpus_id: str = "image",
    features: str = "features",
    exclude_self: bool = False,
    carry: list[str] | None = None,
    block_rows: int = BLOCK_ROWS,
    query_group: str | None = None,
    corpus_group: str | None = None,
    k_col: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Exact k nearest corpus rows of every query row.

    Returns ``(query, rank, neighbor, distance, *carry)`` with min(k, corpus
    size) rows per query. ``exclude_self`` skips the corpus row with the
    query's own id; ``query_group``/``corpus_group`` skip every corpus row of
    the query's group (such as its own cross-validation fold). ``k_col`` gives
    each query its own k (at most ``k``). ``carry`` names corpus columns to copy
    to the output, such as the neighbour's class.

    A corpus of at most ``broadcast_bytes`` of vectors (counted before it is
    read) is broadcast to the tasks that hold the queries, so the queries
    are not shuffled; a larger one is joined block by block.
    """
    carry = carry or []
    carry_fields = [T.StructField(c, corpus.schema[c].dataType, True) for c in carry]
    schema = _pair_schema(carry_fields)
    q, c, groups = _sides(queries, corpus, query_id, corpus_id, features, carry, exclude_self, query_group, corpus_group, k_col)
    n_q, n_c, dim = _row_counts(q, c)
    if n_c == 0 or n_q == 0:
        return queries.sparkSession.createDataFrame([], schema)
    if n_c * max(dim, 1) * 8 <= broadcast_bytes:
        return _broadcast_top_k(q, c, k, groups, carry, schema, k_col is not None)
    q_blocks = max(1, math.ceil(n_q / block_rows))
    c_blocks = max(1, math.ceil(n_c / block_rows))
    # Both sides must group on keys of the same type, or equal keys hash apart.
    q = q.withColumn("_qb", F.pmod(F.xxhash64("query"), F.lit(q_blocks)).cast("bigint")).withColumn(
        "_cb", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(c_blocks - 1).cast("bigint")))
    )
    c = c.withColumn("_cb", F.pmod(F.xxhash64("neighbor"), F.lit(c_blocks)).cast("bigint")).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(q_blocks - 1).cast("bigint")))
    )
    pairs = (
        q.groupBy("_qb", "_cb")
        .cogroup(c.groupBy("_qb", "_cb"))
        .applyInPandas(_local_top_k(k, groups, carry, schema, k_col is not None), schema)
    )
    return pairs if c_blocks == 1 else _rerank(pairs, k)


def pairs_within_radius(
    vectors: DataFrame,
    radius2: float,
    key: str = "image",
    features: str = "features",
    forest: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(left, right, distance)``: all pairs of rows within squared distance ``radius2``, left < right.

    A blocked self-join: block pairs (a, b) with a <= b are compared by a NumPy
    kernel, so no pair is materialised unless it qualifies. With ``forest``
    each block pair only emits a spanning forest of its links, enough to find
    connected groups with fewer than two rows per input row and block.
    """
    schema = T.StructType(
        [
            T.StructField("left", T.StringType(), False),
            T.StructField("right", T.StringType(), False),
            T.StructField("distance", T.DoubleType(), False),
        ]
    )
    base = vectors.select(F.col(key).cast("string").alias("_id"), F.col(features).alias("_v"))
    blocks = max(1, math.ceil(base.count() / block_rows))
    own = base.withColumn("_b", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("bigint"))
    # Each row meets its own block and every later block as the left side ...
    left = own.withColumn("_other", F.explode(F.sequence(F.col("_b"), F.lit(blocks - 1).cast("bigint")))).select(
        F.col("_id").alias("_lid"), F.col("_v").alias("_lv"), F.col("_b").alias("_lb"), F.col("_other").alias("_rb")
    )
    # ... and its own block and every earlier block as the right side.
    right = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_b")))).select(
        F.col("_id").alias("_rid"), F.col("_v").alias("_rv"), F.col("_other").alias("_lb"), F.col("_b").alias("_rb")
    )

    def run(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return _empty_pairs(["left", "right", "distance"])
        a = stack_vectors(lpdf["_lv"].tolist())
        b = stack_vectors(rpdf["_rv"].tolist())
        a_ids = lpdf["_lid"].to_numpy(dtype=object)
        b_ids = rpdf["_rid"].to_numpy(dtype=object)
        i1, j1, d1 = pairs_within(a, a_ids, b, b_ids, radius2, forest)
        i2, j2, d2 = pairs_within(b, b_ids, a, a_ids, radius2, forest)
        lefts = np.concatenate([a_ids[i1], b_ids[i2]])
        rights = np.concatenate([b_ids[j1], a_ids[j2]])
        out = pd.DataFrame({"left": lefts, "right": rights, "distance": np.concatenate([d1, d2])})
        return out.drop_duplicates(["left", "right"])

    pairs = left.groupBy("_lb", "_rb").cogroup(right.groupBy("_lb", "_rb")).applyInPandas(run, schema)
    return pairs.dropDuplicates(["left", "right"])


def knn_join_partitioned(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    query_id: str = "image",
    corpus_id: str = "image",
    features: str = "features",
    cells: int | None = None,
    probes: int | None = None,
    seed: str = "pivots",
    exclude_self: bool = False,
    carry: list[str] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """About the k nearest corpus rows of every query, searching only nearby cells.

    Pivots are the corpus rows with the smallest seeded hash of their id, so
    the result is repeatable. Every corpus row joins the cell of its nearest
    pivot; every query visits its ``probes`` nearest cells (by default the share
    ``PROBE_SHARE`` of all cells), and more cells when
    those hold fewer than k rows, so each query gets min(k, corpus size) rows.
    Distances are exact; recall depends on ``cells`` and ``probes``; probing all
    cells gives the exact answer.
    """
    carry = carry or []
    carry_fields = [T.StructField(c, corpus.schema[c].dataType, True) for c in carry]
    schema = _pair_schema(carry_fields)
    q, c, groups = _sides(queries, corpus, query_id, corpus_id, features, carry, exclude_self, None, None, None)
    n_corpus = c.count()
    if n_corpus == 0:
        return corpus.sparkSession.createDataFrame([], schema)
    if cells is None:
        cells = max(1, int(round(math.sqrt(n_corpus / 4.0))))
    cells = min(cells, MAX_PIVOTS, max(1, n_corpus))
    pivot_rows = c.orderBy(seeded_hash(seed, "neighbor"), "neighbor").select("_cv").limit(cells).collect()
    pivots = stack_vectors([r[0] for r in pivot_rows])
    n_pivots = pivots.shape[0]
    if probes is None:
        probes = max(LEAST_PROBES, math.ceil(n_pivots * PROBE_SHARE))

    def to_cell(batches):
        for pdf in batches:
            x = stack_vectors(pdf["_cv"].tolist(), pivots.shape[1])
            best, _ = nearest_rows(x, pivots) if len(pdf) else (np.zeros(0, dtype=np.int32), None)
            yield pdf.assign(_cell=best.astype(np.int32))

    c_schema = T.StructType(list(c.schema.fields) + [T.StructField("_cell", T.IntegerType(), False)])
    c = c.mapInPandas(to_cell, c_schema)
    # Cell sizes: one row per pivot, a bound set by the pivot count.
    sizes_rows = c.groupBy("_cell").count().collect()
    sizes = np.zeros(n_pivots, dtype=np.int64)
    for r in sizes_rows:
        sizes[r[0]] = r[1]
    splits = np.maximum(1, np.ceil(sizes / block_rows)).astype(np.int64)
    need = k + (1 if exclude_self else 0)

    def visits(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Row number and cell of every visit that these queries make."""
        order = nearest_k_rows(stack_vectors(part["_qv"].tolist(), pivots.shape[1]), pivots, n_pivots)
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        rows, places = np.nonzero((np.arange(n_pivots) < probes) | (held < need))
        return rows, order[rows, places]

    def slices(batches):
        for pdf in batches:
            for start in range(0, len(pdf), QUERY_ROWS):
                yield pdf.iloc[start : start + QUERY_ROWS]

    def count_visits(batches):
        counts = np.zeros(n_pivots, dtype=np.int64)
        for part in slices(batches):
            counts += np.bincount(visits(part)[1], minlength=n_pivots)
        yield pd.DataFrame({"_cell": np.arange(n_pivots, dtype=np.int32), "visits": counts})

    # Again one row per pivot.
    counted = q.select("_qv").mapInPandas(count_visits, "_cell int, visits long").groupBy("_cell").agg(F.sum("visits"))
    shares = np.ones(n_pivots, dtype=np.int64)
    for cell, rows in counted.collect():
        shares[cell] = max(1, math.ceil(rows / block_rows))

    def to_probes(batches):
        for part in slices(batches):
            rows, cell = visits(part)
            copies = splits[cell]
            sub = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            rows, cell = np.repeat(rows, copies), np.repeat(cell, copies)
            for start in range(0, len(rows), OUTPUT_ROWS):
                some = slice(start, start + OUTPUT_ROWS)
                yield part.iloc[rows[some]].assign(_cell=cell[some].astype(np.int32), _sub=sub[some])

    q_schema = T.StructType(
        list(q.schema.fields)
        + [T.StructField("_cell", T.IntegerType(), False), T.StructField("_sub", T.LongType(), False)]
    )
    number = lambda counts: F.element_at(F.array(*[F.lit(int(n)) for n in counts]), F.col("_cell") + 1).cast("bigint")
    q = q.mapInPandas(to_probes, q_schema).withColumn("_qb", F.pmod(F.xxhash64("query"), number(shares)).cast("bigint"))
    c = c.withColumn("_sub", F.pmod(F.xxhash64("neighbor"), number(splits)).cast("bigint"))
    c = c.withColumn("_qb", F.explode(F.sequence(F.lit(0).cast("bigint"), number(shares) - 1)))
    keys = ["_cell", "_sub", "_qb"]
    pairs = q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInPandas(_local_top_k(k, groups, carry, schema), schema)
    return _rerank(pairs, k)


def vote(
    neighbors: DataFrame,
    k: int | None = None,
    neighbor_label: str = "neighbor_label",
    class_sizes: DataFrame | None = None,
) -> DataFrame:
    """``(query, prediction, votes)``: the class most common among a query's neighbours.

    Only neighbours with rank <= k count when k is given. Ties go to the class
    with more rows in ``class_sizes`` (``label``, ``size``) when it is given,
    then to the smaller class name.
    """
    rows = neighbors if k is None else neighbors.filter(F.col("rank") <= k)
    votes = rows.groupBy("query", F.col(neighbor_label).alias("prediction")).agg(F.count(F.lit(1)).alias("votes"))
    order = [F.col("votes").desc()]
    if class_sizes is not None:
        sizes = class_sizes.select(F.col("label").alias("prediction"), F.col("size").alias("_size"))
        votes = votes.join(sizes, "prediction", "left")
        order.append(F.coalesce(F.col("_size"), F.lit(0)).desc())
    order.append(F.col("prediction"))
    w = Window.partitionBy("query").orderBy(*order)
    return votes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "query", "prediction", "votes"
    )
