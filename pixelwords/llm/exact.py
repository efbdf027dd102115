"""Exact duplicates by sorting texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Leading characters of a text that the splitters see; texts that share them are told apart by their digests.
LEAD = 32

#: Rows of one text that are counted together: no key of a later join has more.
STRETCH = 50_000


def normalised(text: str | Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())


def sort_by_content(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Sort all rows by content, mark where the text changes, and save the result.

    Columns: ``id``, ``digest`` (SHA-256 of the normalised text), ``stretch`` and
    ``last`` (the row is the last of its text in its partition), and with ``carry``
    the whole row as ``row``.

    Rows are range-partitioned by the first characters, the digest and the id,
    with splitters that Spark samples, and sorted the same way inside each
    partition, spilling to disk as needed. Equal texts end up next to each other,
    largest id last, and each row is compared in full with the one before. One text
    may run over several partitions, since the id is part of the key. ``stretch``
    numbers runs of equal rows, cut at ``STRETCH`` rows.
    """
    inner = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("digest", T.StringType()),
            T.StructField("stretch", T.LongType()),
            T.StructField("last", T.BooleanType()),
        ]
    )
    if carry:
        inner.add("row", docs.select(F.struct("*").alias("row")).schema["row"].dataType)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, length, before = (TaskContext.get().partitionId() << 32) - 1, 0, None
        held = None  # the last row so far, which is out once the next text is known

        def out(batch: pa.RecordBatch, stretch: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
            columns = [batch["id"], batch["digest"], pa.array(stretch), pa.array(last)]
            names = ["id", "digest", "stretch", "last"]
            if carry:
                columns, names = [*columns, batch["row"]], [*names, "row"]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            if not batch.num_rows:
                continue
            text = batch["text"]
            new = np.ones(batch.num_rows, bool)
            new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
            new[0] = text[0].as_py() != before
            stretch = np.empty(batch.num_rows, np.int64)
            starts = np.flatnonzero(new)
            for a, b in zip([0, *starts.tolist()], [*starts.tolist(), batch.num_rows]):
                # [a, b): rows of one text; the first range goes on with the text before.
                if a == b:
                    continue
                if new[a]:
                    number, length = number + 1, 0
                places = length + np.arange(b - a)
                stretch[a:b] = number + places // STRETCH
                number, length = int(stretch[b - 1]), int(places[-1]) % STRETCH + 1
                if length == STRETCH:
                    number, length = number + 1, 0
            if held is not None:
                yield out(*held, np.array([new[0]]))
            if batch.num_rows > 1:
                yield out(batch.slice(0, batch.num_rows - 1), stretch[:-1], new[1:])
            held = batch.slice(batch.num_rows - 1), stretch[-1:]
            before = text[batch.num_rows - 1].as_py()
        if held is not None:
            yield out(*held, np.array([True]))

    text = normalised(text_col)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.substring(text, 1, LEAD).alias("lead"),
        F.sha2(text, 256).alias("digest"),
        F.col(text_col).alias("text"),
        *([F.struct("*").alias("row")] if carry else []),
    )
    if carry:
        rows = rows.drop("text")
    key = ["lead", "digest", "id"]
    rows = rows.repartitionByRange(*key).sortWithinPartitions(*key)
    text = normalised(F.col("row").getField(text_col) if carry else F.col("text"))
    rows = rows.select("id", "digest", text.alias("text"), *(["row"] if carry else []))
    return save_stage(rows.mapInArrow(mark, inner), f"{new_run_dir(docs.sparkSession, 'content-sort')}/rows")


def groups_of(rows: DataFrame) -> DataFrame:
    """Per stretch of :func:`sort_by_content`: ``keep_id`` and ``group_size`` of its text.

    Stretches are counted first. A text has several only where it is long in rows or
    runs over the end of a partition, so the second count is over few rows for a key.
    """
    parts = rows.groupBy("stretch", "digest").agg(F.max("id").alias("_id"), F.count(F.lit(1)).alias("_rows"))
    whole = parts.groupBy("digest").agg(F.max("_id").alias("keep_id"), F.sum("_rows").alias("group_size"))
    return parts.select("stretch", "digest").join(whole, "digest").drop("digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the group of equal texts it belongs to.

    ``doc_id``, ``keep_id`` (largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when identical after lower-casing A-Z; null and
    empty texts are one group. Rows that repeat the kept id with the same text are all
    marked as kept (see :func:`drop_exact_duplicates` for one row of each text); in a
    group without any id, ``keep_id`` is null and its rows are marked as kept.
    """
    rows = sort_by_content(docs, id_col, text_col)
    return rows.join(groups_of(rows), "stretch").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeats: exactly one row of each text stays, with the largest id.

    All columns are kept as they are. Of rows that also share the id, any one stays.
    """
    rows = sort_by_content(docs, id_col, text_col, carry=True)
    ends = rows.filter("last").select("digest", "stretch")
    # A text that runs over the end of a partition has a last row in each; only the very last one stays.
    over = ends.groupBy("digest").agg(F.max("stretch").alias("stretch"), F.count(F.lit(1)).alias("_n"))
    over = over.filter("_n > 1").select("digest", F.col("stretch").alias("_final"))
    kept = rows.filter("last").join(over, "digest", "left")
    return kept.filter(F.col("_final").isNull() | (F.col("_final") == F.col("stretch"))).select("row.*")
