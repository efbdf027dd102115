"""Token files with directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of the ids that need one, and so on.
A bitmap per level says which ids continue on the next level, and a directory of
running counts over the bitmap turns "the i-th id of this level" into its place
on the next level. So any id is read with one step per level, without decoding
what stands before it, and frequent small ids take one byte.

A file is a row of blocks; a block holds whole documents in ascending order:

    b"DAC1", documents u64, levels u64
    document ids i64 each, then one byte each (1: the id is null)
    first token of each document u64 each, then the number of tokens u64
    per level: ids u64, chunks u8 each, bitmap (lowest bit first, padded to
    whole words of 64 bits), running counts u64 before each word

All numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelwords.llm.files import open_new, open_old
from pixelwords.llm.tokens import encoder_source
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

MAGIC = b"DAC1"

#: A block is closed once it holds this many tokens; a longer document has a block of its own.
BLOCK_TOKENS = 2_000_000


class Codes:
    """The levels of one block."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def build(cls, ids: np.ndarray) -> Codes:
        levels, rest = [], ids.astype(np.uint32)
        while True:
            more = rest > 255
            bits = np.zeros(-(-len(rest) // 64) * 8, np.uint8)
            packed = np.packbits(more, bitorder="little")
            bits[: len(packed)] = packed
            words = bits.view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.uint64) - np.bitwise_count(words)
            levels.append(((rest & 255).astype(np.uint8), words, before.astype("<u8")))
            if not more.any():
                return cls(levels)
            rest = rest[more] >> 8

    def get(self, i: int) -> int:
        """The i-th id."""
        value = 0
        for k, (chunks, words, before) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            word, bit = int(words[i >> 6]), i & 63
            if not word >> bit & 1:
                break
            i = int(before[i >> 6]) + (word & (1 << bit) - 1).bit_count()
        return value

    def _rank(self, level: int, i: int) -> int:
        """How many of the first i ids of a level continue on the next one."""
        _, words, before = self.levels[level]
        if i >> 6 == len(words):
            return int(before[-1]) + int(words[-1]).bit_count() if len(words) else 0
        return int(before[i >> 6]) + (int(words[i >> 6]) & (1 << (i & 63)) - 1).bit_count()

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only their own chunks are read."""
        values = np.zeros(end - start, "<u4")
        here = np.arange(end - start)
        for k, (chunks, words, _) in enumerate(self.levels):
            values[here] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * k)
            if k + 1 == len(self.levels):
                break
            part = np.unpackbits(words[start >> 6 : (end + 63) >> 6].view(np.uint8), bitorder="little")
            here = here[part[start & 63 :][: end - start].astype(bool)]
            if not len(here):
                break
            start, end = self._rank(k, start), self._rank(k, end)
        return values


def write_block(out, doc_ids: list[int | None], texts: list[bytes]) -> tuple[int, int]:
    """Append a block to a stream; returns its bytes and tokens. ``texts``: ids as unsigned 32-bit integers."""
    ends = np.cumsum([0] + [len(t) // 4 for t in texts]).astype("<u8")
    codes = Codes.build(np.frombuffer(b"".join(texts), "<u4"))
    parts = [
        MAGIC,
        np.array([len(doc_ids), len(codes.levels)], "<u8"),
        np.array([d or 0 for d in doc_ids], "<i8"),
        np.array([d is None for d in doc_ids], np.uint8),
        ends,
    ]
    for chunks, words, before in codes.levels:
        parts += [np.array([len(chunks)], "<u8"), chunks, words, before]
    data = b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)
    out.write(data)
    return len(data), int(ends[-1])


def read_block(data: bytes) -> tuple[list[int | None], np.ndarray, Codes]:
    """The document ids, the first token of each document (and the end of the last), and the codes."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of directly addressable codes")
    at = 4

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    documents, depth = (int(x) for x in take("<u8", 2))
    ids, null = take("<i8", documents), take("u1", documents)
    starts, levels = take("<u8", documents + 1), []
    for _ in range(depth):
        n = int(take("<u8", 1)[0])
        levels.append((take("u1", n), take("<u8", -(-n // 64)), take("<u8", -(-n // 64))))
    return [None if x else int(d) for d, x in zip(ids, null)], starts, Codes(levels)


BLOCKS = "path string, part int, block int, at long, bytes long, documents long, tokens long"


def write_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Encode every document and write the ids to token files in ascending order of ``id_col``.

    Returns the saved table of blocks: file, place in it, documents, tokens, and
    ``start``, the number of tokens in all blocks before. Null ids come first; rows
    that share an id follow each other in the order of a hash of their texts; a
    null text counts as empty and holds the end id alone. No documents: no blocks.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-codes")
    encoder = encoder_source(spark, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words, out, at, block = TaskContext.get().partitionId(), encoder(), None, 0, 0
        ids, texts, held = [], [], 0

        def row() -> pa.RecordBatch:
            nonlocal at, block, held
            size, tokens = write_block(out, ids, texts)
            found = [path, part, block, at, size, len(ids), tokens]
            at, block, held = at + size, block + 1, 0
            ids.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(found, types)], [c.split()[0] for c in BLOCKS.split(", ")]
            )

        types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for doc, text in words.documents(batch):
                if out is None:
                    path, out = open_new(f"{folder}/files", ".dac")
                ids.append(doc)
                texts.append(text)
                held += len(text) // 4
                if held >= block_tokens:
                    yield row()
        if ids:
            yield row()
        if out is not None:
            out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    order = ["id", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = save_stage(rows.mapInArrow(write, BLOCKS), f"{folder}/blocks")
    # One row per task: the running total over tasks is small however many tokens there are.
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("_tokens"))
    before = F.sum("_tokens").over(Window.orderBy("part")) - F.col("_tokens")
    parts = parts.select("part", before.alias("_before"))
    inside = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    return blocks.withColumn("_inside", inside).join(parts, "part").select(
        *blocks.columns, (F.col("_before") + F.col("_inside")).alias("start")
    )


def read_tokens(blocks: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_old(row["path"]) as file:
                    file.seek(row["at"])
                    ids, starts, codes = read_block(file.read(row["bytes"]))
                for i in range(0, len(ids), 2000):
                    edge = starts[i : i + 2001].astype(np.int64)
                    texts = [codes.slice(a, b).tobytes() for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[i : i + 2000], pa.int64()),
                            pa.array(edge[:-1] + row["start"]),
                            pa.array(np.diff(edge)),
                            pa.array(texts, pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    # A given number of partitions stays as it is: the table is tiny, but the blocks it names are not.
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = blocks.select("path", "at", "bytes", "start").repartition(tasks, "path", "at")
    return places.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
