"""Packing documents into fixed windows by non-negative least squares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.llm.tokens import encoder_source

#: Length classes in a window, and tokens that a task packs at a time.
CLASSES = 256
BLOCK_TOKENS = 16_000_000

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def combinations(classes: int) -> np.ndarray:
    """All ways to fill a window of ``classes`` units with one to three lengths, as rows (0: unused), ascending."""
    found = [(0, 0, classes)]
    found += [(0, a, classes - a) for a in range(1, classes // 2 + 1)]
    found += [(a, b, classes - a - b) for a in range(1, classes // 3 + 1) for b in range(a, (classes - a) // 2 + 1)]
    return np.array(found)


def solve_counts(combos: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that bring the lengths used nearest to ``wanted`` (squared error).

    Active-set method: let the most helpful combination in, solve for those in use,
    and put out what would turn negative. Few combinations stay in use, so the
    counts are large enough to round. ``wanted[k]`` is the number of pieces of length k.
    """
    parts = np.arange(len(wanted))
    wanted = wanted.astype(float)
    wanted[0] = 0
    counts, used = np.zeros(len(combos)), []
    barred = np.zeros(len(combos), bool)
    matrix = np.zeros((len(wanted), 0))
    while len(used) < len(wanted):
        left = wanted - matrix @ counts[used]
        gain = left[combos].sum(axis=1)
        gain[used] = -np.inf
        gain[barred] = -np.inf
        best = int(gain.argmax())
        if gain[best] < 0.5:  # less than half a piece to win
            break
        used.append(best)
        matrix = np.column_stack([matrix, (combos[best][:, None] == parts).sum(axis=0) * (parts > 0)])
        while used:
            square = matrix.T @ matrix + 1e-9 * np.eye(len(used))
            answer = np.linalg.solve(square, matrix.T @ wanted)
            if answer.min() > 0:
                counts[used] = answer
                barred[:] = False
                break
            now = counts[used]
            low = answer <= 0
            step = (now[low] / (now[low] - answer[low])).min() if (now[low] > answer[low]).all() else 0.0
            now = np.maximum(now + step * (answer - now), 0)
            out = low & (now <= 1e-9)
            if not out.any():
                out = answer == answer.min()
            counts[used] = now
            for k in np.flatnonzero(out):
                counts[used[k]] = 0
                barred[used[k]] = True  # until another combination gets in
            used = [u for u, x in zip(used, out) if not x]
            matrix = matrix[:, ~out]
    return counts


def units(window: int) -> tuple[int, int]:
    """Tokens in a unit of length, and units in a window."""
    unit = max(1, window // CLASSES)
    return unit, window // unit


def plan(lengths: np.ndarray, window: int, combos: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length) for documents of these lengths.

    Full windows of a document stand alone. What is left of it falls into a length
    class, rounded up; combinations of classes that fill the window are repeated as
    often as the solved counts say and the pieces allow. ``combos`` lists them. Pieces left over are laid
    end to end, longest first, and cut where a window is full.
    """
    unit, classes = units(window)
    sequences = [
        [(doc, start, window)]
        for doc in np.flatnonzero(lengths >= window).tolist()
        for start in range(0, int(lengths[doc]) - window + 1, window)
    ]
    rest = lengths % window
    kind = np.where(rest > classes * unit, 0, -(-rest // unit))  # 0 also: too long for the classes
    waiting = [[] for _ in range(classes + 1)]
    for doc in np.flatnonzero(kind).tolist():
        waiting[kind[doc]].append(doc)
    counts = solve_counts(combos, np.array([len(w) for w in waiting]))
    piece = lambda doc: (doc, int(lengths[doc] - rest[doc]), int(rest[doc]))
    for c in np.argsort(-counts, kind="stable")[: int((counts > 0).sum())]:
        need = [int(k) for k in combos[c] if k]
        repeats = min(round(counts[c]), *(len(waiting[k]) // need.count(k) for k in need))
        sequences += [[piece(waiting[k].pop()) for k in need] for _ in range(repeats)]
    left = [doc for docs in reversed(waiting) for doc in docs]
    left += np.flatnonzero((rest > 0) & (kind == 0)).tolist()
    room = 0
    for doc, start, length in map(piece, left):
        while length:
            if not room:
                sequences.append([])
                room = window
            part = min(room, length)
            sequences[-1].append((doc, start, part))
            start, length, room = start + part, length - part, room - part
    return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    window: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Encode documents and pack them into sequences of at most ``window`` tokens.

    Returns one row per piece: its document, place and length there, the tokens of
    the whole document, ``sequence_id`` and ``offset`` in the sequence, and ``ids``
    as little-endian unsigned 32-bit integers. Sequences have no gaps; the padding
    at their end is left to the reader of the table.

    A task packs the documents it reads, in blocks of about ``block_tokens`` tokens,
    so nothing is shuffled and memory is bounded; each block leaves at most one
    sequence partly filled by more than rounding. A null text counts as empty and
    holds the end id alone; rows that share an id are packed each for itself.
    """
    encoder = encoder_source(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = encoder(), TaskContext.get().partitionId() << 32
        docs_here, texts, held = [], [], 0
        combos = combinations(units(window)[1])

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            lengths = np.array([len(t) // 4 for t in texts])
            rows = []
            for pieces in plan(lengths, window, combos):
                offset = 0
                for doc, start, length in pieces:
                    ids = texts[doc][4 * start : 4 * (start + length)]
                    rows.append((docs_here[doc], start, length, int(lengths[doc]), sequence, offset, ids))
                    offset += length
                sequence += 1
                if len(rows) >= 1000:
                    yield as_batch(rows)
                    rows = []
            if rows:
                yield as_batch(rows)
            docs_here.clear()
            texts.clear()
            held = 0

        for batch in batches:
            for doc, text in words.documents(batch):
                docs_here.append(doc)
                texts.append(text)
                held += len(text) // 4
                if held >= block_tokens:
                    yield from block()
        if texts:
            yield from block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
