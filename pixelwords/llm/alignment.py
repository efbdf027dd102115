"""Alignment of two tokenizers on the same texts.

Both cut the bytes of a text into tokens. Where both have a token end, the text falls
into groups; tokens of one group belong together. Groups come from merging the two
ascending lists of token ends. The merge is cut into pieces of equal work by binary
searches along the diagonals of the grid that the two lists span, so all pieces can
be merged side by side; a group that runs over a piece's end is joined up by counting
the common ends before each piece.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelwords.llm.memory import kept
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Names of the two vocabulary files.
LEFT, RIGHT = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Token ends that each piece of the merge takes.
PIECE = 64

#: Stretches of text whose tokens a worker remembers, and characters of text that are aligned together.
REMEMBERED = 1_000_000
TOGETHER = 1_000_000

#: New stretches that are given to the tokenizers at once; what they return is far larger than what is kept.
LEARNT = 10_000

#: Characters of text whose links are counted together; a longer text is a block of its own.
BLOCK_CHARS = 8_000_000

#: Pairs in a group from which its repeated ids are counted first instead of listing every pair.
LARGE_GROUP = 4096


def byte_symbols() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Printable Latin-1 characters stand for themselves; all other bytes, in ascending
    order, have the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers with a memory of the stretches of text that they have cut already.

    Neither tokenizer has a token that goes on over a space between two words, so a text
    is cut into stretches, each with the space before it, and the tokens of a text are those of
    its stretches in turn.
    """

    def __init__(self, left: str, right: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        self.left = Tokenizer.from_str(left)
        self.left.encode_special_tokens = True  # their strings in a text are ordinary text
        self.right = sentencepiece.SentencePieceProcessor(model_proto=right)
        symbols, names = byte_symbols(), self.left.get_vocab()
        self.bytes_left = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.bytes_left[i] = bytes(symbols[c] for c in name) if all(c in symbols for c in name) else name.encode()
        self.bytes_right = []
        for i in range(self.right.get_piece_size()):
            piece = self.right.id_to_piece(i)
            byte = self.right.is_byte(i)
            self.bytes_right.append(bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode())
        # Pieces of the digest's text: every id with what can follow it.
        self.marks = [b"%d%b" % (i, end) for end in (b",", b"|") for i in range(len(self.bytes_left))]
        self.marks += [b"%d%b" % (i, end) for end in (b",", b";") for i in range(len(self.bytes_right))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes, self.same = np.zeros(0, np.int64), np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.ends = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.starts = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def learn(self, new: list[str]) -> None:
        """Cut stretches that were not seen before; each begins with a space."""
        parts = [self._cut_new(new[first : first + LEARNT]) for first in range(0, len(new), LEARNT)]
        sizes, same, *sides = zip(*parts)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.sizes, self.same = np.concatenate([self.sizes, *sizes]), np.concatenate([self.same, *same])
        for side in (0, 1):
            ids, ends, counts = (np.concatenate(c) for c in zip(*sides[side]))
            self.ids[side] = np.concatenate([self.ids[side], ids])
            self.ends[side] = np.concatenate([self.ends[side], ends])
            self.starts[side] = np.concatenate([self.starts[side], self.starts[side][-1] + np.cumsum(counts)])

    def _cut_new(self, new: list[str]) -> tuple:
        """Size of each stretch, whether both sides give it back, and per side ids, ends and number of its tokens."""
        found = [
            [e.ids for e in self.left.encode_batch_fast(new, add_special_tokens=False)],
            self.right.encode([s[1:] for s in new], num_threads=1),  # it adds the space
        ]
        data = [s.encode("utf-8", "replace") for s in new]
        same, sides = np.ones(len(new), bool), []
        for side, table in ((0, self.bytes_left), (1, self.bytes_right)):
            ends = []
            for k, ids in enumerate(found[side]):
                parts, at = [table[i] for i in ids], 0
                same[k] &= b"".join(parts) == data[k]
                for part in parts:
                    at += len(part)
                    ends.append(at)
            ids = np.array([i for ids in found[side] for i in ids], np.int32)
            sides.append((ids, np.array(ends, np.int32), np.array([len(ids) for ids in found[side]], np.int64)))
        return np.array([len(d) for d in data], np.int64), same, *sides

    def cut(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids, ends (in bytes, over all texts) and text of each token on the left, then the same on the right.

        A text that one of the two does not give back byte for byte has no tokens.
        """
        split = [stretches(t) if t else [] for t in texts]
        known = self.known
        try:
            found = [known[s] for part in split for s in part]
        except KeyError:
            if len(known) > REMEMBERED:
                self.forget()
                known = self.known
            new = list(dict.fromkeys(s for part in split for s in part if s not in known))
            self.learn(new)
            found = [known[s] for part in split for s in part]
        found = np.array(found, np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(part) for part in split])
        broken = np.zeros(len(texts), bool)
        broken[owner[~self.same[found]]] = True
        found, owner = found[~broken[owner]], owner[~broken[owner]]
        before = np.cumsum(self.sizes[found]) - self.sizes[found]
        result = []
        for side in (0, 1):
            first = self.starts[side][found]
            counts = self.starts[side][found + 1] - first
            places = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
            result += [self.ids[side][places], self.ends[side][places] + np.repeat(before, counts), np.repeat(owner, counts)]
        return tuple(result)


def stretches(text: str) -> list[str]:
    """A text cut before every single space that a visible character follows, with a space in front."""
    words = text.split(" ")
    if not any(not w or w[0].isspace() for w in words):
        return [" " + w for w in words]
    found, before = [], None
    for word in words:
        if found and (not word or word[0].isspace() or not before):
            found[-1] += " " + word
        else:
            found.append(" " + word)
        before = word
    return found


def merge_groups(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token on both sides, from their ends in ascending order.

    Both lists end at the same place. Of equal ends, that of ``a`` is merged first.
    """
    diagonals = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():  # how many of the first d ends are from a
        middle = (low + high) // 2
        taken = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(taken | (low >= high), high, middle)
    i, j = low, diagonals - low
    cuts = np.zeros(len(diagonals), np.int64)
    group_a, group_b = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64)
    far = max(a[-1:].max(initial=0), b[-1:].max(initial=0)) + 1
    ends_a, ends_b = np.append(a, far), np.append(b, far)
    steps = []
    for _ in range(piece):  # one step of every piece at a time
        left = (ends_a[i] <= ends_b[j]) & (i < len(a))
        right = ~left & (j < len(b))
        steps.append((np.where(left, i, len(a)), np.where(right, j, len(b)), cuts))
        # Both sides end here once b's end is merged after an equal one of a, be it by the piece before.
        cuts = cuts + (right & (i > 0) & (ends_a[i - 1] == ends_b[j]))
        i, j = i + left, j + right
    before = np.cumsum(cuts) - cuts
    for at_a, at_b, group in steps:
        group_a[at_a] = group + before
        group_b[at_b] = group + before
    return group_a[:-1], group_b[:-1]


def link_counts(ids_a, ids_b, groups_a, groups_b, owners: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Text, pair (``a * width + b``) and number of links of all pairs of ids that share a group, once per text."""
    n = len(owners)
    in_a, in_b = np.bincount(groups_a, minlength=n), np.bincount(groups_b, minlength=n)
    first_b = np.cumsum(in_b) - in_b
    large = in_a * in_b > LARGE_GROUP
    plain = np.flatnonzero(~large[groups_a])
    counts = in_b[groups_a[plain]]
    a = np.repeat(plain, counts)
    b = np.arange(len(a)) + np.repeat(first_b[groups_a[plain]] - (np.cumsum(counts) - counts), counts)
    keys = [owners[groups_a[a]] << 32 | ids_a[a].astype(np.int64) * width + ids_b[b]]
    weights = [np.ones(len(a), np.int64)]
    first_a = np.cumsum(in_a) - in_a
    for g in np.flatnonzero(large).tolist():
        x, n_x = np.unique(ids_a[first_a[g] : first_a[g] + in_a[g]], return_counts=True)
        y, n_y = np.unique(ids_b[first_b[g] : first_b[g] + in_b[g]], return_counts=True)
        keys.append((owners[g] << 32 | x.astype(np.int64)[:, None] * width + y).ravel())
        weights.append((n_x[:, None] * n_y).ravel())
    if len(keys) == 1:
        found, counts = np.unique(keys[0], return_counts=True)
    else:
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.zeros(len(found), np.int64)
        np.add.at(counts, place, np.concatenate(weights))
    return found >> 32, found & 0xFFFFFFFF, counts


def align(pair: TokenPair, texts: list[str]) -> tuple[list[tuple], tuple[np.ndarray, ...]]:
    """Per text: tokens on both sides, groups, links and the groups' digest; and the links as counted pairs of ids."""
    ids_a, ends_a, text_a, ids_b, ends_b, text_b = pair.cut(texts)
    width = len(pair.bytes_right)
    if not len(ids_a):
        none = np.zeros(0, np.int64)
        return [(0, 0, 0, 0, "")] * len(texts), (none, none, none)
    groups_a, groups_b = merge_groups(ends_a, ends_b)
    n = int(groups_a[-1]) + 1
    owners = np.zeros(n, np.int64)
    owners[groups_a] = text_a
    in_a, in_b = np.bincount(groups_a, minlength=n), np.bincount(groups_b, minlength=n)
    # A group's tokens on the left, then those on the right, each with the mark that follows it.
    marks = np.zeros(len(ids_a) + len(ids_b), np.int64)
    last_a, last_b = np.append(groups_a[1:] != groups_a[:-1], True), np.append(groups_b[1:] != groups_b[:-1], True)
    marks[np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[groups_a]] = ids_a + last_a * len(pair.bytes_left)
    offset = 2 * len(pair.bytes_left)
    marks[np.arange(len(ids_b)) + np.cumsum(in_a)[groups_b]] = offset + ids_b + last_b * width
    count = lambda owner, weights=None: np.bincount(owner, weights, len(texts)).astype(np.int64).tolist()
    n_a, n_b, n_groups = count(text_a), count(text_b), count(owners)
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, owners, in_a * in_b)
    rows, at = [], 0
    for a, b, groups, links in zip(n_a, n_b, n_groups, n_links.tolist()):
        text = b"".join([pair.marks[m] for m in marks[at : at + a + b].tolist()])[:-1]
        rows.append((a, b, groups, links, hashlib.sha256(text).hexdigest() if a else ""))
        at += a + b
    return rows, link_counts(ids_a, ids_b, groups_a, groups_b, owners, width)


BLOCK = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs array<long>, documents array<int>, kinds array<int>, places array<int>, times array<int>"
)


def align_tokenizers(docs: DataFrame, left: str, right: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabulary files correspond in every document.

    ``left`` is a byte-level file of the ``tokenizers`` library, ``right`` a SentencePiece
    model that adds a space in front; so the text with a space in front is what both cut.
    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that share
    a group), ``n_best`` (links whose two ids are linked in as many documents as the left id
    is with any), ``count_sum`` (those numbers of documents, over all links) and
    ``groups_sha256``. Null and empty texts, and texts that a tokenizer doesn't give back
    unchanged, have no tokens, zeros and an empty digest. Rows that share an id are
    documents of their own.

    A task aligns its documents in blocks. Of a block only the distinct pairs of ids
    are shuffled, to be counted over all blocks and sent back.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    with open(left, encoding="utf-8") as one, open(right, "rb") as two:
        shared = spark.sparkContext.broadcast((one.read(), two.read()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, key = kept("token pairs"), hash(shared.value)
        if key not in memory:
            memory.clear()
            memory[key] = TokenPair(*shared.value)
        pair, number = memory[key], TaskContext.get().partitionId() << 32
        ids, rows, links, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal number
            kinds, pairs, times = (np.concatenate(c) for c in zip(*links))
            links.clear()
            found, place, documents = np.unique(pairs, return_inverse=True, return_counts=True)
            columns = [[number], [list(ids)], *([list(c)] for c in zip(*rows))]
            columns += [[found], [documents], [kinds], [place], [times]]
            number += 1
            types = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 4]
            names = [c.split()[0] for c in BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def together(part: list[tuple]) -> None:
            found, (owner, pairs, times) = align(pair, [t for _, t in part])
            # Links come in order of their texts, so a number for each text says whose they are.
            kinds = np.bincount(owner, minlength=len(part)).astype(np.int32)
            links.append((kinds, pairs.astype(np.uint32), np.minimum(times, 2**31 - 1).astype(np.int32)))
            ids.extend(i for i, _ in part)
            rows.extend(found)

        for batch in batches:
            part, size = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                part.append((doc, text))
                size += len(text)
                if size >= TOGETHER:
                    together(part)
                    held, part, size = held + size, [], 0
                    if held >= BLOCK_CHARS:
                        yield block()
                        ids, rows, links, held = [], [], [], 0
            if part:
                together(part)
                held += size
        if ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = save_stage(rows.mapInArrow(scan, BLOCK), f"{folder}/blocks")

    pairs = blocks.select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    pairs = pairs.select("block", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    # A pair has one row for each block it occurs in.
    counts = save_stage(pairs.groupBy("pair").agg(F.sum("documents").alias("count")), f"{folder}/counts")
    width = F.lit(_pieces(right))
    best = counts.groupBy(F.floor(F.col("pair") / width).alias("id")).agg(F.max("count").alias("best"))
    # One row for each id of the left vocabulary at most.
    counts = counts.withColumn("id", F.floor(F.col("pair") / width)).join(F.broadcast(best), "id")
    counts = counts.select("pair", (F.col("count") * 2 + (F.col("count") == F.col("best")).cast("long")).alias("code"))
    known = pairs.select(F.col("block").alias("of_block"), "pair").join(counts, "pair")

    def finish(block: pa.Table, known: pa.Table) -> pa.Table:
        numbers = ["n_a", "n_b", "n_groups", "n_links"]
        row = {name: block[name].combine_chunks().flatten() for name in block.column_names if name != "block"}
        n = len(row["doc_id"])
        sums = np.zeros((2, n), np.int64)
        codes = known["code"].to_numpy()[np.argsort(known["pair"].to_numpy())][row["places"].to_numpy()]
        times = row["times"].to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(n), row["kinds"].to_numpy())
        np.add.at(sums[0], owner, times * (codes & 1))
        np.add.at(sums[1], owner, times * (codes >> 1))
        columns = [row["doc_id"], *(row[c] for c in numbers), *map(pa.array, sums), row["groups_sha256"]]
        return pa.Table.from_arrays(columns, ["doc_id", *numbers, "n_best", "count_sum", "groups_sha256"])

    # Blocks and their pairs meet sorted, one block at a time, so a task's memory stays that of a single block.
    columns = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "kinds", "places", "times"]
    return blocks.select(*columns).groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        finish,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def _pieces(path: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()
