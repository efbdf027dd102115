"""Phrase mining: word sequences that occur together more often than their parts do alone.

The first pass finds candidates in bounded memory. Sequences are dealt by hash to
partitions, and each partition keeps a Misra-Gries summary: a table of counters of
fixed capacity from which, when it overflows, the same amount is taken off every
counter. With more counters than the partition's mass divided by the least count,
no sequence that occurs so often can be lost. The second pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelwords.llm.memory import word_hashes
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import save_stage

#: Words in the longest phrase, occurrences that a phrase needs, and phrases reported per language.
LONGEST = 4
LEAST = 30
TOP = 2000

#: A phrase is dropped when a longer one around it has this share of its occurrences, in percent.
COVERED = 80

#: Bits of the table that tells survivors from the rest in the second pass (16 MB, whatever the input).
#: Sequences that share a bit with a survivor are counted too and dropped by their count.
FILTER_BITS = 27

#: Characters of text for each hash partition, and words that a task looks at together.
PARTITION_CHARS = 4_000_000
TOGETHER = 1_000_000

#: Ends of pieces; a line feed stands for all of them.
ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with all bits depending on all others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Texts of about ``TOGETHER`` words at a time: languages, language of each word, words, their hashes, and piece of each."""
    langs, words, held = [], [], 0

    def block():
        flat = [w for text in words for w in text]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        hashes = word_hashes(flat)
        end, gap = word_hashes([b"\n", b""])
        pieces = np.cumsum(hashes == end) + owner  # never the same for two texts, since each one ends with a line feed
        real = np.flatnonzero((hashes != end) & (hashes != gap))
        names = sorted(set(langs))
        numbers = np.array([names.index(x) for x in langs])
        return names, numbers[owner[real]], [flat[i] for i in real.tolist()], hashes[real], pieces[real]

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = (text.as_py() or "").encode("utf-8", "replace").lower().translate(ENDS) + b"\n"
            words.append(text.replace(b"\n", b" \n ").split(b" "))
            langs.append(lang)
            held += len(words[-1])
            if held >= TOGETHER:
                yield block()
                langs, words, held = [], [], 0
    if words:
        yield block()


def sequences(block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length: the length, the place of the first word, and a 64-bit code of language and words, for all sequences within pieces."""
    names, langs, _, hashes, pieces = block
    codes = mixed(np.array([xxhash.xxh64_intdigest(n.encode(), 1) for n in names] or [0], np.uint64)[langs])
    starts = np.arange(len(hashes))
    for length in range(1, LONGEST + 1):
        if length > 1:
            inside = pieces[: len(pieces) - length + 1] == pieces[length - 1 :] if len(pieces) >= length else np.zeros(0, bool)
            keep = inside[starts[starts < len(inside)]]
            starts, codes = starts[: len(keep)][keep], codes[: len(keep)][keep]
        codes = mixed(codes * FACTOR + hashes[starts + length - 1])
        yield length, starts, codes


def summarise(codes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A Misra-Gries summary of counted codes: at most ``capacity`` of them, and what was taken off every count."""
    codes, place = np.unique(codes, return_inverse=True)
    counts = np.bincount(place, counts, len(codes)).astype(np.int64)
    if len(codes) <= capacity:
        return codes, counts, 0
    off = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    stay = counts > off
    return codes[stay], counts[stay] - off, off


def survivors(docs: DataFrame, least: int, partitions: int) -> np.ndarray:
    """A table of bits with the bit of every sequence that occurs ``least`` times set."""
    shift = np.uint64(64 - partitions.bit_length() + 1)
    width = (1 << FILTER_BITS) // partitions

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = np.sort(np.concatenate([codes for _, _, codes in sequences(block)]))
            new = np.flatnonzero(np.diff(found, prepend=~found[:1]))
            codes, counts = found[new], np.diff(new, append=len(found))
            parts = (codes >> shift).astype(np.int64)
            edges = np.searchsorted(parts, np.arange(partitions + 1))
            low = codes.astype(np.uint32)  # the upper bits name the partition; equal lower bits only add survivors
            rows = []
            for part, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                if a == b:
                    continue
                once = counts[a:b] == 1
                more = counts[a:b][~once].astype(np.uint32)
                rows.append((part, int(counts[a:b].sum()), None, None, None))
                rows.append((part, None, low[a:b][once].tobytes(), low[a:b][~once].tobytes(), more.tobytes()))
            if not rows:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])],
                ["part", "mass", "once", "more", "counts"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, mass, taken, waiting, held = None, 0, 0, [], 0

        def shrink() -> None:
            nonlocal waiting, taken, held
            codes, counts = (np.concatenate(c) for c in zip(*waiting))
            codes, counts, off = summarise(codes, counts, mass // least + 1)
            waiting, taken, held = [(codes, counts)], taken + off, len(codes)

        def finish() -> pa.RecordBatch:
            shrink()
            codes, counts = waiting[0]
            bits = np.zeros(width, bool)
            bits[codes[counts + taken >= least] % np.uint32(width)] = True
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["part", "bits"])

        for batch in batches:
            for part, size, once, more, counts in zip(*(batch[c] for c in ("part", "mass", "once", "more", "counts"))):
                if part.as_py() != now:
                    if now is not None:
                        yield finish()
                    now, mass, taken, waiting, held = part.as_py(), 0, 0, [], 0
                if size.is_valid:  # all masses of a partition come before its codes
                    mass += size.as_py()
                    continue
                once, more, counts = (np.frombuffer(x.as_py(), np.uint32) for x in (once, more, counts))
                waiting.append((np.concatenate([once, more]), np.concatenate([np.ones(len(once), np.uint32), counts])))
                held += len(once) + len(more)
                if held > 4 * (mass // least) + 500_000:
                    shrink()
        if now is not None:
            yield finish()

    dealt = docs.mapInArrow(deal, "part int, mass long, once binary, more binary, counts binary")
    dealt = dealt.repartition(partitions, "part").sortWithinPartitions("part", F.col("mass").isNull())
    table = np.zeros((partitions, width // 8), np.uint8)
    for row in dealt.mapInArrow(merge, "part int, bits binary").toLocalIterator():  # 16 MB in all
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table


def count_sequences(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all sequences whose bit is set, and ``words`` 0 for all words of a language."""
    partitions, width = len(table), table.shape[1] * 8
    shift = np.uint64(64 - partitions.bit_length() + 1)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = shared.value.ravel()
        for block in blocks(batches):
            names, langs, words, _, _ = block
            totals = np.bincount(langs, minlength=len(names)).tolist()
            columns = [list(names), [b""] * len(names), [0] * len(names), totals]
            for length, starts, codes in sequences(block):
                bit = (codes >> shift).astype(np.int64) * width + codes.astype(np.uint32) % np.uint32(width)
                stay = flat[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0
                _, first, counts = np.unique(codes[stay], return_index=True, return_counts=True)
                places = starts[stay][first].tolist()
                columns[0] += [names[k] for k in langs[places].tolist()]
                columns[1] += [b" ".join(words[i : i + length]) for i in places]
                columns[2] += [length] * len(places)
                columns[3] += counts.tolist()
            for i in range(0, len(columns[0]), 50_000):
                part = [c[i : i + 50_000] for c in columns]
                types = [pa.string(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(part, types)], ["lang", "phrase", "words", "count"]
                )

    counted = docs.mapInArrow(count, "lang string, phrase binary, words int, count long")
    counted = counted.select("lang", F.decode("phrase", "UTF-8").alias("phrase"), "words", "count")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to ``LONGEST`` words within a piece of text between punctuation
    marks or line ends, and occurs ``a >= least`` times. Cut in two, its parts occur
    ``l`` and ``r`` times; the score, two million times a / (l + r) rounded down, is
    that of the worst cut. ``n`` is the number of words in the language. A phrase inside
    a longer one that has ``COVERED`` percent of its occurrences is dropped. Ties go to
    the more frequent phrase, then to the one that comes first in byte order.

    Letters A-Z count as lower case; a null language is "und", a null text is empty. A
    language without phrases has no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    lang, text = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.col(text_col).cast("string")
    docs = docs.select(lang.alias("lang"), text.alias("text"))
    chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    partitions = min(1 << 16, max(16, 1 << (chars // PARTITION_CHARS).bit_length()))
    counts = count_sequences(docs, survivors(docs, least, partitions))
    counts = save_stage(counts.filter(f"count >= {int(least)} or words = 0"), f"{folder}/counts")
    totals = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    known = counts.filter("words > 0")

    parts = F.split("phrase", " ", -1)
    word = lambda first, length: F.array_join(F.slice("parts", first, length), " ")
    longer = known.filter("words > 1").withColumn("parts", parts)
    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.select("lang", "phrase", "words", F.col("count").alias("a"), "k", word(F.lit(1), F.col("k")).alias("left"), word(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    half = lambda name, value: known.select("lang", F.col("phrase").alias(name), F.col("count").alias(value))
    cuts = cuts.join(half("left", "l"), ["lang", "left"]).join(half("right", "r"), ["lang", "right"])
    # Decimals, since the product may pass 64 bits; the score itself is at most a million.
    cuts = cuts.withColumn("score", F.expr("cast(cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r) as long)"))
    worst = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.filter("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("first", F.explode(F.expr("sequence(1, words - length + 1)")))
    inner = inner.groupBy("lang", word(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("count").alias("around"))
    found = worst.join(inner, ["lang", "phrase"], "left")
    covered = F.expr(f"cast(around as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {COVERED}")
    found = found.filter(F.col("around").isNull() | ~covered)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(F.broadcast(totals), "lang")
    return found.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
