"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from pixelwords.llm.memory import kept

#: Name of the vocabulary file (lower-case BPE with word ends) and the id that ends a document.
VOCABULARY = "word_bpe_49k.json"
END_ID = 2

#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 600_000

#: Documents whose new words are looked up together.
TOGETHER = 500


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    For lower-casing tokenizers that drop white space and take a run of letters as
    one piece, the ids of a text are those of its words in turn. Splitting happens
    at plain spaces and line feeds only; any other white space stays inside a word
    for the library. Words of plain letters, which are most new words, skip the
    library's text clean-up and are encoded together in one call.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        # Spark runs a worker per core; threads of the library would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.end = np.array([end_id], "<u4").tobytes()
        marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ("", ".", ",")}
        self.marks = {m: np.array(ids, "<u4").tobytes() for m, ids in marks.items()}
        # Words are remembered in two generations; when the newer one is full, the older one goes.
        self.known: dict[str, bytes] = dict(self.marks)
        self.older: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        known, cores, others = self.known, {}, []
        for word in words:
            core = word[:-1] if word[-1] in ".," else word
            if core.isascii():
                core = core.lower()
            # Latin letters in composed lower-case form reach the vocabulary unchanged.
            if core.isalpha() and core.islower() and (core.isascii() or max(core) < "\u0250"):
                cores[word] = core
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
        new = list({core for core in cores.values() if core not in known})
        if new:
            found = self.letters.encode(" ".join(new), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            cuts = (4 * (np.flatnonzero(np.diff(np.array(found.word_ids))) + 1)).tolist()
            known.update({core: ids[a:b] for core, a, b in zip(new, [0, *cuts], [*cuts, len(ids)])})
        for word, core in cores.items():
            known[word] = known[core] + (known[word[-1]] if word[-1] in ".," else b"")

    def _recall(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known, self.older = dict(self.marks), self.known
        old = words & self.older.keys()
        self.known.update((w, self.older[w]) for w in old)
        self._learn(words - old)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids with the end id, as little-endian unsigned 32-bit integers."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        found, known, new = [], self.known, []
        for i, words in enumerate(split):
            try:
                found.append(b"".join([known[w] for w in words]) + self.end)
            except KeyError:
                found.append(b"")
                new.append(i)
        if new:
            self._recall(set().union(*(split[i] for i in new)).difference(known))
            if known is not self.known:  # a new generation has begun
                self._recall(set().union(*(split[i] for i in new)).difference(self.known))
                known = self.known
            for i in new:
                found[i] = b"".join([known[w] for w in split[i]]) + self.end
        return found

    def documents(self, batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
        """The id and encoded text of each row of a batch with these two columns."""
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            yield from zip(part.column(0).to_pylist(), self.encode(part.column(1).to_pylist()))


def encoder_source(spark: SparkSession, path: str, end_id: int = END_ID) -> Callable[[], WordEncoder]:
    """A function for tasks that returns this worker's encoder.

    The vocabulary file (a few MB) is read here and broadcast, so that executors
    need no copy of their own.
    """
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast((file.read(), end_id))

    def encoder() -> WordEncoder:
        definition, end = shared.value
        encoders, key = kept("word encoders"), (hash(definition), end)
        if key not in encoders:
            encoders.clear()
            encoders[key] = WordEncoder(definition, end)
        return encoders[key]

    return encoder
