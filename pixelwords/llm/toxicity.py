"""Toxicity scores by a small convolutional text classifier."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelwords.llm.memory import kept

#: Labelled rows that a model is fitted on: at most so many of each label, none longer than so many characters.
MAX_PER_LABEL = 3_000
MAX_TRAIN_CHARS = 50_000

#: Tables of word vectors: two by the whole word, so that words are confused only if they share both
#: buckets, and two by its first letters, so that inflected forms resemble each other.
TABLES = 4
STEMS = 4, 6

#: Rows of each table, length of a vector, filter widths and filters of each width.
BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
PAD = max(WIDTHS)

#: Equal steps of the score by which labelled rows are counted to choose thresholds.
STEPS = 1000

#: Words scored at a time, unless one text is longer; distinct words that a worker remembers.
CHUNK = 200_000
REMEMBERED = 500_000


def word_buckets(text: str | None) -> np.ndarray:
    """A hashed bucket per word and table; row 0 is padding. Case and outer punctuation don't count."""
    words = (text or "").split()
    seen = kept("word buckets")
    if len(seen) > REMEMBERED:
        seen.clear()
    for word in set(words).difference(seen):
        core = word.lower().strip(".,;:!?\"'()[]") or word
        found = (zlib.crc32(part.encode("utf-8", "replace")) for part in (f"1{core}", f"2{core}", *(core[:n] for n in STEMS)))
        seen[word] = sum((1 + value % (BUCKETS - 1)) << 16 * t for t, value in enumerate(found))
    return np.array([seen[w] for w in words] + [0] * PAD, "<u8").view("<u2").reshape(-1, TABLES)


class ToxicityModel:
    """Hashed word embeddings, filters of several widths, maximum over the text, logistic output.

    A word's vector is the sum of its rows in all tables.
    """

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.tables = [draw.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32) for _ in range(TABLES)]
        for table in self.tables:
            table[0] = 0
        self.filters = [draw.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.float32(0)
        self.shift = 0.0
        self.thresholds: dict[str, float] = {}
        self.constant: float | None = None

    def _vectors(self, words: np.ndarray) -> np.ndarray:
        return sum(table[words[..., t]] for t, table in enumerate(self.tables))

    def _pooled(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = np.concatenate(docs)
        ends = np.cumsum([len(d) for d in docs])
        starts = np.concatenate([[0], ends[:-1]])
        vectors = self._vectors(words)
        answers = []
        for width, weights in zip(WIDTHS, self.filters):
            answer = vectors @ weights[0]
            for k in range(1, width):
                answer[:-k] += vectors[k:] @ weights[k]
            answers.append(answer)
        answers = np.concatenate(answers, axis=1)
        for k in range(1, PAD):  # where a filter would reach into the next text
            answers[ends - k] = -np.inf
        return words, starts, answers, np.maximum.reduceat(answers, starts, axis=0)

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for texts given as :func:`word_buckets`."""
        if self.constant is not None:
            return np.full(len(docs), self.constant)
        found, held, size = [], [], 0
        for doc in docs:
            held.append(doc)
            size += len(doc)
            if size >= CHUNK:
                found.append(self._logit(held))
                held, size = [], 0
        if held:
            found.append(self._logit(held))
        return 1 / (1 + np.exp(-np.concatenate([*found, np.zeros(0)]).astype(float)))

    def _logit(self, docs: list[np.ndarray]) -> np.ndarray:
        return np.maximum(self._pooled(docs)[3], 0) @ self.out + self.bias + self.shift

    def fit(self, docs: list[np.ndarray], labels: np.ndarray, share: float, passes: int = 6, seed: int = 0) -> None:
        """Train by gradient steps; ``share`` is the share of label 1 among all labelled rows.

        The first entry of each word vector starts from how much more often the word
        occurs in texts of label 1, shrunk for rare words. Only the place that gives a
        filter its maximum gets a gradient.
        """
        if len(set(labels.tolist())) < 2:
            self.constant = share
            return
        for t, table in enumerate(self.tables):
            seen = np.zeros((2, BUCKETS))
            for doc, label in zip(docs, labels):
                seen[int(label)][np.unique(doc[:, t])] += 1
            sizes = np.bincount(labels.astype(int), minlength=2)
            gain = np.log((seen[1] + 1) / (sizes[1] + 2)) - np.log((seen[0] + 1) / (sizes[0] + 2))
            table[:, 0] = gain * (seen.sum(0) / (seen.sum(0) + 10)) / 4
            table[0] = 0
        for weights in self.filters:
            weights[:, 0, :] = np.abs(weights[:, 0, :])
        draw, step, speed = np.random.default_rng(seed), 0, 0.02
        dense = [*self.filters, self.out]
        mean, square = [np.zeros_like(w) for w in dense], [np.zeros_like(w) for w in dense]
        for _ in range(passes):
            order = draw.permutation(len(docs))
            for at in range(0, len(order), 32):
                chosen = order[at : at + 32]
                words, starts, answers, top = self._pooled([docs[i] for i in chosen])
                active = np.maximum(top, 0)
                error = 1 / (1 + np.exp(-(active @ self.out + self.bias))) - labels[chosen]
                error = (error / len(chosen)).astype(np.float32)
                back = error[:, None] * self.out * (top > 0)
                ends = [*starts[1:].tolist(), len(words)]
                where = np.stack([answers[a:b].argmax(0) + a for a, b in zip(starts.tolist(), ends)])
                slopes, column = [], 0
                changes = []
                for width, weights in zip(WIDTHS, self.filters):
                    slope = np.zeros_like(weights)
                    place, pull = where[:, column : column + FILTERS], back[:, column : column + FILTERS]
                    for k in range(width):
                        rows = words[np.minimum(place + k, len(words) - 1)]
                        vectors = self._vectors(rows)
                        slope[k] = np.einsum("dfs,df->sf", vectors, pull)
                        changes.append((rows, pull[..., None] * weights[k].T[None]))
                    slopes.append(slope)
                    column += FILTERS
                slopes.append(active.T @ error)
                step += 1
                for i, (value, slope) in enumerate(zip(dense, slopes)):
                    mean[i] += 0.1 * (slope - mean[i])
                    square[i] += 0.001 * (slope * slope - square[i])
                    rate = speed * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    value -= rate * mean[i] / (np.sqrt(square[i]) + 1e-6)
                self.bias -= np.float32(speed * 10 * error.sum())
                for rows, change in changes:
                    for t, table in enumerate(self.tables):
                        np.subtract.at(table, rows[..., t], change)
                        table[0] = 0
        rate = labels.mean()
        self.shift = float(np.log(share / (1 - share)) - np.log(rate / (1 - rate)))

    def calibrate(self, counts: pd.DataFrame) -> None:
        """Per language, the threshold with the best F1; 0.5 for languages with under 20 unseen rows of either label.

        ``counts`` has the labelled rows ``n`` by ``lang``, ``toxic``, ``trained`` and ``step`` of the
        score. Scores of rows that the model was trained on say nothing, so unseen rows
        of each label stand for all rows of that label.
        """
        for lang, rows in counts.groupby("lang"):
            unseen, total = np.zeros((2, STEPS + 1)), np.zeros(2)
            np.add.at(total, rows["toxic"], rows["n"])
            rows = rows[~rows["trained"]]
            np.add.at(unseen, (rows["toxic"], rows["step"]), rows["n"])
            if unseen.sum(1).min() < 20:
                continue
            unseen *= (total / unseen.sum(1))[:, None]
            above = unseen[:, ::-1].cumsum(1)[:, ::-1]
            f1 = 2 * above[1] / (above.sum(0) + total[1])
            best = STEPS - int(f1[::-1].argmax())
            below = np.flatnonzero(unseen[:, :best].sum(0))
            low = below[-1] + 1 if len(below) else 0
            self.thresholds[str(lang)] = float(best + low) / 2 / STEPS


def is_held_out(doc_id: str | Column) -> Column:
    """A fifth of all ids, whose labels no model sees."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_per_label: int = MAX_PER_LABEL) -> ToxicityModel:
    """Fit a model on labelled documents (``doc_id``, ``text``, ``lang``; ``doc_id``, ``toxic``).

    Rows for which :func:`is_held_out` holds are never used. The rows are a sample by
    hash of at most ``max_per_label`` for each label, less a fifth of all ids. The labelled
    rows that don't train set the thresholds by language, at the real shares of both
    labels. With one label only, every score is the share of label 1; without any, zero.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.filter(F.col("toxic").isin(0, 1) & F.col("id").isNotNull() & ~is_held_out("id"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("id", F.lit("train"))
    chosen = [known.filter(F.col("toxic") == y).orderBy(order, "id").limit(max_per_label) for y in (0, 1)]
    aside = F.crc32(F.concat(F.lit("aside "), F.col("id").cast("string")).cast("binary")) % 5 == 0
    chosen = chosen[0].unionByName(chosen[1]).filter(~aside)
    texts = docs.select(F.col("doc_id").alias("id"), "text", "lang")
    fits = F.coalesce(F.length("text") <= MAX_TRAIN_CHARS, F.lit(False))
    rows = texts.filter(fits).join(F.broadcast(chosen), "id").select("id", "text", "toxic")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"model": [pickle.dumps(vars(_fit_sample(list(batches), float(share))))]})

    # One task fits the model, since the sample is bounded; Spark's driver gets the model, not the texts.
    fitted = rows.repartition(1).mapInPandas(fit, "model binary").first()
    model = ToxicityModel()
    vars(model).update(pickle.loads(fitted["model"]) if fitted else {"constant": float(share)})
    if model.constant is None:
        # Scored before the join, so that no text is shuffled.
        step = F.floor(toxicity_score(docs, model) * STEPS).cast("int")
        scored = texts.filter(F.col("lang").isNotNull() & ~is_held_out("id")).select("id", "lang", fits.alias("fits"), step.alias("step"))
        used = chosen.select("id", F.lit(True).alias("used")).distinct()
        scored = scored.join(known, "id").join(F.broadcast(used), "id", "left")
        trained = (F.col("fits") & F.coalesce("used", F.lit(False))).alias("trained")
        model.calibrate(scored.groupBy("lang", "toxic", trained, "step").agg(F.count("*").alias("n")).toPandas())
    return model


def _fit_sample(parts: list[pd.DataFrame], share: float) -> ToxicityModel:
    """A model from parts of a labelled sample (``id``, ``text``, ``toxic``), in whatever order they arrive."""
    model = ToxicityModel()
    rows = [r for part in parts for r in part.itertuples(index=False)]
    rows.sort(key=lambda r: (r.id, r.toxic, r.text))
    if not rows:
        model.constant = share
        return model
    model.fit([word_buckets(r.text) for r in rows], np.array([r.toxic for r in rows], np.float32), share)
    return model


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """The model's score of each whole text, from 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [shared.value.scores([word_buckets(t) for t in texts[i : i + 500]]) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([*found, np.zeros(0)]))

    return score(F.col(text_col).cast("string"))


def threshold_of(model: ToxicityModel, lang: str | Column) -> Column:
    """The score from which a text of this language counts as toxic."""
    lang = F.col(lang) if isinstance(lang, str) else lang
    found = F.lit(0.5)
    for name, value in sorted(model.thresholds.items()):
        found = F.when(lang == name, F.lit(value)).otherwise(found)
    return found
