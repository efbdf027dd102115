"""Phrase mining, tokenizer alignment and MinHash groups against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pixelwords.llm import alignment, components, minhash, mixing, phrases, tokens

#: Extra columns have the names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, set long, part string, block string, phrase string, count int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int, kinds: int = 40) -> list[str]:
    """Invented words drawn from a small vocabulary."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(kinds)]
    return draw.choices(vocabulary, k=n)


def edited(words: list[str], seed: int, edits: int) -> str:
    """A near copy: some words replaced by new ones."""
    draw, words = random.Random(seed), list(words)
    for i in draw.sample(range(len(words)), edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def table(spark, texts):
    rows = [(i, t, lang, None, "x", "y", "z", 1) for i, t, lang in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


#: Made-up odd texts: null, empty, white space only, one and two words, letters beyond ASCII, and special tokens as text.
ODD = [None, "", " \n\t ", "one", "one two", "ONE TWO", "É é İ ß ﬁ 漢字 🙂", "a  b\n\n c\t d   ", "<s> <0x0A> <|endoftext|> x", "x▁y", "  lead", "\xa0 a  b"]


# Phrases


def brute_phrases(rows, least, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        around = Counter()
        for p, n in f.items():
            if n >= least:
                for k in range(2, len(p)):
                    for i in range(len(p) - k + 1):
                        around[p[i : i + k]] = max(around[p[i : i + k]], n)
        ranked = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (around[p] and 100 * around[p] >= 80 * a):
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_brute_force(spark, top):
    texts = [(i, t, ["en", None][i % 2]) for i, t in enumerate(ODD * 3)]
    for i in range(60):
        words = prose(i % 3, 200, 12)
        text = " ".join(w + random.Random(i).choice([",", "", "", "\n", "!\t"]) for w in words)
        texts.append((100 + i, text.upper() if i % 2 else text, ["en", "fr", None][i % 3]))
    found = phrases.phrases(table(spark, texts), least=5, top=top).collect()
    assert sorted(tuple(r) for r in found) == brute_phrases([(lang, t) for _, t, lang in texts], 5, top)


def test_no_documents_have_no_phrases(spark):
    assert phrases.phrases(table(spark, [])).count() == 0
    assert phrases.phrases(table(spark, [(1, None, None)])).count() == 0


def test_summary_keeps_what_is_frequent():
    draw = np.random.default_rng(2)
    stream = np.concatenate([draw.integers(1000, 100_000, 30_000), np.repeat(np.arange(5), [31, 40, 60, 100, 3000])]).astype(np.uint32)
    draw.shuffle(stream)
    capacity = len(stream) // 30 + 1
    codes, counts, off = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in np.split(stream, range(2000, len(stream), 2000)):
        codes, counts, more = phrases.summarise(np.append(codes, part), np.append(counts, np.ones(len(part), int)), capacity)
        off += more
        assert len(codes) <= capacity
    assert off < 30
    for code, n in zip(range(5), [31, 40, 60, 100, 3000]):
        assert n - off <= counts[codes == code].sum() <= n


# Alignment


def brute_alignment(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(tokens.vocabulary_path(name=alignment.LEFT))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=tokens.vocabulary_path(name=alignment.RIGHT))
    symbols, groups, counts = alignment.byte_symbols(), {}, Counter()
    for i, text in rows:
        groups[i] = []
        if not text:
            continue
        one, two = left.encode(" " + text, add_special_tokens=False), right.encode(text)
        a = [(x, bytes(symbols[c] for c in s)) for x, s in zip(one.ids, one.tokens)]
        names = [(x, right.id_to_piece(x)) for x in two]
        b = [(x, bytes([int(s[3:5], 16)]) if right.is_byte(x) else s.replace("▁", " ").encode()) for x, s in names]
        if not b"".join(s for _, s in a) == b"".join(s for _, s in b) == (" " + text).encode():
            continue
        x, y, group = 0, 0, ([], [])
        while a or b:
            if x <= y:
                token, data = a.pop(0)
                x += len(data)
                group[0].append(token)
            else:
                token, data = b.pop(0)
                y += len(data)
                group[1].append(token)
            if x == y:
                groups[i].append(group)
                group = ([], [])
        counts.update({(p, q) for g in groups[i] for p in g[0] for q in g[1]})
    best = Counter()
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    for i, found in groups.items():
        links = [(p, q) for g in found for p in g[0] for q in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        digest = hashlib.sha256(text.encode()).hexdigest() if found else ""
        sizes = [sum(len(g[side]) for g in found) for side in (0, 1)]
        yield i, *sizes, len(found), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), digest


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 3000)
    monkeypatch.setattr(alignment, "TOGETHER", 1000)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 6)
    draw = random.Random(4)
    texts = list(enumerate(ODD + ["".join(draw.choices("abAB éÉ \t\n\xa0.,'12 <>İ漢🙂" * 9 + "▁", k=40)) for _ in range(300)]))
    texts += [(900, "ab" * 3000), (901, " ".join(prose(1, 4000)))]
    paths = (tokens.vocabulary_path(name=n) for n in (alignment.LEFT, alignment.RIGHT))
    found = alignment.align_tokenizers(table(spark, [(i, t, "en") for i, t in texts]), *paths).collect()
    assert sorted(tuple(r) for r in found) == sorted(brute_alignment(texts))


def test_alignment_never_gathers_the_pairs_of_many_blocks_in_one_aggregate(spark):
    paths = [tokens.vocabulary_path(name=n) for n in (alignment.LEFT, alignment.RIGHT)]
    plan = alignment.align_tokenizers(table(spark, [(1, "some words", "x")]), *paths)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "ObjectHashAggregate" not in plan


def test_alignment_of_repeated_rows_and_none(spark):
    paths = [tokens.vocabulary_path(name=n) for n in (alignment.LEFT, alignment.RIGHT)]
    assert alignment.align_tokenizers(table(spark, []), *paths).count() == 0
    found = alignment.align_tokenizers(table(spark, [(1, "same", "x"), (1, "same", "x"), (None, "same", "x")]), *paths).collect()
    assert [r.n_a for r in found] == [1, 1, 1] and {r.count_sum for r in found} == {3}


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_merged_pieces_give_the_same_groups(piece):
    draw = np.random.default_rng(piece)
    for n in (1, 5, 300):
        a, b = (np.append(np.sort(draw.choice(np.arange(1, 3 * n + 1), draw.integers(0, 2 * n), replace=False)), 3 * n + 1) for _ in "ab")
        common = np.intersect1d(a, b)
        groups = alignment.merge_groups(a, b, piece)
        for ends, group in zip((a, b), groups):
            assert group.tolist() == np.searchsorted(common, ends).tolist()


# MinHash


def brute_groups(rows, similarity=85):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    head = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) > 0]
    for _ in sets:
        for i, j in links:
            head[i] = head[j] = min(head[i], head[j])
    return sorted((i, len(sets[i]), head[i], head[i] == i) for i in sets)


def test_minhash_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 5)
    monkeypatch.setattr(minhash, "WIDTH", 100)
    texts = list(enumerate(ODD))
    for family in range(4):  # near copies of one text, some of them linked only by way of others
        base = prose(50 + family, 120, 100)
        texts += [(100 * (family + 1) + k, edited(base, k, k % 7)) for k in range(25)]
    texts += [(900 + k, " ".join(prose(3, 300, 200)).upper()) for k in range(5)]
    found = minhash.near_duplicates(table(spark, [(i, t, "en") for i, t in texts])).collect()
    assert sorted(tuple(r) for r in found) == brute_groups(texts)


def test_minhash_of_odd_ids_and_none(spark):
    assert minhash.near_duplicates(table(spark, [])).count() == 0
    text = " ".join(prose(1, 50))
    found = minhash.near_duplicates(table(spark, [(2, text, ""), (2, text, ""), (None, text, ""), (None, "alone", "")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 2, False), (2, 2, True), (2, 2, True)]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 400)] + [(7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 400)}
    assert len(found) == 360


def test_links_that_one_task_can_hold_are_not_joined(spark, monkeypatch):
    # Every task has its own links of one large group.
    links = spark.range(4000, numPartitions=16).selectExpr("id % 400 as a", "id % 399 as b")
    want = {(n, 0) for n in range(400)}
    monkeypatch.setattr(components, "TOGETHER", 300)
    assert {tuple(r) for r in components.components(links).collect()} == want
    monkeypatch.undo()
    monkeypatch.setattr(components, "join_spread", None)
    assert {tuple(r) for r in components.components(links).collect()} == want


def test_components_of_a_long_path_take_few_jobs(spark):
    order = np.random.default_rng(4).permutation(3000).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long").repartition(16)
    spark.sparkContext.setJobGroup("a long path", "")
    found = components.components(links).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("a long path")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 3000 and {r.component for r in found} == {0}
    assert len(jobs) <= 40


# Mixing with scarce levels


def test_scarce_levels_are_fitted_in_few_rounds(spark):
    draw = np.random.default_rng(3)
    share = np.outer([0.6, 0.3, 0.0999, 0.0001], [0.7, 0.298, 0.002]) * draw.uniform(0.8, 1.2, (4, 3))
    rows = [(f"s{i}", f"t{j}", float(1e9 * share[i, j])) for i in range(4) for j in range(3)]
    cells, keep = spark.createDataFrame(rows, "source string, topic string, tokens double"), 0.75
    targets = {m: mixing.reachable_targets(cells, m, mixing.tempered_targets(cells, m, 0.5), keep) for m in ("source", "topic")}
    fitted = mixing.fit_margins(cells, targets, keep)
    assert fitted.first().deviation <= mixing.TOLERANCE
    weight = np.zeros((4, 3))
    for r in fitted.collect():
        weight[int(r.source[1]), int(r.topic[1])] = r.weight
    # Raking in NumPy with the same caps, run until it stands still.
    most = share / share.sum() / keep
    want, aims = share / share.sum(), [{r[0]: r.target for r in targets[m].collect()} for m in ("source", "topic")]
    aims = [np.array([aim[k] for k in sorted(aim)]) for aim in aims]
    for _ in range(20_000):
        want = np.minimum(most, want * (aims[0] / want.sum(1))[:, None])
        want = np.minimum(most, want * (aims[1] / want.sum(0)))
    assert np.abs(weight - want).max() < 1e-3
    assert weight.sum(0) == pytest.approx(aims[1], rel=1e-3) and weight.sum(1) == pytest.approx(aims[0], rel=1e-3)


def test_a_worker_keeps_its_words_from_task_to_task(spark):
    encoder = tokens.encoder_source(spark, tokens.vocabulary_path())

    def known(batches):
        import pyarrow as pa

        for batch in batches:
            words = encoder()
            before = len(words.known)
            words.encode([f"word{chr(97 + i)}" for i in range(20)])
            yield pa.RecordBatch.from_arrays([pa.array([before])], ["before"])

    one = spark.range(1).coalesce(1)
    counts = [one.mapInArrow(known, "before long").collect()[0].before for _ in range(12)]
    assert max(counts) >= 20, "no task met a worker with words of an earlier one"


def test_words_of_an_older_generation_are_found_again(monkeypatch):
    with open(tokens.vocabulary_path(), encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    texts = [" ".join(prose(i, 30)) for i in range(20)] + ODD
    want = encoder.encode(texts)
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    for _ in range(3):
        assert [encoder.encode([t])[0] for t in texts] == want
