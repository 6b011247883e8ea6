"""Quality rules, filter audit and phrase mining against plain computations.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelog.llm import collocations, filter_audit, quality_rules

SCHEMA = "doc_id bigint, text string, lang string, part string, n int, score double"
VOCABULARY = ["the", "The", "of", "é漢", "x|y", "new", "york", "a-b", "$5", "CITY", "\x00z", "don't"]


def texts(seed: int, count: int) -> list[str | None]:
    rng, out = random.Random(seed), [None, "", " \t\n\v\f\r ", "one", "word " * 300, "new york " * 130_000]
    for _ in range(count):
        words = rng.choices(VOCABULARY, weights=range(len(VOCABULARY), 0, -1), k=rng.randint(0, 260))
        gaps = rng.choices([" ", "  ", "\n", "\n\n", ". ", ",", "\t", "! "], weights=[20, 1, 2, 1, 1, 1, 1, 1], k=len(words))
        out.append("".join(map("".join, zip(words, gaps))))
    return out + out[-3:]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns of the documents clash with names that the operators use themselves."""
    langs = ["en", "de", None, "en", ""]
    rows = [(i, t, langs[i % 5], "x", 1, 0.5) for i, t in enumerate(texts(1, 60))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, None if i % 7 == 0 else i % 2, int(i % 11 == 0)) for i in range(0, 50)]
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def test_text_counts_equal_a_plain_count(docs, labels):
    trees = quality_rules.fit_on_labels(docs, labels)
    known = {r.doc_id: r.text or "" for r in docs.collect()}
    found = quality_rules.judged(docs, trees).collect()
    assert len(found) == len(known)
    for r in found:
        text = known[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want = (len(words), sum(map(len, words)), symbols, lines.total() - len(lines), len(repeated))
        assert tuple(r[c] for c in quality_rules.COUNTS) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert 0 <= r.score <= 1 and r.kept == (not r.base_failed and r.score >= quality_rules.KEEP_SCORE)


def test_trees_learn_and_never_turn_against_a_direction():
    rng = np.random.default_rng(3)
    stats = rng.random((3000, 4))
    # The first value hurts at first and seems to help later; only harm may be learnt.
    raw = np.where(stats[:, 0] < 0.7, 1 - 2 * stats[:, 0], 0.8) + (stats[:, 1] > 0.5) * (stats[:, 2] > 0.5)
    labels = (raw + rng.normal(0, 0.1, 3000) > 0.6).astype(float)
    free = quality_rules.fit(stats, labels, np.zeros(4, int))
    bound = quality_rules.fit(stats, labels, np.array([-1, 0, 0, 0]))
    assert ((free.score(stats) > 0.5) == labels).mean() > 0.93
    assert ((bound.score(stats) > 0.5) == labels).mean() > 0.75
    steps = np.repeat(rng.random((200, 1, 4)), 50, axis=1)
    steps[:, :, 0] = np.linspace(0, 1, 50)
    curve = lambda trees: np.diff(trees.score(steps.reshape(-1, 4)).reshape(200, 50), axis=1)
    assert curve(bound).max() <= 1e-12 < curve(free).max()


def test_vectorised_trees_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(4)
    stats = rng.normal(size=(400, 3))
    trees = quality_rules.fit(stats, (stats.sum(axis=1) > 0).astype(float), np.zeros(3, int))
    for row, score in zip(stats[:50], trees.score(stats[:50])):
        raw = trees.bias
        for at in trees.roots:
            while trees.left[at] != at:
                at = (trees.left if row[trees.feature[at]] <= trees.most[at] else trees.right)[at]
            raw += trees.value[at]
        assert score == pytest.approx(1 / (1 + np.exp(-raw)))


def test_rules_separate_held_out_rows(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(500):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(80)]
        rows.append((i, (" | " if i % 2 else " ").join(words)))
        labels.append((i, 1 - i % 2))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    found = quality_rules.judged(docs, quality_rules.fit_on_labels(docs, labels)).collect()
    assert np.mean([r.kept == (r.doc_id % 2 == 0) for r in found]) > 0.98


def test_rules_without_labels_keep_what_passes_the_fixed_ones(docs, labels):
    trees = quality_rules.fit_on_labels(docs, labels.limit(0))
    assert trees is None
    assert quality_rules.judged(docs, trees).filter("kept = base_failed").count() == 0
    assert quality_rules.judged(docs.limit(0), trees).count() == 0


def test_audit_equals_filters_applied_one_after_the_other(docs, labels):
    marks = {r.doc_id: r for r in labels.collect()}
    seen, rows = set(), []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            text in seen,
        ]
        seen.add(text)
        mark = marks.get(r.doc_id)
        rows.append((r.lang or "", {f for f, x in zip("ABCDE", fails) if x}, mark and mark.quality, mark and mark.toxic))
    want = {}
    for part in {r[0] for r in rows}:
        own, totals = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                totals[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(f in r[1] for r in own) - len(gone),
                    sum(r[1] == {f} for r in own),
                    sum(r[2] == 1 for r in gone),
                    sum(r[3] == 1 for r in gone),
                ]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(totals[order[step - 1]])
    found = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want and len(found) == len(want)


def test_audit_of_repeated_rows_and_empty_tables(spark, docs, labels):
    rows = [(1, "same"), (1, "same"), (2, "same"), (None, "other"), (3, "other")]
    table = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id bigint, text string, lang string")
    found = filter_audit.audit_filters(table, labels).filter("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.part, r.kept, r.removed) for r in found] == [("", 3, 2)]
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_phrases_equal_a_plain_count(docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    times, size = defaultdict(Counter), Counter()
    for r in docs.collect():
        lang = "und" if r.lang is None else r.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for k in range(1, 5):
                times[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    want = set()
    for lang, f in times.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p, a in often.items():
            if any(len(q) > len(p) and inside(p, q) and 100 * b >= 80 * a for q, b in often.items()):
                continue
            cuts = [(f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            want.add((lang, " ".join(p), a, left, right, size[lang], score))
    found = collocations.mine_phrases(docs).collect()
    assert want and set(map(tuple, found)) == want and len(found) == len(want)
    assert collocations.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width,bits", [(8, 60), (5, 36), (3, 20), (1, 4)])
def test_filters_give_back_every_counter(width, bits):
    rng = np.random.default_rng(width)
    columns = [rng.integers(0, 1 << min(b, 62), 3000).astype(np.uint64) for b in (bits, 8 * width, 8 * width)]
    # Equal leading ids with different others, and repeated rows.
    columns[0][:500] = columns[0][0]
    columns = [np.concatenate([c, c[:900]]) for c in columns]
    rows, counts = collocations.total(columns, rng.integers(1, 70_000, 3900))
    assert len({*zip(*(r.tolist() for r in rows))}) == len(counts)
    back, times = collocations.unpack(collocations.pack(rows, counts, bits, width), width)
    assert all((a == b).all() for a, b in zip(rows, back)) and (times == counts).all()
    ids = [rng.integers(0, 1 << min(8 * width, 62), 100).astype(np.uint64) for _ in range(4)]
    lead = collocations.permute(ids, width)
    assert (collocations.permute([lead, *ids[1:]], width) == ids[0]).all()


def test_colliding_ids_lead_to_another_hash(spark, monkeypatch):
    words = spark.createDataFrame([("en", f"w{i}") for i in range(40)], "lang string, word string")
    column = collocations.WordIds.column
    first = lambda self, *names: F.lit(7) if self.seed == 0 else column(self, *names)
    monkeypatch.setattr(collocations.WordIds, "column", first)
    assert collocations.number_words(words).seed > 0
