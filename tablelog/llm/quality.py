"""Quality classifier: a factorisation machine over words, structure and metadata.

Every pair of features interacts through the product of two short vectors.  The
sum over all pairs equals half of (the square of the sum minus the sum of the
squares), so a text is scored in time linear in its features.

Features are hashed words, statistics of the text's structure, and the length
that its metadata declares.  Null texts count as empty; they get a score too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.llm.tables import map_slices, read_table

WORD_BITS = 15
WORDS = 1 << WORD_BITS
RANK = 8
# Labelled rows that the model is fitted on, at most.
FIT_ROWS = 5_000
EPOCHS = 16
KEEP_SCORE = 0.3
# Score of every document where no labelled one is known; it keeps them.
UNKNOWN_SCORE = 0.5
FOLDS = 5

_SIGNS = re.compile(r"[^\w\s]")
_RUNS = re.compile(r"[^\w\s]{2,}")
STATISTICS = 18


def structure(text: str, words: list[str], declared: float) -> list[float]:
    """Statistics of one text; all are finite for any text."""
    n, count = max(1, len(text)), max(1, len(words))
    lines = text.split("\n")
    signs = len(_SIGNS.findall(text))
    endings = text.count(".") + text.count("!") + text.count("?")
    ascii_letters = sum(map(text.count, "etaoins"))
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        np.log1p(declared if declared >= 0 else len(text)),
        sum(map(len, words)) / count,
        len(set(words)) / count,
        len(set(lines)) / len(lines),
        len(words) / len(lines) / 100,
        signs / n,
        len(_RUNS.findall(text)) / count,
        endings / count,
        text.count(",") / count,
        sum(map(text.count, "0123456789")) / n,
        sum(map(text.count, "|{}<>[]#$%&*=_/\\")) / n,
        sum(w[:1].isupper() for w in words) / count,
        sum(w.isupper() for w in words) / count,
        ascii_letters / n,
        float(text[-1:] in ".!?\"'"),
        float(not words),
    ]


class WordSlots(dict):
    """Slot of each word by its hash; emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 150_000:
            self.clear()
        slot = self[word] = zlib.crc32(word.encode()) >> (32 - WORD_BITS)
        return slot


_SLOTS = WordSlots()


def features(text: str, declared: float) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Word slots, their weights (of length 1 as a vector), and the statistics."""
    words = text.split()
    slots = np.fromiter(map(_SLOTS.__getitem__, words), np.int64, len(words))
    slots, counts = np.unique(slots, return_counts=True)
    weights = 1 + np.log(counts)
    return slots, weights / max(1e-9, np.sqrt((weights**2).sum())), structure(text, words, declared)


@dataclass
class Model:
    """Weights and vectors of the words, then of the statistics."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def join(self, rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of several texts end to end: slots, values, and where each text begins."""
        own = np.arange(WORDS, WORDS + STATISTICS)
        stats = np.clip((np.array([r[2] for r in rows]) - self.mean) / self.spread, -4, 4)
        slots = np.concatenate([x for r in rows for x in (own, r[0])])
        values = np.concatenate([x for r, s in zip(rows, stats) for x in (s, r[1])])
        ends = np.cumsum([STATISTICS + len(r[0]) for r in rows])
        return slots, values, np.concatenate([[0], ends[:-1]])

    def sums(self, slots, values, begins) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.vectors[slots] * values[:, None]
        sums = np.add.reduceat(parts, begins)
        pairs = (sums**2 - np.add.reduceat(parts**2, begins)).sum(axis=1) / 2
        raw = self.bias + np.add.reduceat(self.weights[slots] * values, begins) + pairs
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30))), sums, parts

    def score(self, rows: list) -> np.ndarray:
        return self.sums(*self.join(rows))[0]


def constant(score: float) -> Model:
    """A model that gives every text the same score (to 1e-12)."""
    score, size = np.clip(score, 1e-12, 1 - 1e-12), WORDS + STATISTICS
    bias = float(np.log(score / (1 - score)))
    return Model(bias, np.zeros(size), np.zeros((size, RANK)), np.zeros(STATISTICS), np.ones(STATISTICS))


def fit(rows: list, labels: np.ndarray, seed: int = 0, batch: int = 64) -> Model:
    """Fit by AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    stats = np.array([r[2] for r in rows])
    size = WORDS + STATISTICS
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = Model(
        float(np.log(share / (1 - share))),
        np.zeros(size),
        rng.normal(0, 0.01, (size, RANK)),
        stats.mean(axis=0),
        stats.std(axis=0) + 1e-6,
    )
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, RANK), 1e-2), 1e-2
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            slots, values, begins = model.join([rows[i] for i in pick])
            score, sums, parts = model.sums(slots, values, begins)
            error = (score - labels[pick]) / len(pick)
            lengths = np.diff(np.append(begins, len(slots)))
            each = np.repeat(error, lengths)
            used, back = np.unique(slots, return_inverse=True)
            grad = np.bincount(back, each * values, len(used)) + 1e-5 * model.weights[used]
            seen_w[used] += grad**2
            model.weights[used] -= 0.1 * grad / np.sqrt(seen_w[used])
            slope = (each * values)[:, None] * (np.repeat(sums, lengths, axis=0) - parts)
            for f in range(RANK):
                grad = np.bincount(back, slope[:, f], len(used)) + 1e-5 * model.vectors[used, f]
                seen_v[used, f] += grad**2
                model.vectors[used, f] -= 0.03 * grad / np.sqrt(seen_v[used, f])
            seen_b += error.sum() ** 2
            model.bias -= 0.1 * error.sum() / np.sqrt(seen_b)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents kept out of the fit: a fifth, by the checksum of the id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [features(t, d) for t, d in zip(batch["text"], batch["declared"])]
        yield pd.DataFrame(
            {
                "slots": [r[0] for r in rows],
                "weights": [r[1] for r in rows],
                "stats": [r[2] for r in rows],
                "quality": batch["quality"],
            }
        )


def _inputs(docs: DataFrame) -> dict[str, Column]:
    declared = F.col("n_chars") if "n_chars" in docs.columns else F.lit(None)
    return {
        "text": F.coalesce("text", F.lit("")),
        "declared": F.coalesce(declared.cast("double"), F.lit(-1.0)),
    }


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> Model:
    """Fit on at most ``most`` labelled documents outside the held-out fold.

    The rows are those of the smallest id hashes, so equal tables give equal
    models.  A document with contradicting labels counts as good.  If all rows
    have the same label, every score is the share of good ones (0 or 1); without
    any labelled row it is ``UNKNOWN_SCORE``.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).dropna(subset=["doc_id", "quality"])
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # The row limit bounds what is broadcast, and what reaches the driver.
    rows = docs.select("doc_id", *[c.alias(n) for n, c in _inputs(docs).items()]).join(
        F.broadcast(chosen), "doc_id"
    )
    kind = "slots array<int>, weights array<float>, stats array<double>, quality double"
    # Of several texts of one id the first in order is taken, so reruns agree.
    one = rows.groupBy("doc_id").agg(F.min(F.struct("text", "declared", "quality")).alias("r")).select("r.*")
    sample = map_slices(one, _extract, kind).toPandas()
    if sample["quality"].nunique() < 2:
        return constant(sample["quality"].mean() if len(sample) else UNKNOWN_SCORE)
    return fit(list(zip(sample["slots"], sample["weights"], sample["stats"])), sample["quality"].to_numpy())


def scored(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Documents with the score from 0 to 1 in the column ``name``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array, declared: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(text), 256):  # only these become Python objects at a time
            rows = zip(text.slice(at, 256).to_pylist(), declared.slice(at, 256).to_pylist())
            out.append(shared.value.score([features(t, d) for t, d in rows]))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return docs.withColumn(name, score(*_inputs(docs).values()))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The documents that reach the score ``least``, with their own columns."""
    name = "score" + "_" * max(map(len, docs.columns))  # no column of the documents
    found = scored(docs, fit_on_labels(docs, labels), name)
    return found.filter(F.col(name) >= least).select(*docs.columns)


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "n_chars")
    found = scored(docs, fit_on_labels(docs, read_table(spark, base_dir, "labels")))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
