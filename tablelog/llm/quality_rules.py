"""Quality rules: gradient-boosted trees over statistics of a text.

Two fixed rules remove texts that are too short or repeat themselves.  The other
texts are judged by trees fitted on labelled documents.  For some statistics more
can only be worse: symbols, repeated lines and repeated words.  The trees are
bound to that direction, so no text gains by having more of them.

A fitted model is a handful of numpy arrays with one entry per tree node.  Many
texts descend all trees together, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablelog.llm.quality import held_out
from tablelog.llm.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
WINDOW = 3

# Labelled rows that the trees are fitted on, at most.
FIT_ROWS = 5_000
TREES = 80
DEPTH = 4
BINS = 32
RATE = 0.15
SMALLEST_LEAF = 10
KEEP_SCORE = 0.3
# Score of every text where no labelled one is known; it keeps them.
UNKNOWN_SCORE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistics and the direction in which each may move the score: -1 is never up.
DIRECTIONS = {
    "words": 0,
    "characters per word": 0,
    "symbols per word": -1,
    "repeated lines": -1,
    "repeated words": -1,
    "distinct words": 0,
    "most frequent word": 0,
    "capitals": 0,
    "capitals per exclamation": 0,
    "digits": 0,
    "sentence ends per word": 0,
    "commas per word": 0,
    "words per line": 0,
    "bytes per character": 0,
}
ROW = ",".join(f"{c} bigint" for c in COUNTS) + ", stats array<double>"


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words that lie in a window of three found twice or more."""
    if len(ids) <= WINDOW:
        return 0
    # Windows get exact numbers: of two words first, then of all three.
    pairs = np.unique(ids[:-1] * distinct + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * distinct + ids[2:], return_inverse=True, return_counts=True)
    again, inside = times[window] > 1, np.zeros(len(ids), bool)
    for i in range(WINDOW):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def measure(text: str) -> tuple[list[int], list[float]]:
    """Counts of one text, and its statistics; both are defined for any text."""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, chars, some = len(words), len(text), max(1, len(words))
    word_chars = chars - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(data.count, b"#*$%&|<>"))
    repeated = repeated_words(ids, len(numbers))
    dup_lines = len(lines) - len(set(lines))
    letters = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals = int(letters[65:91].sum())
    ends = int(letters[[33, 46, 63]].sum())
    stats = [
        float(np.log1p(n)),
        word_chars / some,
        symbols / some,
        dup_lines / max(1, len(lines)),
        repeated / some,
        len(numbers) / some,
        float(np.bincount(ids).max() / n) if n else 0.0,
        capitals / max(1, word_chars),
        int(letters[33]) / max(1, ends),
        int(letters[48:58].sum()) / max(1, word_chars),
        ends / some,
        int(letters[44]) / some,
        n / max(1, len(lines)),
        len(data) / max(1, chars),
    ]
    return [n, word_chars, symbols, dup_lines, repeated], stats


def measured(text: Column) -> Column:
    """Counts and statistics of whole texts; tasks take them from Arrow one by one."""
    row = StructType.fromDDL(ROW)
    kind = to_arrow_type(row)

    @F.arrow_udf(row)
    def of(texts: pa.Array) -> pa.Array:
        rows = (measure(t.as_py()) for t in texts)
        return pa.array([(*counts, stats) for counts, stats in rows], kind)

    return of(F.coalesce(text, F.lit("")))


@dataclass
class Trees:
    """All trees end to end: what each node asks, where it leads, and what a leaf adds."""

    bias: float
    roots: np.ndarray
    feature: np.ndarray
    most: np.ndarray  # goes left up to this value
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, one for each row of statistics."""
        rows = np.arange(len(stats))[:, None]
        at = np.broadcast_to(self.roots, (len(stats), len(self.roots)))
        for _ in range(DEPTH):  # a leaf leads to itself
            at = np.where(stats[rows, self.feature[at]] <= self.most[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.bias + self.value[at].sum(axis=1))))


class Grower:
    """Grows trees on binned statistics and collects their nodes."""

    def __init__(self, stats: np.ndarray, directions: np.ndarray):
        cuts = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        self.cuts, self.directions = cuts, directions
        features = range(stats.shape[1])
        self.bins = np.stack([np.searchsorted(cuts[:, f], stats[:, f]) for f in features], axis=1)
        self.nodes: list[list] = []

    def tree(self, slope: np.ndarray, bend: np.ndarray) -> tuple[int, np.ndarray]:
        """A tree for the loss's first and second derivatives: its root, and its value for each row."""
        self.slope, self.bend, self.out = slope, bend, np.zeros(len(slope))
        return self.grow(np.arange(len(slope)), DEPTH, -np.inf, np.inf), self.out

    def grow(self, rows: np.ndarray, depth: int, low: float, high: float) -> int:
        """Add the node of ``rows``, whose leaves stay between ``low`` and ``high``."""
        at = len(self.nodes)
        value = np.clip(-self.slope[rows].sum() / (self.bend[rows].sum() + 1), low, high)
        self.nodes.append([0, np.inf, at, at, RATE * value])
        split = self.best_split(rows, low, high) if depth and len(rows) >= 2 * SMALLEST_LEAF else None
        if split is None:
            self.out[rows] = RATE * value
            return at
        f, cut, a, b = split
        # What lies between the two sides keeps all later leaves in the right order.
        middle = (a + b) / 2
        bounds = {1: (low, middle, middle, high), -1: (middle, high, low, middle), 0: (low, high, low, high)}
        bounds = bounds[int(self.directions[f])]
        below = self.bins[rows, f] <= cut
        left = self.grow(rows[below], depth - 1, *bounds[:2])
        right = self.grow(rows[~below], depth - 1, *bounds[2:])
        self.nodes[at] = [f, self.cuts[cut, f], left, right, 0.0]
        return at

    def best_split(self, rows: np.ndarray, low: float, high: float) -> tuple[int, int, float, float] | None:
        """The split that lowers the loss most without moving against a direction."""
        width = self.bins.shape[1]
        slots = (self.bins[rows] + np.arange(width) * BINS).ravel()

        def below(weights: np.ndarray) -> np.ndarray:
            sums = np.bincount(slots, np.repeat(weights, width), width * BINS)
            return sums.reshape(width, BINS).cumsum(axis=1)

        g, h, n = below(self.slope[rows]), below(self.bend[rows]), below(np.ones(len(rows)))
        rest = [total[:, -1:] - total for total in (g, h, n)]
        a = np.clip(-g / (h + 1), low, high)
        b = np.clip(-rest[0] / (rest[1] + 1), low, high)
        loss = lambda v, g, h: g * v + (h + 1) * v * v / 2
        whole = np.clip(-g[0, -1] / (h[0, -1] + 1), low, high)
        gain = loss(whole, g[0, -1], h[0, -1]) - loss(a, g, h) - loss(b, *rest[:2])
        allowed = (n >= SMALLEST_LEAF) & (rest[2] >= SMALLEST_LEAF) & ((b - a) * self.directions[:, None] >= 0)
        gain = np.where(allowed, gain, 0)
        f, cut = np.unravel_index(gain.argmax(), gain.shape)
        return (int(f), int(cut), a[f, cut], b[f, cut]) if gain[f, cut] > 1e-6 else None


def fit(stats: np.ndarray, labels: np.ndarray, directions: np.ndarray | None = None) -> Trees:
    """Boost trees on the logistic loss; with labels of one kind all scores are near it."""
    directions = np.array(list(DIRECTIONS.values())) if directions is None else directions
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    bias = float(np.log(share / (1 - share)))
    raw, grower, roots = np.full(len(labels), bias), Grower(stats, directions), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-raw))
        root, change = grower.tree(chance - labels, chance * (1 - chance))
        roots.append(root)
        raw += change
    feature, most, left, right, value = map(np.array, zip(*grower.nodes))
    return Trees(bias, np.array(roots), feature, most, left, right, value)


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> Trees | None:
    """Fit on at most ``most`` labelled documents outside the held-out fold.

    The rows are those of the smallest id hashes, so equal tables give equal
    trees.  A document with contradicting labels counts as good; of several texts
    of one id the first in order is taken.  Without labelled rows there are no trees.
    """
    known = labels.filter(~held_out(F.col("doc_id"))).dropna(subset=["doc_id", "quality"])
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # The row limit bounds what is broadcast, and what reaches the driver.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    stats = rows.select("doc_id", "quality", measured(F.col("text")).alias("m"))
    rows = stats.groupBy("doc_id").agg(F.min(F.struct("m.stats", "quality")).alias("r")).select("r.*").collect()
    if not rows:
        return None
    return fit(np.array([r.stats for r in rows]), np.array([float(r.quality) for r in rows]))


def judged(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """One row for each of ``docs``: doc_id, the counts, base_failed, score and kept.

    Null texts count as empty and fail.  The score is there for all texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array([UNKNOWN_SCORE] * len(stats), pa.float64())
        return pa.array(shared.value.score(np.array(stats.flatten()).reshape(-1, len(DIRECTIONS))))

    rows = docs.select("doc_id", measured(F.col("text")).alias("m")).select("doc_id", "m.*")
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    rows = rows.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats)
    rows = rows.withColumn("score", score("stats")).drop("stats")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= KEEP_SCORE))


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, fixed rules and the trees' verdict for every document."""
    docs = read_table(spark, base_dir, "documents")
    found = judged(docs, fit_on_labels(docs, read_table(spark, base_dir, "labels")))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "score")
