"""Phrases whose words stand together more often than their parts would suggest.

Phrases of two to four words are counted exactly in counting quotient filters.
A word has a numeric id, and the ids of a phrase are permuted by an invertible
step that spreads them evenly.  The leading bits, the quotient, say where a
counter lies and are not stored; the rest, the full remainder, is.  So each
counter is small and the phrase can be read back from it: nothing is estimated.
Every task counts its share of the texts in such filters, cut into ranges of
quotients, and the sorted filters of one range are merged.

Longer phrases cannot be more frequent than their parts.  Phrases are therefore
counted by length, and only where the parts may be frequent.  That is looked up
in a bitmap of fixed size, which may let rare phrases pass but stops no other.

Counts are kept for each language by itself; null languages count as ``und``,
null texts as empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelog.llm.hashing import BASE, mix
from tablelog.llm.tables import read_table, stored

LONGEST = 4
LEAST_FREQUENT = 30
ABSORBED = 80  # percent of a phrase's occurrences that lie in one longer phrase
MOST_PHRASES = 2000

# Pieces end at punctuation and line ends, words at spaces and tabs.  The byte
# 0xFF is in no UTF-8 text and marks the end of a piece.
ENDS = b".,;:!?\n\v\f\r"
TO_WORDS = bytes.maketrans(ENDS, b" " * len(ENDS))
TO_PIECES = bytes.maketrans(ENDS, b"\xff" * len(ENDS))

# Bounds of what a task holds: distinct words, and words of text at once.
HELD_WORDS = 300_000
HELD_TOKENS = 1_000_000
RANGE_TOKENS = 2_000_000
# Bits of the bitmap that says which phrases may be frequent (8 MiB).
SLOTS = 1 << 26


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Language and lower-case text of each row, one at a time; A-Z count as a-z."""
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            yield lang.as_py(), text.as_py().lower()


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word: (lang, word, f)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.RecordBatch]:
            for lang, words in held.items():
                columns = [[lang] * len(words), [w.decode() for w in words], list(words.values())]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["lang", "word", "f"])

        held: dict[str, Counter] = {}
        for lang, text in _rows(batches):
            held.setdefault(lang, Counter()).update(text.translate(TO_WORDS).split())
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from found()
                held.clear()
        yield from found()

    parts = texts.mapInArrow(count, "lang string, word string, f bigint")
    return parts.groupBy("lang", "word").agg(F.sum("f").alias("f"))


@dataclass
class WordIds:
    """Ids of words by hash; ``seed`` is chosen so that no two words share one."""

    width: int  # bytes
    seed: int
    live: np.ndarray | None = None
    held: dict[str, dict[bytes, int]] = field(default_factory=dict)

    def column(self, lang: str, word: str) -> Column:
        return F.xxhash64(F.lit(str(self.seed)), lang, word).bitwiseAND(F.lit((1 << 8 * self.width) - 1))

    def of(self, lang: str, words: list[bytes]) -> np.ndarray:
        """Ids of words; ends of pieces and words that are surely rare give 0."""
        known = self.held.setdefault(lang, {b"\xff": 0})
        if len(known) > HELD_WORDS:
            known.clear()
            known[b"\xff"] = 0
        new = [w for w in set(words) if w not in known]
        seed = xxhash.xxh64_intdigest(lang, xxhash.xxh64_intdigest(str(self.seed), 42))
        ids = np.array([xxhash.xxh64_intdigest(w, seed) for w in new], np.uint64) & np.uint64((1 << 8 * self.width) - 1)
        known.update(zip(new, np.where(is_live(self.live, ids), ids, 0).tolist()))
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def number_words(words: DataFrame) -> WordIds:
    """Ids short enough to be compact and checked to tell all words apart."""
    width = min(8, (2 * words.count().bit_length() + 9) // 8)
    for seed in range(100):
        ids = WordIds(width, seed)
        taken = words.groupBy(ids.column("lang", "word").alias("id")).agg(F.count("*").alias("n"))
        if taken.filter("n > 1 or id = 0").isEmpty():
            return ids
    raise RuntimeError("no hash tells all words apart")


def permute(ids: list[np.ndarray], width: int) -> np.ndarray:
    """The first id, spread evenly by the others; doing it again gives back the id."""
    spread = np.zeros(len(ids[0]), np.uint64)
    for column in ids[1:]:
        spread = mix(spread * np.uint64(BASE) + column)
    return ids[0] ^ (spread & np.uint64((1 << 8 * width) - 1))


def is_live(bitmap: np.ndarray, lead: np.ndarray) -> np.ndarray:
    slot = lead & np.uint64(SLOTS - 1)
    return bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0


def live_slots(lead: DataFrame) -> np.ndarray:
    """The bitmap of a table's permuted leading ids; its size is fixed."""
    slot = F.col("lead").bitwiseAND(F.lit(SLOTS - 1)) + 1
    parts = lead.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    out = np.zeros(SLOTS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        at = (row.part - 1) * len(bits)
        out[at : at + len(bits)] = bits
    return out


def total(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct rows of ``columns`` with the sums of their counts."""
    if not len(counts):
        return columns, counts
    order = np.argsort(columns[0], kind="stable")
    for _ in range(2):
        rows = [c[order] for c in columns]
        first = np.append(True, np.any([c[1:] != c[:-1] for c in rows], axis=0))
        if (first[1:] == (rows[0][1:] != rows[0][:-1])).all():
            break
        # Different phrases with the same leading id: sort by all ids.
        order = np.lexsort(columns[::-1])
    return [c[first] for c in rows], np.add.reduceat(counts[order], np.flatnonzero(first))


def _short(numbers: np.ndarray, width: int) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _long(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((size, 8), np.uint8)
    out[:, : len(data) // size] = np.frombuffer(data, np.uint8).reshape(size, -1)
    return out.view("<u8")[:, 0]


def pack(columns: list[np.ndarray], counts: np.ndarray, bits: int, width: int) -> dict[str, object]:
    """A counting quotient filter of sorted rows, whose leading ids have ``bits`` bits.

    The quotient has about as many values as there are rows.  It is kept as one
    set bit for each row, moved on by one for each step of the quotient.
    """
    size = len(counts)
    kept = max(0, -(-(bits - size.bit_length()) // 8))  # bytes of the remainder
    quotient = (columns[0] >> np.uint64(8 * kept)).astype(np.int64) if kept < 8 else np.zeros(size, np.int64)
    places = np.zeros(int(quotient[-1]) + size, np.uint8)
    places[quotient + np.arange(size)] = 1
    return {
        "size": size,
        "places": np.packbits(places).tobytes(),
        "remainders": _short(columns[0], kept),
        "others": b"".join(_short(c, width) for c in columns[1:]),
        "counts": _short(counts, (int(counts.max()).bit_length() + 7) // 8),
    }


def unpack(row: dict[str, object], width: int) -> tuple[list[np.ndarray], np.ndarray]:
    size, others = row["size"], row["others"]
    places = np.flatnonzero(np.unpackbits(np.frombuffer(row["places"], np.uint8)))
    kept = len(row["remainders"]) // size
    lead = (places - np.arange(size)).astype(np.uint64) << np.uint64(8 * kept)
    step = size * width
    rest = [_long(others[at : at + step], size) for at in range(0, len(others), step)]
    return [lead | _long(row["remainders"], size) if kept else lead, *rest], _long(row["counts"], size)


FILTER = "range bigint, size bigint, places binary, remainders binary, others binary, counts binary"


def count_phrases(texts: DataFrame, ids: WordIds, live: list[np.ndarray], tokens: int) -> DataFrame:
    """Frequent phrases of ``len(live) + 1`` words: (ids, lead, f).

    ``live`` has the bitmaps of all shorter lengths, ``tokens`` is the number of
    words, which decides into how many ranges the filters are cut.
    """
    length, width = len(live) + 1, ids.width
    cut = min(8 * width, max(4, (tokens // RANGE_TOKENS).bit_length()))
    bits = 8 * width - cut
    shared = texts.sparkSession.sparkContext.broadcast((live[0], live[-1]))

    def filters(stream: np.ndarray) -> Iterator[dict[str, object]]:
        windows = [stream[i : len(stream) - length + 1 + i] for i in range(length)]
        whole = np.all([w > 0 for w in windows], axis=0)
        windows = [w[whole] for w in windows]
        if length > 2:
            bitmap = shared.value[1]
            may = is_live(bitmap, permute(windows[:-1], width)) & is_live(bitmap, permute(windows[1:], width))
            windows = [w[may] for w in windows]
        lead = permute(windows, width)
        rows, counts = total([lead, *windows[1:]], np.ones(len(lead), np.int64))
        part = rows[0] >> np.uint64(bits)
        edges = np.searchsorted(part, np.arange((1 << cut) + 1).astype(np.uint64))
        for k in np.flatnonzero(np.diff(edges)):
            own = slice(edges[k], edges[k + 1])
            low = rows[0][own] & np.uint64((1 << bits) - 1)
            yield {"range": int(k), **pack([low, *(r[own] for r in rows[1:])], counts[own], bits, width)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WordIds(width, ids.seed, shared.value[0])
        schema = pa.schema({c: pa.int64() if c in ("range", "size") else pa.binary() for c in names})
        held, n = [], 0
        for lang, text in _rows(batches):
            words = text.translate(TO_PIECES).replace(b"\xff", b" \xff ").split()
            held += [own.of(lang, words), np.zeros(1, np.uint64)]
            n += len(words)
            if n >= HELD_TOKENS:
                yield pa.RecordBatch.from_pylist(list(filters(np.concatenate(held))), schema)
                held, n = [], 0
        if n:
            yield pa.RecordBatch.from_pylist(list(filters(np.concatenate(held))), schema)

    def merge(group: pa.Table) -> pa.Table:
        parts = [unpack(row, width) for row in group.to_pylist()]
        rows, counts = total(
            [np.concatenate(c) for c in zip(*(p[0] for p in parts))], np.concatenate([p[1] for p in parts])
        )
        often = counts >= LEAST_FREQUENT
        rest, counts = [r[often] for r in rows[1:]], counts[often]
        lead = rows[0][often] | np.uint64(group["range"][0].as_py() << bits)
        phrase = np.stack([permute([lead, *rest], width), *rest], axis=1).astype(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * length, phrase.ravel())
        columns = [lists, pa.array(lead.astype(np.int64)), pa.array(counts.astype(np.int64))]
        return pa.Table.from_arrays(columns, ["ids", "lead", "f"])

    names = [c.split()[0] for c in FILTER.split(", ")]
    found = texts.mapInArrow(count, FILTER)
    return found.groupBy("range").applyInArrow(merge, "ids array<bigint>, lead bigint, f bigint")


def mine_phrases(docs: DataFrame) -> DataFrame:
    """All candidates that stay: (lang, phrase, a, l, r, n, score).

    A phrase of ``a`` occurrences is cut where its parts, with ``l`` and ``r``,
    bind least; the score compares it with them.  A phrase that mostly occurs in
    one longer phrase is left out.  Tables without words give no rows.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    words = stored(count_words(texts), "words")
    ids = number_words(words)
    sizes = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "sizes")
    tokens = sizes.agg(F.sum("n")).first()[0] or 0
    words = words.filter(F.col("f") >= LEAST_FREQUENT).withColumn("id", ids.column("lang", "word"))

    counts, live = words.select(F.array("id").alias("ids"), "f"), [live_slots(words.select(F.col("id").alias("lead")))]
    phrases = None
    for length in range(2, LONGEST + 1):
        found = stored(count_phrases(texts, ids, live, tokens), f"phrases_{length}")
        phrases = found if phrases is None else phrases.union(found)
        if length < LONGEST:
            live.append(live_slots(found))
    phrases = phrases.select("ids", F.col("f").alias("a"))
    counts = counts.union(phrases)

    size = F.size("ids")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    left, right = F.slice("ids", F.lit(1), F.col("k")), F.slice("ids", F.col("k") + 1, size - F.col("k"))
    cuts = cuts.withColumns({"left": left, "right": right})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("ids").alias(side), F.col("f").alias(name)), side)
    # Decimals hold the products exactly.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.filter(size > 2).withColumn("m", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)))
    around = inner.groupBy(F.slice("ids", F.col("at"), F.col("m")).alias("ids")).agg(F.max("a").alias("most"))
    stays = F.expr(f"most is null or cast(100 as decimal(3,0)) * most < cast({ABSORBED} as decimal(3,0)) * a")
    scored = scored.join(around, "ids", "left").filter(stays)

    each = scored.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = each.groupBy("lang", "ids", "a", "cut").agg(spelled.alias("phrase"))
    return named.join(F.broadcast(sizes), "lang").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )


def run_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language that bind most."""
    found = mine_phrases(read_table(spark, base_dir, "documents"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = found.withColumn("rank", place.cast("bigint")).filter(F.col("rank") <= MOST_PHRASES)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
