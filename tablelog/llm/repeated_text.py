"""Remove long strings that repeat anywhere in a corpus, by sorting suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts elsewhere.
Sorting every suffix of a corpus would move each byte hundreds of times, so only
suffixes at anchors are sorted: the positions whose next ``GRAM`` bytes have the
smallest hash in some window of ``LENGTH`` bytes.  Equal windows have the same
anchor, so anchors whose gram occurs once need no further look.

For the others, the text after the anchor and the reversed text before it are
sorted.  A window around an anchor repeats if some other anchor agrees with it
far enough on both sides, which the common prefixes of neighbours in the two
orders tell for all windows at once.  Anchors whose whole surroundings are equal
are settled by a hash of these, and one of them stands for all.  A gram with
more different surroundings than one task should sort has the windows around its
anchors counted by 128-bit hashes instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.llm.hashing import BLOCK, between, mix, sums
from tablelog.llm.suffix_sort import sort_suffixes
from tablelog.llm.tables import id_key, id_of, map_slices, read_table, stored, text_key

LENGTH = 400
GRAM = 64
BEFORE = LENGTH - GRAM
# Different surroundings of one gram that are sorted in one task.
GROUP_MOST = 20_000
# Anchors whose windows are compared at once.
SORTED_AT_ONCE = 40_000


def _extreme(x: np.ndarray, width: int, op: np.ufunc, fill: int) -> np.ndarray:
    """Minimum or maximum of each window, from running ones within blocks of its width."""
    count = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, fill, np.uint64)
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = op.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = op.accumulate(rows, axis=1).ravel()
    return op(ahead[:count], behind[width - 1 : width - 1 + count])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of a text, and the hashes of their grams."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    data, width = np.frombuffer(text, np.uint8), BEFORE + 1
    # Blocks share all but one byte of a window, so every window lies in one.
    for at in range(0, len(data) - LENGTH + 1, BLOCK - LENGTH + 1):
        totals = sums(data[at : at + BLOCK])
        starts = np.arange(len(totals) - GRAM)
        grams = mix(between(totals, starts, starts + GRAM))
        least = _extreme(grams, width, np.minimum, 2**64 - 1)
        edge = np.zeros(width - 1, np.uint64)
        chosen = np.flatnonzero(
            _extreme(np.concatenate([edge, least, edge]), width, np.maximum, 0) == grams
        )
        places.append(chosen + at)
        hashes.append(grams[chosen])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _pairs(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def repeated_windows(after: list[bytes], before: list[bytes], groups: np.ndarray) -> np.ndarray:
    """Which windows around each anchor repeat around another of its group.

    ``before`` holds reversed text.  Column j stands for the window that starts
    j bytes before the anchor.
    """
    orders = []
    for texts, shared in ((after, GRAM), (before, 0)):
        order, common = [], []
        for a, b in zip(groups[:-1].tolist(), groups[1:].tolist()):
            for i, n in sort_suffixes(texts[a:b], shared):
                order.append(a + i)
                common.append(n)
            common[a] = -1
        orders.append((np.array(order), np.array(common)))
    (right, right_common), (left, left_common) = orders
    ends = np.array([len(t) for t in after])[:, None]
    room = np.array([len(t) for t in before])[:, None]
    j = np.arange(BEFORE + 1)
    found = np.zeros((len(after), BEFORE + 1), bool)
    ahead, behind = np.empty(len(after), np.int64), np.empty(len(after), np.int64)
    inside = (j <= room) & (LENGTH - j <= ends)
    for k in range(BEFORE + 1):
        # Anchors that agree for so many bytes have the same number.
        ahead[right] = np.cumsum(right_common < LENGTH - k)
        behind[left] = np.cumsum(left_common < k)
        use = np.flatnonzero(inside[:, k])
        both = ahead[use] * (len(after) + 1) + behind[use]
        order = np.argsort(both)
        same = np.diff(both[order]) == 0
        found[use[order[:-1][same]], k] = found[use[order[1:][same]], k] = True
    return found


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather sorted rows so that a gram's rows come together, many grams at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SORTED_AT_ONCE:
            rows = pd.concat(held)
            last = (rows["gram"] == rows["gram"].iloc[-1]).to_numpy()
            if not last.all():
                yield rows[~last]
                held = [rows[last]]
    if held:
        yield pd.concat(held)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_groups(batches):
        edges = np.flatnonzero(np.diff(rows["gram"].to_numpy())) + 1
        groups = np.concatenate([[0], edges, [len(rows)]])
        found = repeated_windows(rows["after"].tolist(), rows["before"].tolist(), groups)
        found[rows["n"].to_numpy() > 1] = False  # settled already; they served as partners
        edge = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
        (i, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        part = rows.iloc[i]
        yield pd.DataFrame(
            {
                "key": part["key"].to_numpy(),
                "version": part["version"].to_numpy(),
                "start": part["place"].to_numpy() - high + 1,
                "stop": part["place"].to_numpy() - low + LENGTH,
            }
        )


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        places, grams, digests = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], []
        for text in map(str.encode, batch["text"]):
            place, gram = anchors(text)
            places.append(place)
            grams.append(gram)
            digests += [
                xxhash.xxh3_128_digest(text[max(0, p - BEFORE) : p + LENGTH], min(p, BEFORE))
                for p in place.tolist()
            ]
        counts, around = list(map(len, places[1:])), _pairs(digests)
        yield pd.DataFrame(
            {
                "key": np.repeat(batch["key"].to_numpy(), counts),
                "version": np.repeat(batch["version"].to_numpy(), counts),
                "place": np.concatenate(places),
                "gram": np.concatenate(grams).view(np.int64),
                "around_a": around[:, 0],
                "around_b": around[:, 1],
            }
        )


def _cut_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["gram", "n", "key", "version", "place", "after", "before"]
    for batch in batches:
        rows = []
        for key, version, text, wanted in zip(*[batch[c] for c in ("key", "version", "text", "wanted")]):
            text = text.encode()
            for w in wanted:
                p = w["place"]
                before = text[max(0, p - BEFORE) : p][::-1]
                rows.append((w["gram"], w["n"], key, version, p, text[p : p + LENGTH], before))
            if len(rows) >= SORTED_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def _hash_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            keys, digests = [], []
            for r in batch[first : first + 500].itertuples():
                text, at = r.before[::-1] + r.after, r.place - len(r.before)
                for i in range(min(len(r.before), len(text) - LENGTH) + 1):
                    keys.append((r.key, r.version, at + i))
                    digests.append(xxhash.xxh3_128_digest(text[i : i + LENGTH]))
            out = pd.DataFrame(keys, columns=["key", "version", "start"])
            yield out.assign(window_a=_pairs(digests)[:, 0], window_b=_pairs(digests)[:, 1])


def repeated_spans(docs: DataFrame, group_most: int = GROUP_MOST) -> DataFrame:
    """Spans of bytes that repeat, for rows of (key, version, text): (key, version, start, stop).

    Spans of one text may overlap, and may pass its ends.
    """
    place = "key bigint, version bigint, place bigint"
    found = map_slices(
        docs.filter(F.octet_length("text") >= LENGTH),
        _find_anchors,
        f"{place}, gram bigint, around_a bigint, around_b bigint",
    )
    found = stored(found, "anchors")
    around = ["around_a", "around_b"]
    kinds = found.groupBy("gram", *around).agg(
        F.count("*").alias("n"), F.min(F.struct("key", "version", "place")).alias("one")
    )
    kinds = stored(kinds, "surroundings")
    copies = kinds.filter("n > 1").select(*around)
    whole = found.join(copies, around).select(
        "key",
        "version",
        (F.col("place") - BEFORE).alias("start"),
        (F.col("place") + LENGTH).alias("stop"),
    )

    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = (
        kinds.join(several, "gram")
        .select("one.*", "gram", "n", "kinds")
        .groupBy("key", "version")
        .agg(F.collect_list(F.struct("gram", "n", "place", "kinds")).alias("wanted"))
    )
    texts = docs.join(wanted, ["key", "version"])
    sides = f"gram bigint, n bigint, {place}, after binary, before binary"
    few = texts.withColumn("wanted", F.filter("wanted", lambda w: w["kinds"] <= group_most))
    sorted_ = map_slices(few, _cut_surroundings, sides).repartition("gram").sortWithinPartitions("gram")
    spans = "key bigint, version bigint, start bigint, stop bigint"
    near = sorted_.mapInPandas(_compare, spans)

    many = wanted.withColumn("wanted", F.filter("wanted", lambda w: w["kinds"] > group_most))
    many = docs.join(many.filter(F.size("wanted") > 0), ["key", "version"])
    windows = map_slices(many, _cut_surroundings, sides)
    hashed = "key bigint, version bigint, start bigint, window_a bigint, window_b bigint"
    windows = windows.mapInPandas(_hash_windows, hashed).distinct()
    again = windows.groupBy("window_a", "window_b").count().filter("count > 1").drop("count")
    counted = windows.join(again, ["window_a", "window_b"])
    return whole.union(near).union(
        counted.select("key", "version", "start", (F.col("start") + LENGTH).alias("stop"))
    )


def merged_spans(starts: np.ndarray, stops: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs that the spans cover within a text of ``length`` bytes."""
    out: list[tuple[int, int]] = []
    for i in np.argsort(starts, kind="stable").tolist():
        a, b = max(0, int(starts[i])), min(length, int(stops[i]))
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], b)
        else:
            out.append((a, b))
    return out


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text, starts, stops in batch[["key", "text", "starts", "stops"]].values.tolist():
            text, kept, at = text.encode(), [], 0
            spans = merged_spans(np.asarray(starts), np.asarray(stops), len(text))
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            kept.append(text[at:])
            rows.append((key, len(text), spans, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["key", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame, group_most: int = GROUP_MOST) -> DataFrame:
    """What is left of each text: (doc_id, n_bytes, spans, kept).

    ``spans`` are the maximal removed runs, ``kept`` the other bytes.  Null texts
    count as empty.  Every row is a document, so a repeated row repeats its text.
    """
    rows = docs.select(
        id_key(F.col("doc_id")).alias("key"),
        text_key(F.col("text")).alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    spans = repeated_spans(rows, group_most).groupBy("key", "version")
    spans = stored(
        spans.agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")), "spans"
    )
    none = F.array().cast("array<bigint>")
    found = rows.join(spans, ["key", "version"], "left").select(
        "key",
        "text",
        F.coalesce("starts", none).alias("starts"),
        F.coalesce("stops", none).alias("stops"),
    )
    kind = "key bigint, n_bytes bigint, spans array<struct<start:bigint,stop:bigint>>, kept binary"
    return map_slices(found, _remove, kind).select(id_of(F.col("key")).alias("doc_id"), "n_bytes", "spans", "kept")


def run_repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats, and a digest of what is left."""
    found = without_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.expr("0L"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
