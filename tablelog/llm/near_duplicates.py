"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact checks.

Documents are sets of word shingles.  Those with equal sets are joined first, so
copies cost no more than one document.  Signatures of the rest are cut into
bands; documents that share a band are candidates.  Their signatures are then
compared a batch at a time, and a pair is dropped as soon as the posterior
probability that it is similar enough falls below a chosen miss probability.
The full sets of what remains decide.

Within a band's group every document is first compared with the smallest id
only.  Groups of near copies become one component that way.  Members that are
then still in different components are compared if they share one of their
rarest shingles, as all similar sets do, so no link that could join two
components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablelog.llm.components import components
from tablelog.llm.hashing import BASE, mix, shingles
from tablelog.llm.tables import only_near, read_table, stored, text_key

HASHES = 256
BATCH = 32
MISSED = 1e-4
SEED = 11


def band_rows(percent: int, missed: float = MISSED) -> int:
    """Longest bands that miss a pair of this similarity with at most this probability."""
    fits = lambda r: (1 - (percent / 100) ** r) ** (HASHES // r) <= missed
    return max((r for r in range(1, 33) if fits(r)), default=1)


def least_matches(percent: int, missed: float = MISSED) -> list[int]:
    """Matches needed after each batch to keep a pair.

    With a uniform prior, the similarity after m matches in n hashes has the
    distribution Beta(m + 1, n - m + 1), whose tail is a binomial sum.
    """
    t, needed = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        at_most = np.cumsum([comb(n + 1, i) * t**i * (1 - t) ** (n + 1 - i) for i in range(n + 1)])
        needed.append(int(np.argmax(at_most >= missed)))
    return needed


def in_bytes(name: str = "text") -> Column:
    """Texts as UTF-8.  Tasks take them one by one from Arrow, without a copy of a whole batch."""
    return F.coalesce(name, F.lit("")).cast("binary")


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Set size, a fingerprint of the whole set, hashed bands and a signature of each row.

    The signature keeps a byte of each MinHash.  Unequal ones agree once in 256
    times, which can only keep a pair that the exact check then drops.
    """
    factors = np.random.default_rng(SEED).integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)

    rows = band_rows(percent)

    row = StructType.fromDDL("n bigint, set_a bigint, set_b bigint, bands array<bigint>, signature binary")
    kind = to_arrow_type(row)

    @F.arrow_udf(row)
    def sketch(texts: pa.Array) -> pa.Array:
        found_rows = []
        for text in texts:
            found = shingles(text.as_py(), words)
            low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
            small = (found >> np.uint64(32)).astype(np.uint32)
            for at in range(0, len(small), 1024):
                low = np.minimum(low, (small[None, at : at + 1024] * factors[:, None]).min(axis=1))
            a, b = found.sum(dtype=np.uint64), (found * (found | np.uint64(1))).sum(dtype=np.uint64)
            cut = low[: HASHES // rows * rows].reshape(-1, rows).astype(np.uint64)
            bands = np.arange(len(cut), dtype=np.uint64)
            for column in cut.T:
                bands = mix(bands * np.uint64(BASE) + column)
            found_rows.append(
                (
                    len(found),
                    int(a.view(np.int64)),
                    int(b.view(np.int64)),
                    bands.view(np.int64),
                    low.astype(np.uint8).tobytes(),
                )
            )
        return pa.array(found_rows, kind)

    return docs.select("doc_id", sketch(in_bytes()).alias("s")).select("doc_id", "s.*")


def likely(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that sequential comparison of their signatures does not rule out."""
    needed = least_matches(percent)

    @F.pandas_udf("boolean")
    def keep(a: pd.Series, b: pd.Series) -> pd.Series:
        left = np.arange(len(a))
        x = np.frombuffer(b"".join(a), np.uint8).reshape(-1, HASHES)
        y = np.frombuffer(b"".join(b), np.uint8).reshape(-1, HASHES)
        matches = np.zeros(len(a), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches[left] += (x[left, part] == y[left, part]).sum(axis=1)
            left = left[matches[left] >= least]
        return pd.Series(np.isin(np.arange(len(a)), left))

    signatures = only_near(signatures, pairs.select("a").union(pairs.select("b")))
    of = lambda side: signatures.select(F.col("doc_id").alias(side), F.col("signature").alias(f"of_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(keep("of_a", "of_b")).select("a", "b").distinct()


def similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""

    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        last, held, out = None, None, []
        for x, y in zip(a, b):
            if (x := x.as_py()) != last:
                last, held = x, shingles(x, words)
            other = shingles(y.as_py(), words)
            both = len(np.intersect1d(held, other, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(held) + len(other) - both))
        return pa.array(out, pa.bool_())

    pairs = stored(pairs, "likely")
    docs = only_near(docs, pairs.select("a").union(pairs.select("b")))
    of = lambda side: docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"of_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(check(in_bytes("of_a"), in_bytes("of_b"))).select("a", "b")


def sharing_rare(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` in different parts that can reach the similarity.

    Similar sets differ in few shingles.  So if each set is sorted by how many
    sets hold a shingle, two similar ones share one among their first few.
    Passages that many documents quote sort last and make no pairs.
    """

    one = ["doc_id", "part", "key", "n"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *ids, text in zip(*[batch[c] for c in (*one[:3], "text")]):
                found = shingles(text.as_py(), words).view(np.int64)
                for at in range(0, len(found), 100_000):
                    part = found[at : at + 100_000]
                    same = [np.full(len(part), i, np.int64) for i in (*[i.as_py() for i in ids], len(found))]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, (*same, part))), [*one, "shingle"])

    texts = only_near(docs, members.select("doc_id")).join(members.select("doc_id", "part"), "doc_id")
    texts = texts.select(
        F.col("doc_id").cast("bigint"), F.col("part").cast("bigint"), text_key(F.col("text")).alias("key"), in_bytes().alias("text")
    )
    held = stored(texts.mapInArrow(each, ", ".join(f"{c} bigint" for c in (*one, "shingle"))), "held")
    shared = held.groupBy("shingle").agg(F.count("*").alias("m")).filter("m > 1")
    common = F.array_sort(F.collect_set(F.struct("m", "shingle"))).alias("common")
    sets = held.join(shared, "shingle").groupBy(*one).agg(common)
    # ``place`` counts from 0 in the whole order, which starts with what no other set holds.
    first = sets.select(*one, F.size("common").alias("m"), F.posexplode("common"))
    first = first.select("doc_id", "part", "n", F.expr("n - m + pos").alias("place"), "col.shingle")
    first = stored(first.filter(f"place <= n - ceil(n * {percent} / 100)"), "first")
    # At the first shingle that two sets share, ``n - place`` is the most they can share.
    enough = f"{100 + percent} * least(n - place, n_b - place_b) >= {percent} * (n + n_b)"
    other = first.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "part", "n", "place")])
    return (
        first.filter(f"{100 + percent} * (n - place) >= {2 * percent} * n")  # the smaller set
        .join(other, "shingle")
        .filter(f"part != part_b and (n < n_b or n = n_b and doc_id < doc_id_b) and {enough}")
        .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of each row: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if their sets of ``words``-word shingles share
    ``percent`` % of their union; a component is what links reach, named by its
    smallest doc_id, which is the one kept.  Documents without words are linked
    with nothing.  A null doc_id is kept and is its own (null) component.  Rows
    that share a doc_id are one document, linked if any of its texts is.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Without words, each id has a set of its own.
    own = F.when(F.col("n") > 0, F.col("set_a")).otherwise(F.col("doc_id"))
    rows = stored(sketches(docs, words, percent).withColumn("set_a", own), "sketches")
    same = ["n", "set_a", "set_b"]
    sets = rows.groupBy(*same).agg(F.min("doc_id").alias("first")).dropna()
    firsts = stored(sets, "sets")
    one = rows.filter("n > 0").join(firsts, [*same]).filter("doc_id = first").dropDuplicates(same)
    signatures = stored(one.select("doc_id", "bands", "signature"), "signatures")

    # An id with several sets links them.
    a_set = F.xxhash64(*same)
    several = rows.groupBy("doc_id").agg(F.min(a_set).alias("x"), F.max(a_set).alias("y")).filter("x != y")
    texts = rows.join(several.select("doc_id"), "doc_id").join(firsts, same)
    shared = stored(texts.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(), "shared")

    bands = signatures.select("doc_id", F.explode("bands").alias("band"))
    groups = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("m")).filter("m > 1")
    members = stored(bands.join(groups.drop("m"), "band"), "bands")

    tried = stored(
        members.filter("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct(), "pairs"
    )
    links = stored(similar(likely(tried, signatures, percent), docs, words, percent), "similar").union(shared)
    found = components(links)

    # Members of a band's group that the first links left in different components.
    parts = members.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("part")
    )
    split = parts.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y")).filter("x != y")
    apart = stored(parts.join(split.select("band"), "band").select("doc_id", "part").distinct(), "apart")
    rest = sharing_rare(apart, docs, words, percent).join(tried, ["a", "b"], "left_anti")
    more = stored(similar(likely(rest, signatures, percent), docs, words, percent), "similar")
    found = components(links.union(more)).withColumnRenamed("id", "first")

    named = firsts.join(found, "first", "left").select(*same, F.coalesce("component", "first").alias("part"))
    component = F.coalesce("part", "doc_id")
    return rows.join(named, same, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that stay when each component keeps one, with their own columns.

    Of the rows that share the id of a document that stays, the one with the
    smallest hash of its text stays.  Rows without an id all do.
    """
    gone = near_duplicates(docs, words, percent).filter("not kept").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    # Only rows of repeated ids are moved.
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("times")).filter("times > 1 and doc_id is not null")
    repeated = repeated.select("doc_id")
    first = F.min_by(F.struct(*docs.columns), text_key(F.col("text"))).alias("row")
    rest = left.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first).select("row.*")
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(rest)


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=3, percent=85)
