"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``k`` smallest distinct 64-bit hashes of a text's shingles,
ascending.  Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of distinct shingles.
A text with fewer words than a shingle is one shingle; a text without words
(null, empty or white space) has an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelog.llm.tables import SPACE, id_key, id_of, in_order, read_table, text_key

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def bottom_k(text: Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Sketch of one text."""
    hashes = F.transform(
        F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != ""),
        lambda w: F.xxhash64(w),
    )

    def of_words(h: Column) -> Column:
        several = F.transform(
            F.sequence(F.lit(0), F.size(h) - words),
            lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]),
        )
        return F.when(F.size(h) >= words, several).when(F.size(h) > 0, F.array(F.xxhash64(h)))

    # A one-element array binds the word hashes once for all their uses.
    shingles = F.coalesce(
        F.get(F.transform(F.array(hashes), of_words), F.lit(0)), F.array().cast("array<bigint>")
    )
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two texts' shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike."""
    union = merge(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` holds too; 1 for an empty ``a``."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), both / distinct_shingles(a, k))
    )


def as_text(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def following(docs: DataFrame) -> DataFrame:
    """Each document's successor in ascending (key, version); the first follows the last.

    Keeps the other columns and adds next_key and next_version.
    """
    placed = in_order(docs, "key", "version")
    one = F.struct("key", "version")
    w = Window.partitionBy("part").orderBy("place")
    # One row for each part: the first document of the next part that has any.
    firsts = placed.filter("place = 1").select("part", one.alias("first"))
    order = Window.orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select(
        "part", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("after")
    )
    return (
        placed.withColumn("next", F.lead(one).over(w))
        .join(after, "part")
        .withColumn("next", F.coalesce("next", "after"))
        .withColumns({"next_key": F.col("next.key"), "next_version": F.col("next.version")})
        .drop("next", "after", "part", "place")
    )


def compare_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint each text, and the text after an edit that replaces its end.

    The edit swaps the last quarter of the characters for the first as many of
    the next document.  Every row gives one row.  Those with equal doc_id and text
    have the same next document, the one after them all; rows that share only the
    doc_id are documents of their own.  A null doc_id sorts first.
    """
    base = docs.select(
        id_key(F.col("doc_id")).alias("key"),
        text_key(F.col("text")).alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
        bottom_k(F.col("text"), k).alias("sketch"),
    )
    sizes = base.select(
        "key", "version", F.floor(F.char_length("text") / 4).cast("int").alias("cut")
    ).distinct()
    links = following(sizes)
    heads = (
        links.withColumnsRenamed({"key": "of_key", "version": "of_version"})
        .withColumnsRenamed({"next_key": "key", "next_version": "version"})
        .join(base, ["key", "version"])
        .select(
            F.col("of_key").alias("key"),
            F.col("of_version").alias("version"),
            "cut",
            F.substring("text", F.lit(1), F.col("cut")).alias("head"),
            F.col("sketch").alias("next_sketch"),
        )
        .dropDuplicates(["key", "version"])
    )
    n = F.char_length("text")
    return (
        base.join(heads, ["key", "version"])
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), n - F.col("cut")), "head"))
        .select(
            id_of(F.col("key")).alias("doc_id"),
            n.alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "sketch",
            bottom_k(F.col("edited"), k).alias("edited_sketch"),
            "next_sketch",
        )
    )


def run_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, with likeness to their edited and next texts."""
    found = compare_edits(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        F.col("n_chars").cast("bigint").alias("n_chars"),
        "edited_sha256",
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
        containment(F.col("edited_sketch"), F.col("sketch")).alias("edited_contained"),
    )
