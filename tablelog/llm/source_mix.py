"""Mix the sources of a corpus to target weights.

The words of each source are packed into blocks of a fixed length.  A mix has
output shards; each shard draws how many blocks it takes from each source from
a multinomial distribution whose totals meet the sources' targets.  The slots
so drawn map to blocks through a pseudorandom permutation of the source's block
numbers, a new one for each pass over the source, and the blocks join by number.

A source that must give more words than it has is passed more than once.  Its
words are taken equally often, up to one pass.  Equal input and seed give equal
mixes.  Null texts count as empty; a null source is a source of its own, which
sorts last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelog.llm.tables import SPACE, WORD, id_key, read_table, stored, text_key

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 512
SHARD_BLOCKS = 8192
SEED = 7
# Rows that one task orders when words are packed into blocks.
PACK_ROWS = 4_000
# Where a part stands in the mix: its shard, its block there, and its first word in the block.
ORDER = ("shard", "slot", "source_no", "at")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE
) -> DataFrame:
    """One row for each source: its size and the words that the mix should take.

    Sources in code-point order have the repeating ``weights`` and share
    ``share`` of all words.  A target ends at ``MOST_PASSES`` times the source's
    size; what is above it is shared out again by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # All windows below see one row for each source.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights))
    limit = F.col("source_size") * float(MOST_PASSES)
    # Sources reach their limits in this order as the words for a weight of 1 rise.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * share - F.coalesce(
        F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return (
        per_source.withColumns({"rank": rank, "weight": weight, "limit": limit})
        .withColumn("level", level)
        .withColumn("open", F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level")))
        .withColumn("level", F.first("open", ignorenulls=True).over(rising.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
        .select("source", F.col("rank").alias("source_no"), "source_size", "target")
    )


def shuffled(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1, a Feistel network walked into range."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2)
    half, mask = half.astype(np.uint64), (np.uint64(1) << half.astype(np.uint64)) - np.uint64(1)
    out, left = index.astype(np.uint64), np.arange(len(index))
    while len(left):
        x, h, m, s = out[left], half[left], mask[left], seed[left].astype(np.uint64)
        a, b = x >> h, x & m
        for turn in range(4):
            mixed = (b + s + np.uint64(turn * 0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            a, b = b, a ^ ((mixed >> np.uint64(29)) & m)
        out[left] = (a << h) | b
        left = left[out[left] >= size[left].astype(np.uint64)]
    return out.astype(np.int64)


def draw_slots(sources: DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """Blocks that each output shard takes: (shard, source_no, slot, block, length)."""
    want = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(want / F.col("source_size"))).otherwise(0)
    counted = (
        sources.withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("passes", passes.cast("bigint"))
        .withColumn("rest", want - F.col("passes") * F.col("source_size"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
    )
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = counted.withColumn(
        "shards", F.greatest(F.lit(1), F.ceil(F.sum("slots").over(every) / shard_blocks))
    ).filter("slots > 0")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                rng = np.random.default_rng([seed, zlib.crc32(str(r.source).encode()), r.source_no])
                n = rng.multinomial(r.slots, np.full(r.shards, 1 / r.shards))
                yield pd.DataFrame(
                    {"source_no": r.source_no, "shard": np.arange(r.shards), "first": n.cumsum() - n, "n": n}
                )[n > 0]

    runs = counted.select("source", "source_no", "slots", "shards").mapInPandas(
        draw, "source_no int, shard bigint, first bigint, n bigint"
    )

    @F.pandas_udf("bigint")
    def place(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(shuffled(index.to_numpy(), size.to_numpy(), key.to_numpy()), dtype="int64")

    block_no = F.col("slot") % F.col("blocks")
    turn = F.floor(F.col("slot") / F.col("blocks"))
    key = F.abs(F.hash(F.lit(seed), "source_no", turn)).cast("bigint")
    # Only whole blocks change places, so a short last block cannot upset a part pass.
    whole = F.floor(F.col("source_size") / block)
    moved = place(F.least(block_no, F.greatest(whole - 1, F.lit(0))), F.greatest(whole, F.lit(1)), key)
    rest = F.when(turn == F.col("passes"), F.col("rest") - block_no * block).otherwise(F.lit(block))
    return (
        runs.repartition("shard", "source_no")
        .withColumn("slot", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
        .join(counted.select("source_no", "source_size", "blocks", "passes", "rest"), "source_no")
        .select(
            "shard",
            "source_no",
            "slot",
            F.when(block_no < whole, moved).otherwise(whole).alias("block"),
            F.least(F.lit(block), rest).cast("bigint").alias("length"),
        )
    )


def pack_blocks(sizes: DataFrame, block: int) -> DataFrame:
    """Which words of which rows fill each block: (row, source_no, block, from_word, at, n).

    ``sizes`` has row, source_no, order_key and size.  Rows follow one another in
    order_key; sums over buckets of rows keep a large source out of any one task.
    """
    buckets = max(1, sizes.count() // PACK_ROWS)
    sizes = sizes.withColumn("bucket", F.pmod(F.col("order_key"), F.lit(buckets)))
    totals = sizes.groupBy("source_no", "bucket").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("source_no").orderBy("bucket")
    totals = totals.withColumn("base", F.sum("total").over(before) - F.col("total")).drop("total")
    inside = Window.partitionBy("source_no", "bucket").orderBy("order_key", "row")
    start = F.col("base") + F.sum("size").over(inside) - F.col("size")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    begin = F.greatest(F.col("start"), F.col("block") * block)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
    return (
        sizes.filter("size > 0")
        .join(totals, ["source_no", "bucket"])
        .withColumn("start", start)
        .withColumn("block", F.explode(F.sequence(first, last)))
        .select(
            "row",
            "source_no",
            "block",
            (begin - F.col("start")).alias("from_word"),
            (begin - F.col("block") * block).alias("at"),
            (end - begin).alias("n"),
        )
    )


def mix(
    numbered: DataFrame, block: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix from rows of (row, source, order_key, size).

    Returns the targets of the sources, and the mix: which words of which row
    stand where, as (shard, slot, source_no, row, from_word, n).
    """
    targets = stored(source_targets(numbered), "targets")
    known = targets.select(F.col("source").alias("name"), "source_no")
    rows = numbered.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    slots = draw_slots(targets, block, shard_blocks, seed)
    n = F.least(F.col("n"), F.col("length") - F.col("at"))
    taken = (
        slots.join(pack_blocks(rows, block), ["source_no", "block"])
        .withColumn("n", n)
        .filter("n > 0")
        .select("shard", "slot", "source_no", "row", "from_word", "at", "n")
    )
    return targets, taken


def numbered_rows(docs: DataFrame, *keep: str) -> DataFrame:
    """Store the size of each row and a number for it, with the columns to keep."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return stored(
        docs.select(
            *keep,
            F.monotonically_increasing_id().alias("row"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
            F.xxhash64(id_key(F.col("doc_id")), text_key(text)).alias("order_key"),
        ),
        "sizes",
    )


def mixed_parts(docs: DataFrame) -> DataFrame:
    """The mix itself: a row for each part of a text it takes, with the columns of ``docs`` and ``ORDER``.

    A part is the words that one block holds of the text, with the white space
    after them; a text taken whole within a block comes as it is.
    """
    columns = docs.columns
    held = numbered_rows(docs.select(F.struct(*columns).alias("doc"), "doc_id", "text", "source"), "doc", "source")
    _, taken = mix(held.drop("doc"))
    parts = taken.groupBy("row").agg(F.collect_list(F.struct("from_word", "n", *ORDER)).alias("parts"))
    words = F.regexp_extract_all("doc.text", F.lit(f"(?:^{SPACE})?{WORD}(?:{SPACE})?"), F.lit(0))
    cut = F.array_join(F.slice("words", F.col("part.from_word").cast("int") + 1, F.col("part.n").cast("int")), "")
    mixed = (
        held.join(parts, "row")
        .select("doc", F.transform("parts", lambda p: p).alias("parts"), words.alias("words"))
        .select("doc", F.explode("parts").alias("part"), "words")
        .select("doc", cut.alias("text"), "part")
    )
    kept = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return mixed.select(
        *[
            kept.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c)
            for c in columns
        ],
        *[F.col("part")[c].alias(c) for c in ORDER],
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The parts of the mix with the columns of ``docs``: shard after shard, each in the order of its slots."""
    # Own columns of the documents make way for the places meanwhile.
    aside = {c: f"{c}{'_' * max(map(len, docs.columns))}" for c in docs.columns if c in ORDER}
    parts = mixed_parts(docs.withColumnsRenamed(aside)).orderBy(*ORDER)
    return parts.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document, and its source's target."""
    rows = numbered_rows(read_table(spark, base_dir, "documents"), "doc_id", "source")
    targets, taken = mix(rows.drop("doc_id"))
    per_row = taken.groupBy("row").agg(F.sum("n").alias("taken"))
    known = targets.select(F.col("source").alias("name"), "source_size", "target")
    return (
        rows.join(known, F.col("source").eqNullSafe(F.col("name")))
        .join(per_row, "row", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            F.col("target").cast("double").alias("target"),
            F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
            "source",
        )
    )
