"""How document filters interact, for every order in which they can be applied.

A filter removes less if others ran before it.  The audit reduces the corpus to
cells: documents of one part that fail the same set of filters (a bit mask).
Each cell then folds across the array of all orders, which travels as a literal
with the plan, into one weighted struct for every order and step.  Elementwise
sums over a part's cells give the report.  With five filters a part has at most
32 cells and 600 structs, however many documents there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.llm.tables import SPACE, id_key, read_table

# Filters in the order of their bits; the last one looks at the whole table.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

LEAST_WORDS = 200
LEAST_DISTINCT = 50  # percent of the words
MOST_CAPITALS = 3  # percent of the code points
SYMBOLS = r"[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as a bit mask."""
    words = F.filter(F.split(text, SPACE), lambda word: word != "")

    def mask(s: Column) -> Column:
        n = F.size(s["words"])
        capitals = F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))
        fails = [
            n < LEAST_WORDS,
            100 * F.size(F.array_distinct(s["words"])) < LEAST_DISTINCT * n,
            100 * capitals.cast("bigint") > MOST_CAPITALS * F.char_length(text),
            text.rlike(SYMBOLS),
        ]
        return sum(F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails))

    return F.get(F.transform(F.array(F.struct(words.alias("words"))), mask), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: (part, mask, n, good, toxic).

    A copy of an earlier text is told by the digest of the text.  Only counts and
    the smallest id of each text are moved by it, so piles of copies stay small.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        id_key(F.col("doc_id")).alias("id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        text_failures(text).alias("mask"),
    )
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    marks = labels.groupBy(id_key(F.col("doc_id")).alias("id")).agg(
        *[F.coalesce(F.max(c) == 1, F.lit(False)).alias(c) for c in ("quality", "toxic")]
    )
    rows = rows.join(marks, "id", "left").fillna(False, ["quality", "toxic"])

    alike = ["digest", "part", "mask", "quality", "toxic"]
    first = F.min(F.struct("id", "n")).alias("first")
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("n"), first)
    # A text has as many groups as there are parts and labels.
    texts = groups.groupBy("digest").agg(
        F.min("first.id").alias("least"), F.collect_list(F.struct(*alike[1:], "n", "first")).alias("groups")
    )
    groups = texts.select("least", F.inline("groups"))
    fresh = F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("mask"), fresh.alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(REPEATED)).alias("mask"), (F.col("n") - fresh).alias("n")),
    )
    cells = groups.select("part", "quality", "toxic", F.inline(split)).filter("n > 0")
    return cells.groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("quality"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def across_orders(mask: Column, n: Column, good: Column, toxic: Column) -> Column:
    """One cell's documents at every step of every order: 600 structs."""
    none = F.lit(0).cast("bigint")
    if_so = lambda condition, count: F.when(condition, count).otherwise(none)

    def step(state: Column, bit: Column) -> Column:
        fails = F.getbit(mask, bit) == 1
        here = state["left"] & fails
        counts = [
            if_so(state["left"] & ~fails, n),
            if_so(here, n),
            if_so(~state["left"] & fails, n),
            if_so(fails & (F.bit_count(mask) == 1), n),
            if_so(here, good),
            if_so(here, toxic),
        ]
        found = F.struct(bit.alias("filter"), *[c.alias(name) for name, c in zip(COUNTS, counts)])
        return F.struct(
            (state["left"] & ~fails).alias("left"), F.concat(state["steps"], F.array(found)).alias("steps")
        )

    kind = f"array<struct<filter:int,{','.join(f'{c}:bigint' for c in COUNTS)}>>"
    start = F.struct(F.lit(True).alias("left"), F.array().cast(kind).alias("steps"))
    orders = F.array(*[F.array(*[F.lit(FILTERS.index(f)) for f in order]) for order in ORDERS])
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda s: s["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, per language.

    Null texts count as empty, null languages as the empty part.  Repeated rows
    count each; rows of one id with the same text are no copies of each other.  A
    null id counts as the smallest.  Documents without labels are neither good
    nor toxic.  An empty table gives no parts.
    """
    cells = failure_cells(docs, labels).select(
        "part", across_orders(*map(F.col, ("mask", "n", "good", "toxic"))).alias("steps")
    )
    add = lambda a, b: F.struct(a["filter"].alias("filter"), *[(a[c] + b[c]).alias(c) for c in COUNTS])
    merged = F.aggregate(
        F.slice("cells", F.lit(2), F.size("cells")), F.get("cells", F.lit(0)), lambda a, b: F.zip_with(a, b, add)
    )
    parts = cells.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", merged.alias("steps"))

    def over_all_orders(bit: Column) -> Column:
        own = F.filter("steps", lambda s: s["filter"] == bit)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda total, s: total + s["removed"])

    bits = F.sequence(F.lit(0), F.lit(len(FILTERS) - 1))
    rows = parts.withColumn("totals", F.transform(bits, over_all_orders))
    rows = rows.select("part", "totals", F.posexplode("steps").alias("at", "s"))
    order = F.get(F.array(*map(F.lit, ORDERS)), F.floor(F.col("at") / len(FILTERS)).cast("int"))
    return rows.select(
        "part",
        order.alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"),
        *[F.col(f"s.{c}") for c in COUNTS],
        F.get("totals", F.col("s.filter")).alias("shapley"),
    )


def run_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interaction of five filters over all documents."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
