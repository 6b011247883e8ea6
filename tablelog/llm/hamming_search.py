"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each indexed by its value.  A search looks up all
segment values within a radius of the query's and verifies the Hamming distance
of what it finds.  Two codes within distance m * r + j - 1 of each other agree
to within r in one of the first j of m segments, or to within r - 1 in one of
the rest.  The radius therefore grows only until the k-th distance found so far
is covered by this rule; no closer code can then be missing.

Equal codes are searched once, so piles of copies cost no more than one row.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelog.llm.tables import read_table, stored

CODE_BITS = 64
NEIGHBOURS = 10
QUERY_STEP = 20
# A segment value has about this many codes.  Near-random codes need a wide search:
# comparing a code costs far less than looking up one more value.
CODES_PER_VALUE = 32


def sign_code(vector: Column) -> Column:
    """The signs of a vector's numbers as 64 bits; missing numbers give 0.

    The bits of a vector of more than 64 numbers are the signs of 64 fixed random
    sums, in which each number counts as it is or negated.
    """

    def projected(i: Column) -> Column:
        negated = lambda k: F.xxhash64(k).bitwiseAND(F.lit(1)) == 1
        signed = F.transform(vector, lambda x, k: F.when(negated(k * CODE_BITS + i), -x).otherwise(x))
        return F.aggregate(signed, F.lit(0.0), lambda total, x: total + F.coalesce(x.cast("double"), F.lit(0.0)))

    number = lambda i: F.when(F.size(vector) > CODE_BITS, projected(i)).otherwise(F.get(vector, i))
    bit = lambda i: F.when(number(i) > 0, F.expr("1L")).otherwise(F.expr("0L"))
    places = F.sequence(F.lit(0), F.lit(CODE_BITS - 1))
    code = F.aggregate(places, F.expr("0L"), lambda code, i: F.shiftleft(code, 1).bitwiseOR(bit(i)))
    return F.when(vector.isNotNull(), code)


def segments(code: Column, count: int) -> Column:
    """The values of a code's segments, as (segment, value)."""
    cuts = [CODE_BITS * i // count for i in range(count + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("segment"),
                F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"),
            )
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
        ]
    )


def segment_count(codes: int) -> int:
    """How many segments to cut each of ``codes`` different codes into."""
    return max(1, round(CODE_BITS / max(4, math.log2(codes / CODES_PER_VALUE))))


def first_by(df: DataFrame, group: str, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each group; Spark drops most others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("place", place).filter(F.col("place") <= n).drop("place")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of each query: (id, neighbour, distance, rank).

    Both tables have (id, code).  Ties go to the smaller id.  Rows without a
    code are never found and find nothing; repeated rows count once.
    """
    vectors, queries = vectors.dropna().distinct(), queries.dropna().distinct()
    # A query may be its own nearest row, so one more is sought.
    held = first_by(vectors, "code", ["id"], k + 1).groupBy("code")
    codes = stored(held.agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    known = codes.count()
    if not known:
        return queries.selectExpr("id", "id neighbour", "0 distance", "0 rank").limit(0)
    count = segment_count(known)
    widest = -(-CODE_BITS // count)
    index = codes.select(
        "code", F.col("ids")[0].alias("least"), F.inline(segments(F.col("code"), count))
    )

    searched = queries.select(F.col("code").alias("query")).distinct()
    best, radius = None, 0
    state = stored(searched.withColumn("worst", F.lit(CODE_BITS)), "search")
    while radius <= widest:
        # Segments still to search at this radius before ``worst`` is covered.
        needed = F.col("worst") - count * radius + 1
        open_queries = state.filter(needed > 0)
        if open_queries.isEmpty():
            break
        flips = [sum(1 << b for b in bits) for bits in combinations(range(widest), radius)]
        probes = (
            open_queries.select("query", "worst", needed.alias("needed"), F.inline(segments(F.col("query"), count)))
            .filter("segment < needed")
            .withColumn("flip", F.explode(F.expr(f"array({','.join(f'{f}L' for f in flips)})")))
            .select("query", "worst", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        )
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        # What is farther than the k-th row found so far need not be moved.
        found = probes.join(index.hint("merge"), ["segment", "value"]).filter(distance <= F.col("worst"))
        found = found.select("query", "code", "least", distance.alias("distance"))
        found = found if best is None else found.unionByName(best)
        # A code can turn up through several segments.
        found = first_by(found.distinct(), "query", ["distance", "least"], k + 1)
        best = stored(found, "nearest")
        full = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        worst = F.when(F.col("n") > k, F.col("far")).otherwise(CODE_BITS).cast("int")
        state = stored(searched.join(full.hint("merge"), "query", "left").select("query", worst.alias("worst")), "search")
        radius += 1

    rows = best.join(codes.select("code", "ids").hint("merge"), "code").select(
        "query", "distance", F.explode("ids").alias("neighbour")
    )
    rows = first_by(rows, "query", ["distance", "neighbour"], k + 1)
    pairs = queries.join(rows.hint("merge"), queries.code == rows.query).filter("id != neighbour")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return pairs.select("id", "neighbour", "distance", rank.alias("rank")).filter(F.col("rank") <= k)


def run_nearest_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest rows by sign code for every vector whose id is a multiple of 20."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    found = nearest(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0))
    return found.select(F.col("id").alias("vec_id"), "rank", F.col("neighbour").alias("neighbour_id"), "distance")
