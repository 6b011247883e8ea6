"""Which records were taken in, as ranges of offsets.

Offsets of a topic partition mostly follow each other, so the records taken in
are a few ranges, however many they are.  With them a job drops a copy of a
record however late it comes, and an export can be asked for what is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelog.operators.scans import carry_last

# Offsets that one task orders at most, for each partition.
BLOCK = 1 << 16


def merge_ranges(ranges: DataFrame, by: Sequence[str] = ("partition",)) -> DataFrame:
    """Join ranges (``*by, first_offset, last_offset``) that overlap or touch."""
    order = Window.partitionBy(*by).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first_offset") - 1 > reached).cast("int"), F.lit(1))
    run = F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    runs = ranges.withColumn("_starts", starts).withColumn("_run", run)
    ends = [F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")]
    return runs.groupBy(*by, "_run").agg(*ends).drop("_run")


def offset_ranges(records: DataFrame, by: Sequence[str] = ("partition",)) -> DataFrame:
    """The longest runs of consecutive offsets that occur: ``*by, first_offset, last_offset``.

    Runs are found in blocks of offsets first, so a busy partition is spread over
    many tasks; only the runs of a partition meet in one.
    """
    ids = records.select(*by, "offset").dropna().distinct().withColumn("_block", F.floor(F.col("offset") / BLOCK))
    place = F.row_number().over(Window.partitionBy(*by, "_block").orderBy("offset"))
    runs = ids.withColumn("_run", F.col("offset") - place).groupBy(*by, "_block", "_run")
    ends = [F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")]
    return merge_ranges(runs.agg(*ends).drop("_block", "_run"), by)


def outside_ranges(records: DataFrame, ranges: DataFrame, by: Sequence[str] = ("partition",)) -> DataFrame:
    """Records whose offset lies in none of the (merged) ranges, one row for each.

    Every record looks back to the last range that starts at or before it.
    Records without an offset or partition have no identity and are left out.
    """
    columns = [c for c in records.columns if c not in (*by, "offset")]
    starts = ranges.select(
        *by,
        F.col("first_offset").alias("offset"),
        *[F.lit(None).cast(records.schema[c].dataType).alias(c) for c in columns],
        F.lit(0).alias("_side"),
        F.struct("last_offset").alias("_range"),
    )
    rows = records.select(
        *by, "offset", *columns, F.lit(1).alias("_side"), F.lit(None).cast("struct<last_offset:bigint>").alias("_range")
    )
    block = F.floor(F.col("offset") / BLOCK)
    found = carry_last(rows.distinct().unionByName(starts), by, ["offset", "_side"], "_range", block, "_last")
    new = F.coalesce(F.col("offset") > F.col("_last.last_offset"), F.lit(True))
    return found.where((F.col("_side") == 1) & new).select(*records.columns)
