"""Keyed aggregates of streams and tables.

Stream aggregates skip records whose key is null, as a keyed grouping does.
Table aggregates regroup a changelog: when a key moves from one group to
another it leaves the old group (-1) and joins the new one (+1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelog.operators.scans import carry_ts, previous_value, running_aggregate


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Records per key over all time (partial counts are combined map-side)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def aggregate_by_key(
    df: DataFrame,
    key: str,
    aggs: Sequence[Column],
    initial: dict[str, tuple[str, Column]] | None = None,
) -> DataFrame:
    """Fold every record of a key into one row (``count``, ``sum``, ``max``...).

    ``initial`` applies a fold's starting value once, after the aggregate:
    ``{"time": ("greatest", epoch)}`` or ``{"balance": ("add", F.lit(100))}``.
    Starting values combine this way only for associative folds such as
    count, sum, min and max, which is also what lets Spark pre-aggregate
    map-side.
    """
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    for name, (how, value) in (initial or {}).items():
        if how == "add":
            out = out.withColumn(name, F.col(name) + value)
        elif how == "greatest":
            out = out.withColumn(name, F.greatest(F.col(name), value))
        elif how == "least":
            out = out.withColumn(name, F.least(F.col(name), value))
        else:
            raise ValueError(f"unknown combination {how!r}")
    return out


def regroup_deltas(
    log: DataFrame,
    key: str,
    group: str,
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Signed group changes of a table fed by ``log`` (one row per key change).

    Each record gives ``(group, +1)`` and, when its key had an earlier record,
    ``(previous group, -1)`` - even when both groups are equal.  Output keeps
    the record's ``order`` columns and adds ``group`` and ``delta``.  A record
    without a group deletes its key, which only leaves its group.
    """
    with_prev = previous_value(log, [key], order, group, bucket, "_prev_group")
    change = lambda name, delta: F.struct(F.col(name).alias(group), F.lit(delta).alias("delta"))
    changes = F.array(change(group, 1), change("_prev_group", -1))
    return with_prev.select(*order, F.inline(F.filter(changes, lambda c: c[group].isNotNull())))


def count_table_groups(current: DataFrame, group: str, seen_groups: DataFrame) -> DataFrame:
    """Current rows per group; groups that were ever used but are now empty give 0.

    ``current`` is the current table (one row per key), ``seen_groups`` every
    group any record ever named.  Counting the snapshot uses partial
    aggregation only; no per-key history is needed for the final counts.
    """
    counts = current.groupBy(group).agg(F.count(F.lit(1)).alias("count"))
    groups = seen_groups.select(group).dropna().distinct()
    return groups.join(counts, on=group, how="left").select(
        group, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def table_count_changelog(
    deltas: DataFrame,
    group: str,
    order: Sequence[str],
    bucket: Column,
    initial: DataFrame | None = None,
) -> DataFrame:
    """History of group counts: one row per (record, group) the record changed.

    Deltas of one record on one group are netted first, so a record that keeps
    its key in the same group gives one row with the count unchanged.  The
    count is the group's running total after the record.  ``initial``
    (``group, count``) continues from earlier counts; its carry-in rows lead
    the order (the first order column set to its smallest value, the others
    to -1) and are not returned.
    """
    net = deltas.groupBy(*order, group).agg(F.sum("delta").alias("_net"))
    if initial is not None:
        first, *rest = order
        net = net.unionByName(
            initial.select(
                carry_ts().alias(first),
                *[F.lit(-1).cast(deltas.schema[c].dataType).alias(c) for c in rest],
                F.col(group),
                F.col("count").cast("bigint").alias("_net"),
            )
        )
    running = running_aggregate(net, [group], order, {"count": ("sum", "_net")}, bucket)
    if initial is not None:
        running = running.where(F.col(order[0]) > carry_ts())
    return running.select(*order, group, F.col("count").cast("bigint").alias("count"))
