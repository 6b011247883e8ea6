"""Order-dependent scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key in one
task; if one account, word or color holds a third of the data, that task holds a
third of the data.  These scans cut each key's history into buckets that are
contiguous ranges of the order (by default one minute of ``ts``, which is the
first order column), and work in three steps:

1. one shuffle by ``(key, bucket)``; inside a bucket a normal window runs, so a
   hot key is spread over as many tasks as it has buckets;
2. one small row per ``(key, bucket)`` holds the bucket's total (count, sum,
   max, last value, ...); a window over those rows per key, ordered by bucket,
   gives what all earlier buckets contribute - it has at most one row per
   bucket, however many records the key has;
3. that carry-in is joined back on ``(key, bucket)`` and combined with the
   in-bucket result.

Rows equal in every column count once: a ``distinct`` after the shuffle drops
them without a shuffle of its own.  Callers drop repeated records before
calling (``distinct_records``, combined map-side), so that a pile of copies
of one record never reaches a single task; the ``distinct`` here is then a
safety net, and - grouping on every column - it also keeps the row branch and
the totals branch reading the very same shuffle, which adaptive execution runs
once and reuses.  Within a key the ``order`` columns must be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Default bucket width: one minute of the first order column.
DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column | str, width_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Monotone bucket number of a timestamp: equal buckets are contiguous in time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000))


def carry_ts() -> Column:
    """Timestamp of carry-in rows: before any record, so they lead every key."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def bucketed(df: DataFrame, key: Sequence[str], bucket: Column) -> DataFrame:
    """Shuffle once by ``(key, bucket)`` and drop repeated rows in place.

    Rows with a null key are dropped, as a keyed scan skips them.  The explicit
    not-null filter also keeps the filters the optimizer infers for the final
    join identical on both branches, so their shared shuffle is reused.
    """
    keyed = df.withColumn(BUCKET, bucket)
    present = F.col(BUCKET).isNotNull()
    for k in key:
        present = present & F.col(k).isNotNull()
    return keyed.where(present).repartition(*_cols(key), F.col(BUCKET)).distinct()


_RUNNING = {
    "count": (lambda c: F.count(F.lit(1)), F.sum),
    "sum": (F.sum, F.sum),
    "max": (F.max, F.max),
    "min": (F.min, F.min),
}


def running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, tuple[str, str | None]],
    bucket: Column,
) -> DataFrame:
    """Add, to every row, its key's aggregate over all rows up to and including it.

    ``aggs`` maps an output column to ``(kind, input column)``; kinds are
    ``count``, ``sum``, ``max`` and ``min``.  Rows with a null key should be
    removed by the caller, as a keyed aggregate skips them.
    """
    base = bucketed(df, key, bucket)
    w_in = (
        Window.partitionBy(*_cols(key), F.col(BUCKET))
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    w_before = (
        Window.partitionBy(*_cols(key))
        .orderBy(F.col(BUCKET))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_bucket = []
    totals = []
    carried = []
    for name, (kind, col) in aggs.items():
        agg, combine = _RUNNING[kind]
        in_bucket.append(agg(col).over(w_in).alias(f"_in_{name}"))
        totals.append(agg(col).alias(f"_t_{name}"))
        carried.append(combine(F.col(f"_t_{name}")).over(w_before).alias(f"_c_{name}"))
    prefix = (
        base.groupBy(*key, BUCKET)
        .agg(*totals)
        .select(*key, BUCKET, *carried)
    )
    rows = base.select("*", *in_bucket)
    joined = rows.join(prefix, on=[*key, BUCKET], how="inner")
    out = []
    for name, (kind, _) in aggs.items():
        inner, carry = F.col(f"_in_{name}"), F.col(f"_c_{name}")
        if kind in ("count", "sum"):
            # A sum over only nulls is null, like the window it replaces.
            total = F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
            out.append(F.when(inner.isNull() & carry.isNull(), None).otherwise(total).alias(name))
        elif kind == "max":
            out.append(F.greatest(inner, carry).alias(name))
        else:
            out.append(F.least(inner, carry).alias(name))
    return joined.select(*df.columns, *out)


def previous_value(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    output: str = "previous",
) -> DataFrame:
    """Add ``output``: the ``value`` of the key's previous row in ``order``, or null."""
    base = bucketed(df, key, bucket)
    w_in = Window.partitionBy(*_cols(key), F.col(BUCKET)).orderBy(*_cols(order))
    w_buckets = Window.partitionBy(*_cols(key)).orderBy(F.col(BUCKET))
    prefix = (
        base.groupBy(*key, BUCKET)
        .agg(F.max(F.struct(*_cols(order), F.col(value).alias("_v")))["_v"].alias("_last"))
        .select(*key, BUCKET, F.lag("_last").over(w_buckets).alias("_carry"))
    )
    rows = base.select(
        "*",
        F.lag(value).over(w_in).alias("_lag"),
        (F.row_number().over(w_in) == 1).alias("_first"),
    )
    joined = rows.join(prefix, on=[*key, BUCKET], how="inner")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))
    return joined.select(*df.columns, prev.alias(output))


def carry_last(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    record: str,
    bucket: Column,
    output: str = "carried",
    backwards: bool = False,
) -> DataFrame:
    """Add ``output``: the last non-null ``record`` of the key at or before each row.

    With ``backwards`` it is the first one at or after the row.

    ``record`` is usually a struct that is null on rows that only look up and
    non-null on rows that set a value; a struct holding a null value is a
    delete that is carried like any other record.
    """
    base = bucketed(df, key, bucket)
    sort, pick = (F.desc, F.min) if backwards else (F.asc, F.max)
    w_in = (
        Window.partitionBy(*_cols(key), F.col(BUCKET))
        .orderBy(*map(sort, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    w_before = (
        Window.partitionBy(*_cols(key))
        .orderBy(sort(BUCKET))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_in_bucket = pick(
        F.when(F.col(record).isNotNull(), F.struct(*_cols(order), F.col(record).alias("_r")))
    )["_r"]
    prefix = (
        base.groupBy(*key, BUCKET)
        .agg(last_in_bucket.alias("_last"))
        .select(*key, BUCKET, F.last("_last", ignorenulls=True).over(w_before).alias("_carry"))
    )
    rows = base.select("*", F.last(record, ignorenulls=True).over(w_in).alias("_in"))
    joined = rows.join(prefix, on=[*key, BUCKET], how="inner")
    return joined.select(*df.columns, F.coalesce(F.col("_in"), F.col("_carry")).alias(output))
