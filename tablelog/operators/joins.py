"""Lookups of a stream in a table: against a final snapshot, or as of arrival.

Only stream records produce output and each matches at most one table row.
A snapshot lookup is an equi-join with the current table; whether that table is
broadcast is decided by size (Spark's statistics at planning time, or the
measured shuffle size under adaptive execution), never assumed.  An as-of
lookup merges both logs in one order and carries each key's last table record
forward to the stream records after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelog.operators.scans import carry_last, time_bucket
from tablelog.operators.tables import latest_by_key


# Rows of a table that may be sent to every task.
MOST_BROADCAST = 1_000_000


def _broadcast(table: DataFrame) -> DataFrame:
    """Mark a table for broadcasting after counting that it is small enough."""
    if table.limit(MOST_BROADCAST + 1).count() > MOST_BROADCAST:
        raise ValueError(f"the table has more than {MOST_BROADCAST} rows, too many to broadcast")
    return F.broadcast(table)


def lookup_join(stream: DataFrame, table: DataFrame, on: str, broadcast: bool = False) -> DataFrame:
    """Inner lookup in a final table.

    ``broadcast`` sends the table to every task and is refused for a large one;
    without it Spark decides by the table's size.
    """
    return stream.join(_broadcast(table) if broadcast else table, on=on, how="inner")


def lookup_left_join(
    stream: DataFrame, table: DataFrame, on: str, broadcast: bool = False
) -> DataFrame:
    """Left lookup in a final table; a miss gives nulls.  See :func:`lookup_join`."""
    return stream.join(_broadcast(table) if broadcast else table, on=on, how="left")


def asof_left_join(
    stream: DataFrame,
    log: DataFrame,
    key: str,
    order: Sequence[str],
    value: str = "value",
    table_value: str = "table_value",
    bucket_seconds: int = 60,
    stream_id: Sequence[str] = ("partition", "offset"),
) -> DataFrame:
    """Each stream record with the table value of its key as of its arrival.

    ``order`` columns exist on both inputs; on ties the table record comes
    first.  ``table_value`` is the value of the last table record of the key
    before the stream record, null when there is none or it was a delete; the
    ``matched`` column tells a live value apart.  Repeated stream records (same
    ``stream_id``) give one row; repeated table records change nothing.
    The first ``order`` column must be a timestamp: it defines the buckets.
    """
    side = "_side"
    table_rows = log.select(
        F.col(key),
        *[F.col(c) for c in order],
        F.lit(0).alias(side),
        F.struct(F.col(value).alias("v")).alias("_rec"),
        F.lit(None).cast("string").alias("_sval"),
    )
    stream_rows = stream.select(
        F.col(key),
        *[F.col(c) for c in order],
        F.lit(1).alias(side),
        F.lit(None).cast("struct<v:string>").alias("_rec"),
        F.col(value).alias("_sval"),
    )
    merged = table_rows.unionByName(stream_rows)
    merged_order = [order[0], side, *order[1:]]
    carried = carry_last(
        merged,
        [key],
        merged_order,
        "_rec",
        time_bucket(order[0], bucket_seconds),
        output="_carried",
    )
    return carried.where(F.col(side) == 1).select(
        F.col(key),
        *[F.col(c) for c in order],
        F.col("_sval").alias(value),
        F.col("_carried.v").alias(table_value),
        F.col("_carried.v").isNotNull().alias("matched"),
    )


def asof_join(
    stream: DataFrame,
    log: DataFrame,
    key: str,
    order: Sequence[str],
    value: str = "value",
    table_value: str = "table_value",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Inner form of :func:`asof_left_join`: stream records with a live table value."""
    return asof_left_join(stream, log, key, order, value, table_value, bucket_seconds).where(
        F.col("matched")
    )


def following_join(
    stream: DataFrame,
    log: DataFrame,
    key: str,
    order: Sequence[str],
    value: str = "value",
    table_value: str = "table_value",
    table_time: str = "table_time",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Stream records with the first live table value that their key gets later.

    Later means a greater first ``order`` column, a timestamp; deletes are passed
    over.  Records whose key gets no value any more are left out.  The result has
    ``key, *order, value`` of the stream record, ``table_value`` and ``table_time``.
    """
    at, *rest = order
    record = F.struct(F.col(value).alias("v"), F.col(at).alias("t"))
    later = log.where(F.col(value).isNotNull()).select(key, *order, F.lit(0).alias("_side"), record.alias("_rec"))
    rows = stream.select(key, *order, F.lit(1).alias("_side"), F.lit(None).cast(later.schema["_rec"].dataType).alias("_rec"), F.col(value).alias("_sval"))
    merged = rows.unionByName(later.withColumn("_sval", F.lit(None).cast("string")))
    # At equal times a record looks past the table's, which come before it.
    found = carry_last(
        merged, [key], [at, "_side", *rest], "_rec", time_bucket(at, bucket_seconds), "_next", backwards=True
    )
    return found.where("_side = 1 and _next is not null").select(
        key, *order, F.col("_sval").alias(value), F.col("_next.v").alias(table_value), F.col("_next.t").alias(table_time)
    )


def lookup_table(log: DataFrame, key: str, order: Sequence[str], value: str = "value") -> DataFrame:
    """A changelog loaded as a lookup table: ``key, value`` of its current rows.

    Pass the result to :func:`lookup_join` / :func:`lookup_left_join`; use
    ``broadcast=True`` only when the table is known to be small.
    """
    return latest_by_key(log, key, order, value).select(key, value)
