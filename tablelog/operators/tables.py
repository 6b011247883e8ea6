"""Changelog tables: the latest row per key, deletes, and upserts.

Each is one ``groupBy(key).agg(max(struct(order..., payload...)))``: ``max`` of a
struct picks the row that is last in order, and being a plain aggregate it is
combined map-side before the shuffle, so a key with millions of updates sends
one partial row per task, not millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    log: DataFrame,
    key: str,
    order: Sequence[str],
    value: str = "value",
    payload: Sequence[str] = (),
    keep_deletes: bool = False,
) -> DataFrame:
    """The table a changelog describes: per key, its last record in ``order``.

    Records with a null key are ignored.  A last record whose ``value`` is null is
    a delete: the key is absent unless ``keep_deletes`` (then it is returned
    with its null value, which an upsert needs to apply the delete).  Output
    columns are ``key``, ``value``, then ``payload`` and ``order`` columns.
    """
    extra = [c for c in payload if c not in order and c != value]
    last = F.max(F.struct(*[F.col(c) for c in [*order, value, *extra]])).alias("_last")
    latest = log.where(F.col(key).isNotNull()).groupBy(key).agg(last)
    out = latest.select(key, *[F.col(f"_last.{c}").alias(c) for c in [value, *extra, *order]])
    if not keep_deletes:
        out = out.where(F.col(value).isNotNull())
    return out


def upsert_latest(
    existing: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    value: str = "value",
    payload: Sequence[str] = (),
) -> DataFrame:
    """Merge a batch of changelog records into a current table.

    ``existing`` is a current table (no deletes); ``changes`` are raw changelog
    records.  Per key the batch's last record decides: a value replaces or
    inserts the row, a null value deletes it; keys absent from the batch keep
    their row.  Batch records win over existing rows whatever their order.
    """
    cols = [key, value, *[c for c in payload if c not in order and c != value], *order]
    ranked = existing.select(*cols, F.lit(0).alias("_batch")).unionByName(
        changes.select(*cols, F.lit(1).alias("_batch"))
    )
    return latest_by_key(ranked, key, ["_batch", *order], value, payload).drop("_batch")
