"""Stateless record operators: the same in batch and in streaming plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records that match ``predicate``."""
    return df.where(predicate)


def map_values(df: DataFrame, expr: Column, value: str = "value") -> DataFrame:
    """Replace the value column, keep the key."""
    return df.withColumn(value, expr)


def select_key(df: DataFrame, expr: Column, key: str = "key") -> DataFrame:
    """Replace the key column; a later keyed operator shuffles on the new key."""
    return df.withColumn(key, expr)


def flat_map_values(
    df: DataFrame, array_expr: Column, value: str = "value", position: str = "position"
) -> DataFrame:
    """Expand each record into one row per array element, keeping element order.

    The element index goes to ``position`` so that a per-record order stays
    total after the expansion.  Records whose array is null or empty give no rows.
    """
    others = [c for c in df.columns if c != value]
    return df.select(*others, F.posexplode(array_expr).alias(position, value))
