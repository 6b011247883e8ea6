"""Helpers shared by the corpus operators: reading, storing and ordering tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelog.session import run_folder

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Later steps then neither repeat the work nor depend on any one executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text (null counts as empty)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


# Stands for a null id where ids are joined or sorted; it comes before all others.
NO_ID = -(2**63)


def id_key(doc_id: Column) -> Column:
    """An id that joins and sorts also where it is null."""
    return F.coalesce(doc_id.cast("bigint"), F.lit(NO_ID))


def id_of(key: Column) -> Column:
    """The id, null again where it was null."""
    return F.nullif(key, F.lit(NO_ID))


def map_slices(
    df: DataFrame, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], kind: str, rows: int = 256
) -> DataFrame:
    """``mapInPandas`` for long texts: only ``rows`` rows at a time become Python objects."""
    schema = to_arrow_schema(StructType.fromDDL(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (b.slice(at, rows).to_pandas() for b in batches for at in range(0, len(b), rows))
        for out in work(slices):
            yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)

    return df.mapInArrow(run, kind)


# Slots of the filter below; they bound what it sends to every task.
SLOTS = 1 << 18


def only_near(rows: DataFrame, ids: DataFrame, name: str = "doc_id") -> DataFrame:
    """Drop most rows whose id is not in ``ids`` (one column), before they are moved.

    Compares hashed slots, of which there is a fixed number, so all rows with a
    wanted id stay.  When most slots are wanted it drops little and costs little.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS)).alias("_slot")
    wanted = F.broadcast(ids.select(slot(F.col(ids.columns[0]))).distinct())
    return rows.withColumn("_slot", slot(F.col(name))).join(wanted, "_slot", "left_semi").drop("_slot")


def in_order(df: DataFrame, *keys: str) -> DataFrame:
    """Store ``df`` with ``part`` and ``place``: its position in the order of ``keys``.

    Rows of a lower ``part`` come first, then those of a lower ``place`` (from 1).
    Parts are ranges of the keys, so no task sees more than its share.
    """
    ranged = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()), "ordered")
    w = Window.partitionBy("part").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return ranged.withColumn("place", F.row_number().over(w))
