"""Keyed topic dumps: declared schema, readers, record identity and sinks.

Every topic is stored as records of ``partition int, offset bigint, ts timestamp,
key string, value string``.  A record is identified by ``(partition, offset)``;
an export that restarted can repeat a range of offsets, and such repeated rows are
identical in every column.  Log order of a topic is ``ts``, then ``partition``,
then ``offset``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The five keyed topics the pipelines read.
TOPICS = ("text_lines", "color_votes", "bank_transactions", "user_profiles", "user_purchases")

RECORD_ID = ["partition", "offset"]
LOG_ORDER = ["ts", "partition", "offset"]

# Default stop point / cut-off of the as-of and upsert jobs (arrival time, UTC).
DEFAULT_CUTOFF = "2026-03-16T00:00:00Z"


def topic_path(base_dir: str, topic: str) -> str:
    """Location of one topic dump inside a folder of dumps."""
    return f"{base_dir.rstrip('/')}/{topic}.parquet"


def read_records(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Scan a topic dump with the declared record schema, never an inferred one.

    ``streaming=True`` gives the Structured Streaming source over the same files;
    new files dropped into a folder are picked up as they arrive.
    """
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_topic(
    spark: SparkSession,
    base_dir: str,
    topic: str,
    streaming: bool = False,
    must_exist: bool = True,
) -> DataFrame:
    """One topic from a folder of dumps named ``<topic>.parquet``.

    A dump is one file or a folder of part files.  A streaming source takes a
    file only from a pattern, so the streaming form writes the name as one;
    it matches both kinds of dump.  A missing dump is an error, unless a stream
    may wait for it (``must_exist=False``).
    """
    if not streaming or must_exist:
        records = read_records(spark, topic_path(base_dir, topic))
    if not streaming:
        return records
    pattern = f"{topic[:-1]}[{topic[-1]}]"
    return read_records(spark, topic_path(base_dir, pattern), streaming=True)


def distinct_records(df: DataFrame, id_cols: Iterable[str] = RECORD_ID) -> DataFrame:
    """One row per record identity ``id_cols``.

    Repeated records are identical in every column, so in a batch plan this is
    a ``distinct`` over the (already projected) columns: a hash aggregate,
    where dropping duplicates on a subset would carry the other columns
    through a sort-based ``first``.  It is combined map-side before the
    shuffle, so even if most rows were copies of one record, each task sends
    that record once and no reducer receives the pile of copies.  In a
    streaming plan it is Spark's streaming dedup on ``id_cols``, which keeps
    only the seen identities in the state store, so a re-delivered row is
    dropped in any later batch as well.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(id_cols))
    return df.distinct()


def arrived_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Records appended strictly before ``cutoff`` (an ISO instant); pushed to the scan."""
    return df.where(F.col("ts") < F.to_timestamp(F.lit(cutoff)))


def arrived_from(df: DataFrame, cutoff: str) -> DataFrame:
    """Records appended at or after ``cutoff``."""
    return df.where(F.col("ts") >= F.to_timestamp(F.lit(cutoff)))


def log_order_struct(*cols: str | Column) -> Column:
    """A struct that sorts like log order; ``max`` of it picks the latest record."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def write_records(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Append or replace a log folder with records (batch)."""
    df.write.mode(mode).parquet(path)


def export_json(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Keyed JSON records: ``key`` and compact JSON of ``fields`` in that order."""
    return df.select(F.col(key).alias("key"), F.to_json(F.struct(*fields)).alias("value"))
