"""Landing and auditing of the five topic dumps.

``topic_records`` lands every dump into one records table with a declared
schema and one row per (topic, partition, offset).  ``topic_offset_audit``
checks each topic partition for repeated rows and offset gaps, and
``records_per_key`` is the keyed count per topic that also shows key skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.session import run_folder
from tablelog.sources.records import TOPICS, distinct_records, read_topic

LANDING_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]


def all_records(spark: SparkSession, base_dir: str, streaming: bool = False) -> DataFrame:
    """The five dumps as one DataFrame with a ``topic`` column (no dedup)."""
    parts = [
        read_topic(spark, base_dir, t, streaming=streaming, must_exist=not streaming).select(
            F.lit(t).alias("topic"), "partition", "offset", "ts", "key", "value"
        )
        for t in TOPICS
    ]
    return reduce(DataFrame.unionByName, parts)


def topic_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), columns exactly as read."""
    return distinct_records(
        records.select(*LANDING_COLUMNS), ["topic", "partition", "offset"]
    )


def topic_offset_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, repeated rows, offset range and gaps.

    Two aggregates, both combined map-side: per offset first (spread over all
    offsets), then per topic partition, so a partition with most of the rows
    is never gathered into one task.
    """
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_rows").alias("_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "records",
        (F.col("_rows") - F.col("records")).alias("repeated_rows"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias(
            "missing_offsets"
        ),
    )


def records_per_key(records: DataFrame) -> DataFrame:
    """``topic, key, records`` over distinct records with non-null key and value."""
    ids = records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "key"
    )
    return (
        distinct_records(ids, ["topic", "partition", "offset"])
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def land_topics(spark: SparkSession, base_dir: str, table_dir: str, checkpoint_dir: str):
    """Land the dumps into ``table_dir`` exactly once, resumable after a stop.

    Runs as a Structured Streaming query over the dump folders with
    ``availableNow``: the file sink's commit log and the checkpoint make a
    rerun or a restart after a stop add each record exactly once; re-delivered
    (topic, partition, offset) rows are dropped by the streaming dedup.
    Returns the started query; call ``awaitTermination()`` on it.
    """
    landed = topic_records(all_records(spark, base_dir, streaming=True))
    return (
        landed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
        .partitionBy("topic")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_topic_records_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the dumps with :func:`land_topics` in a new run folder and read the
    landed table back (its rows equal :func:`topic_records`)."""
    root = run_folder(spark, "topic_records_stream")
    land_topics(spark, base_dir, f"{root}/records", f"{root}/checkpoint").awaitTermination()
    schema = "partition int, offset bigint, ts timestamp, key string, value string, topic string"
    return spark.read.schema(schema).parquet(f"{root}/records").select(*LANDING_COLUMNS)


def run_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_records(all_records(spark, base_dir))


def run_topic_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_offset_audit(all_records(spark, base_dir))


def run_records_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return records_per_key(all_records(spark, base_dir))


# Reference SQL (DuckDB) stating what each topic query returns.
_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, \"partition\", \"offset\", ts, key, value FROM {t}" for t in TOPICS
)

TOPIC_RECORDS_SQL = f"SELECT DISTINCT * FROM ({_ALL_SQL})"

TOPIC_OFFSET_AUDIT_SQL = f"""
SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS records,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeated_rows,
       min("offset") AS first_offset, max("offset") AS last_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing_offsets
FROM ({_ALL_SQL}) GROUP BY topic, "partition"
"""

RECORDS_PER_KEY_SQL = f"""
SELECT topic, key, count(*)::BIGINT AS records
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM ({_ALL_SQL})
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY topic, key
"""

TOPIC_RECORDS_STREAM_SQL = TOPIC_RECORDS_SQL
