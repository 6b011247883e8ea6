"""Kafka topics as record sources and sinks.

Needs the ``spark-sql-kafka`` connector on the classpath.  A topic read this way
has the same record schema as the Parquet dumps, so every pipeline runs on it
unchanged: key and value are decoded as UTF-8 text and the broker's append
time becomes ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of a topic from its earliest offset, in the record schema."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def long_bytes(n: Column) -> Column:
    """A 64-bit integer as 8 big-endian bytes, the usual long serialization.

    ``hex`` of a negative long is its two's complement, so padding to 16 hex
    digits covers every value; a plain cast to binary is refused under ANSI.
    """
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def kafka_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Rows shaped for the Kafka sink: binary ``key`` and ``value``."""
    return df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))


def write_kafka(
    df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, output_mode: str = "append"
):
    """Start a streaming write of ``key``/``value`` rows to a topic.

    The Kafka sink is at-least-once; writing keyed upserts (a whole current
    row per key) makes a repeated write leave the same final table.
    """
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .start()
    )
