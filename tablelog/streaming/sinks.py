"""Streaming sinks that keep progress, state and output consistent.

* Keyed upserts (``update`` mode): each micro-batch's changed rows are written
  to their own ``batch_id=N`` folder, replacing that folder if the batch is run
  again after a failure.  The current table is the last row per key over all
  batch folders, so a retried batch can neither double nor lose an update:
  exactly-once to files, with the checkpoint holding progress and state.
* Fan-out: one micro-batch of one read feeds several outputs (``persist``,
  write each branch to its own batch folder, ``unpersist``).
* Appends use Spark's file sink, whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tablelog.streaming.logs import BATCH_COLUMN, last_updates, read_log


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/{BATCH_COLUMN}={batch_id}"


def write_batch(
    df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None
) -> None:
    """Write a batch's rows to its own folder, in place of an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id), partitionBy=partition_by)


def upsert_batches(table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that stores each batch's updates idempotently."""
    return lambda batch, batch_id: write_batch(batch, table_dir, batch_id)


def fan_out_batches(
    branches: dict[str, tuple[Column | None, str]],
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing several filtered branches of one batch.

    ``branches`` maps a name to ``(filter or None, folder)``.  The batch is
    persisted once so the source is read once for all branches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for predicate, folder in branches.values():
                part = batch if predicate is None else batch.where(predicate)
                write_batch(part, folder, batch_id)
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows written by :func:`upsert_batches` with their ``batch_id``.

    A compacted log gives the last update of each key and the batches since then.
    """
    return read_log(spark, table_dir, schema)


def read_upserted(spark: SparkSession, table_dir: str, schema: str, key: list[str]) -> DataFrame:
    """The current table: per key, the row of the latest batch that wrote it."""
    return last_updates(read_log(spark, table_dir, schema), key).drop(BATCH_COLUMN)


def write_changelog(
    df: DataFrame,
    table_dir: str,
    checkpoint: str,
    available_now: bool = False,
    name: str | None = None,
):
    """Start writing a streaming aggregate's updates as keyed upserts.

    ``update`` mode emits the changed rows of each trigger; they land in the
    batch's own folder (see :func:`upsert_batches`), and :func:`read_upserted`
    gives the current table.  Returns the started query.
    """
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(upsert_batches(table_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stage_through(
    df: DataFrame,
    path: str,
    checkpoint: str,
    schema: str,
    available_now: bool = False,
    partition_by: list[str] | None = None,
):
    """Persist a cleaned stream to a log folder and read it back as a stream.

    The file sink commits each micro-batch atomically, so the second stage
    reads whole batches exactly once.  Returns ``(query, staged_stream)``.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    return query, df.sparkSession.readStream.schema(schema).parquet(path)
