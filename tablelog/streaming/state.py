"""State of streaming jobs as tables with one version for each micro-batch.

A batch reads the version that the batch before it left and writes its own,
replacing whatever a failed attempt of the same batch wrote.  Spark commits the
batch afterwards.  So a restart repeats a batch from the same state and gives
the same rows: every record counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.operators.ranges import merge_ranges, offset_ranges, outside_ranges
from tablelog.streaming.sinks import BATCH_COLUMN, batch_folder, write_batch

VERSIONS = "part int, writer bigint, parts int"


def read_state(spark: SparkSession, state_dir: str, batch_id: int, schema: str) -> DataFrame:
    """A small state table as the batch before ``batch_id`` left it (empty for the first)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(state_dir, batch_id - 1))


def next_batch(spark: SparkSession, state_dir: str) -> int:
    """The batch that would follow the newest version of a state table."""
    versions = spark.read.schema(f"{BATCH_COLUMN} bigint").parquet(state_dir)
    return versions.agg(F.max(BATCH_COLUMN)).first()[0] + 1


class StateTable:
    """A table with one row for each key, cut into parts by a hash of the key.

    A batch reads and writes only the parts that hold its keys.  A small list says
    which batch wrote each part last.  A new table gets as many parts as the session
    has shuffle partitions, and keeps them.
    """

    def __init__(self, folder: str, schema: str, key: str):
        self.folder, self.schema, self.key = folder, schema, key

    def writers(self, spark: SparkSession, batch_id: int) -> tuple[int, dict[int, int]]:
        """The number of parts, and the batch that wrote each, before ``batch_id``."""
        rows = read_state(spark, f"{self.folder}/versions", batch_id, VERSIONS).collect()
        parts = rows[0].parts if rows else int(spark.conf.get("spark.sql.shuffle.partitions"))
        return parts, {r.part: r.writer for r in rows}

    def part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")

    def _read(self, spark: SparkSession, writers: dict[int, int]) -> DataFrame:
        if not writers:
            return spark.createDataFrame([], self.schema)
        data, newest = f"{self.folder}/data", F.lit(False)
        for writer in set(writers.values()):
            own = [part for part, w in writers.items() if w == writer]
            newest = newest | ((F.col(BATCH_COLUMN) == writer) & F.col("part").isin(own))
        reader = spark.read.option("basePath", data).schema(f"{self.schema}, {BATCH_COLUMN} bigint, part int")
        rows = reader.parquet(*[batch_folder(data, writer) for writer in set(writers.values())])
        return rows.where(newest).drop(BATCH_COLUMN, "part")

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """The current table."""
        return self._read(spark, self.writers(spark, next_batch(spark, f"{self.folder}/versions"))[1])

    def of_keys(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Rows of the keys that occur in ``keys``, as the batch before left them."""
        parts, writers = self.writers(keys.sparkSession, batch_id)
        if writers:
            touched = {r[0] for r in keys.select(self.part(parts)).distinct().collect()}
            writers = {part: writer for part, writer in writers.items() if part in touched}
        rows = self._read(keys.sparkSession, writers)
        return rows.join(keys.select(self.key).distinct(), self.key, "left_semi")

    def update(
        self,
        changes: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        updates: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the touched parts by ``merge(their rows, changes)``.

        ``updates`` is then called with the new rows of the changed keys.
        """
        spark, changes = changes.sparkSession, changes.persist()
        try:
            parts, writers = self.writers(spark, batch_id)
            touched = [r[0] for r in changes.select(self.part(parts)).distinct().collect()]
            old = self._read(spark, {p: writers[p] for p in touched if p in writers})
            rows = merge(old, changes).withColumn("part", self.part(parts)).repartition("part")
            write_batch(rows, f"{self.folder}/data", batch_id, partition_by=["part"])
            writers |= dict.fromkeys(touched, batch_id)
            versions = spark.createDataFrame([(p, w, parts) for p, w in writers.items()], VERSIONS)
            write_batch(versions.coalesce(1), f"{self.folder}/versions", batch_id)
            if updates:
                new = self._read(spark, dict.fromkeys(touched, batch_id))
                updates(new.join(changes.select(self.key), self.key, "left_semi"))
        finally:
            changes.unpersist()


def once(
    step: Callable[[DataFrame, int], None], seen_dir: str, by: Sequence[str] = ("partition",)
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives ``step`` each record once.

    The offsets taken in are kept as ranges in ``seen_dir``, so a copy is dropped
    however late it comes, and the state grows with the gaps between offsets, not
    with the records.  The source is read once, whatever ``step`` does with it.
    Records without an offset or partition are left out.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        schema = ", ".join(f"{c} {batch.schema[c].dataType.simpleString()}" for c in by)
        schema += ", first_offset bigint, last_offset bigint"
        seen = read_state(batch.sparkSession, seen_dir, batch_id, schema)
        known = batch.dropna(subset=[*by, "offset"])
        fresh = (outside_ranges(known, seen, by) if batch_id else known.distinct()).persist()
        try:
            step(fresh, batch_id)
            write_batch(merge_ranges(seen.union(offset_ranges(fresh, by)), by), seen_dir, batch_id)
        finally:
            fresh.unpersist()

    return run
