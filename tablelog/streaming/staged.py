"""Staged logs that several readers follow, cut to what the slowest still needs.

A stage writes each of its batches to the log once.  Every reader saves the batches
that it has taken in, and goes on after the last of them, at its own pace.
Retention asks all readers for their positions and moves the beginning of the log
behind the batches that everyone has processed.  The beginning moves at once, by
one small file, so a retention that stops midway leaves the log as it was or already
shortened; running it again finishes the work.

The folders before the beginning are then removed, but only those that this
:class:`StagedLog` itself made.  Those of earlier runs stay until the owner of
the storage removes them; :meth:`StagedLog.removable` lists them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelog.streaming.logs import BATCH_COLUMN, batches_of, mark, marks, remove
from tablelog.streaming.sinks import batch_folder, write_batch


class StagedLog:
    """A log of batches in ``folder``; its rows have the columns of ``schema``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.made: set[int] = set()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch.  One that is complete stays as it is when its stream repeats it."""
        if batch_id in marks(self.spark, f"{self.folder}/_complete"):
            return
        if batch_id not in batches_of(self.spark, self.folder):
            self.made.add(batch_id)
        write_batch(rows, self.folder, batch_id)
        mark(self.spark, f"{self.folder}/_complete", batch_id)

    def begin(self) -> int:
        """The first batch that the log still holds."""
        return max(marks(self.spark, f"{self.folder}/_begin"), default=0)

    def batches(self) -> list[int]:
        """The complete batches that the log holds, in order."""
        begin = self.begin()
        return sorted(b for b in marks(self.spark, f"{self.folder}/_complete") if b >= begin)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Rows of the given batches, by default of all that the log holds."""
        batches = self.batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[batch_folder(self.folder, b) for b in batches])

    def position(self, reader_dir: str) -> int:
        """The last batch that a reader has taken in, -1 before the first."""
        return max(marks(self.spark, f"{reader_dir}/_taken"), default=-1)

    def follow(self, reader_dir: str, step: Callable[[DataFrame, int], None]) -> None:
        """Give a reader's ``step`` each batch that it has not taken in yet, in order.

        The position is saved after a batch, so one that fails is given again with the
        same number, and ``step`` replaces what it wrote for that number before.
        """
        taken = self.position(reader_dir)
        if taken < self.begin() - 1:
            raise LookupError(f"{self.folder} begins at batch {self.begin()}, {reader_dir} needs batch {taken + 1}")
        for batch_id in self.batches():
            if batch_id > taken:
                step(self.read([batch_id]), batch_id)
                mark(self.spark, f"{reader_dir}/_taken", batch_id)

    def retain(self, reader_dirs: Sequence[str]) -> int:
        """Drop the batches that all readers have taken in; says how many the log loses.

        A reader that has not begun keeps everything.
        """
        if not reader_dirs:
            raise ValueError("retention needs the readers of the log")
        before, begin = self.batches(), min(self.position(r) for r in reader_dirs) + 1
        dropped = [b for b in before if b < begin]
        if dropped:
            mark(self.spark, f"{self.folder}/_begin", begin)
        for batch_id in sorted(b for b in self.made if b < self.begin()):
            remove(self.spark, batch_folder(self.folder, batch_id))
            self.made.discard(batch_id)
        return len(dropped)

    def removable(self) -> list[str]:
        """Folders of earlier runs before the beginning of the log, which no reader needs."""
        begin = self.begin()
        return [f"{self.folder}/{BATCH_COLUMN}={b}" for b in batches_of(self.spark, self.folder) if b < begin]
