"""Keyed output logs: reading, compaction, and tables published as a whole.

A log has a folder of updates for each micro-batch.  Only a key's last update
counts, so a long log is mostly history that every reader scans again.  Compaction
writes the last update of each key to a new folder and then switches the log to
it with one file: the switch names the folder and the batch it reaches to.
Readers take the newest switch, the folder it names, and later batches.

Nothing changes for readers until the switch is there, which happens at once.  A
compaction that stops before leaves the log as it was and can be run again.  Files
are never changed, so an active reader finishes on what it began with, and the
stream goes on writing batches as before.  The superseded folders stay where they
are until the owner of the storage removes them; :func:`superseded` lists them.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def _files(spark: SparkSession, folder: str) -> tuple[JavaObject, JavaObject]:
    """The store that holds ``folder``, and its path there."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), conf), path


def _names(spark: SparkSession, folder: str) -> list[str]:
    store, path = _files(spark, folder)
    if not store.util().exists(path):
        return []
    return [status.getPath().getName() for status in store.util().listStatus(path)]


def _switches(spark: SparkSession, log_dir: str) -> list[tuple[int, str]]:
    """Last batch and folder of every compaction, in order.  A switch is an empty file;
    its name says it all, so it can't be seen half-written."""
    found = [name.split(".") for name in _names(spark, f"{log_dir}/_switches") if name.endswith(".done")]
    return sorted((int(through), folder) for through, folder, _ in found)


def _touch(spark: SparkSession, file: str) -> None:
    """Create an empty file, which is there at once."""
    sc = spark.sparkContext
    fs = sc._jvm.org.apache.hadoop.fs
    store, path = _files(spark, file)
    store.mkdir(path.getParent(), None, True)
    options = sc._gateway.new_array(getattr(fs, "Options$CreateOpts"), 0)
    flags = sc._jvm.java.util.EnumSet.of(fs.CreateFlag.CREATE, fs.CreateFlag.OVERWRITE)
    store.create(path, flags, options).close()


def _switch(spark: SparkSession, log_dir: str, through: int, folder: str) -> None:
    _touch(spark, f"{log_dir}/_switches/{through}.{folder}.done")


def mark(spark: SparkSession, folder: str, number: int) -> None:
    """Save that a number has been reached, as an empty file with its name."""
    _touch(spark, f"{folder}/{number}.done")


def marks(spark: SparkSession, folder: str) -> set[int]:
    """The numbers saved in a folder."""
    return {int(n.removesuffix(".done")) for n in _names(spark, folder) if n.endswith(".done")}


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself."""
    store, path = _files(spark, folder)
    store.delete(path, True)


def publish(rows: DataFrame, table_dir: str, version: int) -> None:
    """Publish a version of a table as a whole: readers see all of it or nothing.

    A version that is there already stays, so whoever read it reads the same again.
    """
    if version not in dict(_switches(rows.sparkSession, table_dir)):
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{table_dir}/_compacted/{folder}")
        _switch(rows.sparkSession, table_dir, version, folder)


def read_versions(spark: SparkSession, table_dir: str, versions: list[int], schema: str) -> DataFrame:
    """Rows of published versions with their ``version``; one that is missing is an error."""
    known: dict[int, str] = {}
    for version, folder in _switches(spark, table_dir):
        known.setdefault(version, folder)
    if missing := sorted(set(versions) - set(known)):
        raise LookupError(f"not published yet: versions {missing} of {table_dir}")
    rows = spark.createDataFrame([], f"{schema}, version int")
    for version in versions:
        one = spark.read.schema(schema).parquet(f"{table_dir}/_compacted/{known[version]}")
        rows = rows.unionByName(one.withColumn("version", F.lit(version)))
    return rows


def batches_of(spark: SparkSession, log_dir: str) -> list[int]:
    """The batches whose folders are in the log."""
    prefix = f"{BATCH_COLUMN}="
    return sorted(int(n.removeprefix(prefix)) for n in _names(spark, log_dir) if n.startswith(prefix))


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """The updates that a log holds, each with its ``batch_id``; none if it has no batch yet."""
    full, switches = f"{schema}, {BATCH_COLUMN} bigint", _switches(spark, log_dir)
    through = switches[-1][0] if switches else -1
    later = [f"{log_dir}/{BATCH_COLUMN}={b}" for b in batches_of(spark, log_dir) if b > through]
    rows = spark.createDataFrame([], full)
    if later:
        rows = spark.read.option("basePath", log_dir).schema(full).parquet(*later)
    if switches:
        compacted = spark.read.schema(full).parquet(f"{log_dir}/_compacted/{switches[-1][1]}")
        rows = compacted.unionByName(rows) if later else compacted
    return rows


def last_updates(updates: DataFrame, key: list[str]) -> DataFrame:
    """Each key's update of the latest batch, with its ``batch_id``."""
    payload = [c for c in updates.columns if c not in (*key, BATCH_COLUMN)]
    last = updates.groupBy(*key).agg(F.max(F.struct(BATCH_COLUMN, *payload)).alias("_last"))
    return last.select(*key, *[F.col(f"_last.{c}").alias(c) for c in (*payload, BATCH_COLUMN)])


def compact(spark: SparkSession, log_dir: str, schema: str, key: list[str], through: int | None = None) -> bool:
    """Reduce a log to the last update of each key; says whether there was anything to do.

    Batches up to ``through`` are taken.  By default the newest one stays as it is,
    since its stream may still be writing it; a stopped log can be compacted whole.
    """
    known, switches = batches_of(spark, log_dir), _switches(spark, log_dir)
    through = through if through is not None else (known[-2] if len(known) > 1 else -1)
    if not known or through <= (switches[-1][0] if switches else -1):
        return False
    folder = uuid.uuid4().hex
    updates = read_log(spark, log_dir, schema).where(F.col(BATCH_COLUMN) <= through)
    last_updates(updates, key).write.parquet(f"{log_dir}/_compacted/{folder}")
    _switch(spark, log_dir, through, folder)
    return True


def superseded(spark: SparkSession, log_dir: str) -> list[str]:
    """Folders that no reader who starts now needs; the owner of the storage may remove them."""
    switches = _switches(spark, log_dir)
    if not switches:
        return []
    through, current = switches[-1]
    old = [f"{log_dir}/{BATCH_COLUMN}={b}" for b in batches_of(spark, log_dir) if b <= through]
    return old + [f"{log_dir}/_compacted/{n}" for n in _names(spark, f"{log_dir}/_compacted") if n != current]
