"""Purchases enriched from the changing ``user_profiles`` table.

``user_profiles`` is a changelog keyed by user handle: a value sets the
profile, a null value deletes the user, records with a null key are ignored.
Each purchase in ``user_purchases`` (null key or value: no output) is enriched
with its user's profile, in one of two deterministic ways:

* **as of arrival** - the profile the application would have seen while it was
  running: the last profile record of the key before the purchase in merged
  order (ts, profiles before purchases, partition, offset);
* **snapshot** - the final profile table, as when the application starts after
  all data arrived.

Each comes as a left form (a miss gives ``UserInfo=null``) and an inner form
(only purchases with a live profile).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.functions.enrich import enriched_value
from tablelog.functions.sql import CUTOFF_SQL
from tablelog.operators.aggregates import count_by_key
from tablelog.operators.joins import asof_left_join, following_join
from tablelog.operators.scans import DEFAULT_BUCKET_SECONDS, carry_ts, previous_value, time_bucket
from tablelog.operators.tables import latest_by_key, upsert_latest
from tablelog.sources.records import (
    DEFAULT_CUTOFF,
    LOG_ORDER,
    arrived_before,
    arrived_from,
    distinct_records,
    read_topic,
)

PROFILES = "user_profiles"
PURCHASES = "user_purchases"

PROFILE_COLUMNS = ["key", "value", "partition", "offset", "ts"]
OUTPUT_COLUMNS = ["partition", "offset", "key", "value"]




def profile_changes(profiles: DataFrame) -> DataFrame:
    """Profile records that can change the table (non-null key)."""
    return profiles.where(F.col("key").isNotNull()).select(*PROFILE_COLUMNS)


def latest_changes(profiles: DataFrame) -> DataFrame:
    """Each user's last profile record, a delete included."""
    latest = latest_by_key(profile_changes(profiles), "key", LOG_ORDER, keep_deletes=True)
    return latest.select(*PROFILE_COLUMNS)


def current_profiles(profiles: DataFrame) -> DataFrame:
    """The current profile table: ``key, value, partition, offset, ts``."""
    latest = latest_by_key(profile_changes(profiles), "key", LOG_ORDER)
    return latest.select(*PROFILE_COLUMNS)


def current_profiles_as_of(profiles: DataFrame, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    return current_profiles(arrived_before(profiles, as_of))


def current_profiles_upsert(profiles: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The table before ``cutoff`` with the later changes (and deletes) merged in."""
    existing = current_profiles(arrived_before(profiles, cutoff))
    batch = profile_changes(arrived_from(profiles, cutoff))
    merged = upsert_latest(existing, batch, "key", LOG_ORDER)
    return merged.select(*PROFILE_COLUMNS)


def live_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases that produce output: non-null key and value, one per record."""
    return distinct_records(
        purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
            "partition", "offset", "ts", "key", "value"
        )
    )


def _snapshot(purchases: DataFrame, profiles: DataFrame, how: str) -> DataFrame:
    table = current_profiles(profiles).select("key", F.col("value").alias("_profile"))
    joined = live_purchases(purchases).join(table, on="key", how=how)
    return joined.select(
        "partition",
        "offset",
        "key",
        enriched_value(F.col("value"), F.col("_profile"), F.col("_profile").isNotNull()).alias(
            "value"
        ),
    )


def enrich_snapshot_left(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every purchase with the final profile of its user, or ``UserInfo=null``.

    The profile table is one row per user; it is broadcast only when Spark
    measures it under the broadcast threshold, otherwise both sides shuffle by
    key and adaptive execution splits the partitions of very active users.
    """
    return _snapshot(purchases, profiles, "left")


def enrich_snapshot_inner(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases whose user is in the final profile table."""
    return _snapshot(purchases, profiles, "inner")


def enrich_asof(
    purchases: DataFrame,
    profiles: DataFrame,
    inner: bool = False,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    initial: DataFrame | None = None,
    with_match: bool = False,
) -> DataFrame:
    """Every purchase with the profile its user had when the purchase arrived.

    ``initial`` (``key, value``) is the profile table before these records; each
    of its users gets a carry-in profile record ahead of all others.
    ``with_match`` adds the ``matched`` flag, so one result feeds both forms.
    """
    live = live_purchases(purchases)
    # Copies of a record are dropped map-side before the shuffle by user.
    changes = distinct_records(profile_changes(profiles))
    if initial is not None:
        changes = changes.unionByName(
            initial.select(
                "key",
                "value",
                F.lit(-1).alias("partition"),
                F.lit(-1).cast("bigint").alias("offset"),
                carry_ts().alias("ts"),
            )
        )
    joined = asof_left_join(
        live,
        changes,
        key="key",
        order=LOG_ORDER,
        table_value="_profile",
        bucket_seconds=bucket_seconds,
    )
    if inner:
        joined = joined.where(F.col("matched"))
    return joined.select(
        "partition",
        "offset",
        "key",
        enriched_value(F.col("value"), F.col("_profile"), F.col("matched")).alias("value"),
        *(["matched"] if with_match else []),
    )


def enrichment_backfill(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Corrected records of purchases whose profile arrived only after them.

    ``partition, offset, key, value, profile_ts``: the purchase with the first
    profile its user got later, and when that came.  Later changes alter nothing.
    """
    changes = distinct_records(profile_changes(profiles))
    early = asof_left_join(live_purchases(purchases), changes, key="key", order=LOG_ORDER).where("not matched")
    late = following_join(early, changes, "key", LOG_ORDER, table_value="_profile", table_time="profile_ts")
    value = enriched_value(F.col("value"), F.col("_profile"), F.lit(True)).alias("value")
    return late.select("partition", "offset", "key", value, "profile_ts")


def write_enrichment_backfill(purchases: DataFrame, profiles: DataFrame, output_dir: str) -> None:
    """Write the corrected purchases as a keyed log beside the enriched ones."""
    enrichment_backfill(purchases, profiles).write.mode("overwrite").parquet(f"{output_dir}/enriched_backfill")


def profile_history(profiles: DataFrame) -> DataFrame:
    """Every version of a profile with the time in which it was valid.

    Each record ends the version before it; the current profiles have no end.  So a
    very active user's records are only compared with their neighbours, in buckets.
    """
    changes = distinct_records(profile_changes(profiles))
    version = changes.withColumn("_version", F.struct("partition", "offset", "key", "value", F.col("ts").alias("valid_from")))
    ended = previous_value(version, ["key"], LOG_ORDER, "_version", time_bucket("ts"), "_before")
    ended = ended.where("_before.value is not null").select("_before.*", F.col("ts").alias("valid_to"))
    current = current_profiles(profiles).withColumnRenamed("ts", "valid_from")
    return ended.unionByName(current.withColumn("valid_to", F.lit(None).cast("timestamp")))


def write_profile_history(profiles: DataFrame, output_dir: str) -> None:
    """The history as a table sorted by user and time."""
    rows = profile_history(profiles).repartitionByRange("key", "valid_from").sortWithinPartitions("key", "valid_from")
    rows.write.mode("overwrite").parquet(f"{output_dir}/profile_history")


def purchase_count_by_user(purchases: DataFrame) -> DataFrame:
    """``key, purchases``: distinct purchase records per user key."""
    ids = purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "partition", "offset", "key"
    )
    return count_by_key(distinct_records(ids), "key", name="purchases")


def write_enrichment(purchases: DataFrame, profiles: DataFrame, output_dir: str) -> None:
    """The batch job: both as-of outputs, left and inner, as keyed logs."""
    both = enrich_asof(purchases, profiles, with_match=True).persist()
    try:
        both.drop("matched").write.mode("overwrite").parquet(f"{output_dir}/enriched_left")
        inner = both.where(F.col("matched")).drop("matched")
        inner.write.mode("overwrite").parquet(f"{output_dir}/enriched_inner")
    finally:
        both.unpersist()


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_topic(spark, base_dir, PURCHASES), read_topic(spark, base_dir, PROFILES)


def run_current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_profiles(read_topic(spark, base_dir, PROFILES))


def run_current_profiles_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_profiles_as_of(read_topic(spark, base_dir, PROFILES))


def run_current_profiles_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_profiles_upsert(read_topic(spark, base_dir, PROFILES))


def run_purchase_enrichment_asof_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_asof(*_inputs(spark, base_dir))


def run_purchase_enrichment_asof_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_asof(*_inputs(spark, base_dir), inner=True)


def run_purchase_enrichment_snapshot_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_snapshot_left(*_inputs(spark, base_dir))


def run_purchase_enrichment_snapshot_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_snapshot_inner(*_inputs(spark, base_dir))


def run_purchase_count_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_count_by_user(read_topic(spark, base_dir, PURCHASES))


def run_purchase_enrichment_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment_backfill(*_inputs(spark, base_dir))


def run_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_history(read_topic(spark, base_dir, PROFILES))


# Reference SQL (DuckDB) stating what each profile and enrichment query returns.
def _current_profiles_sql(where: str = "TRUE") -> str:
    return f"""
    SELECT key, value, "partition", "offset", ts FROM (
      SELECT * FROM user_profiles WHERE key IS NOT NULL AND {where}
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC,
                                 "offset" DESC) = 1)
    WHERE value IS NOT NULL
    """


_LIVE_PURCHASES_SQL = """
SELECT DISTINCT "partition", "offset", ts, key, value FROM user_purchases
WHERE key IS NOT NULL AND value IS NOT NULL
"""

_ENRICHED = """CASE WHEN matched THEN 'Purchase=' || value || ',UserInfo=[' || profile || ']'
                ELSE 'Purchase=' || value || ',UserInfo=null' END"""

def _asof_sql(inner: bool) -> str:
    hit = "AND rec_at.v IS NOT NULL" if inner else ""
    enriched = _ENRICHED.replace("matched", "rec_at.v IS NOT NULL").replace(
        "profile", "rec_at.v"
    )
    return f"""
    WITH m AS (
      SELECT "partition", "offset", ts, key, NULL::VARCHAR AS value, 0 AS side,
             {{'v': value}}::STRUCT(v VARCHAR) AS rec
      FROM (SELECT DISTINCT * FROM user_profiles WHERE key IS NOT NULL)
      UNION ALL
      SELECT "partition", "offset", ts, key, value, 1 AS side, NULL::STRUCT(v VARCHAR) AS rec
      FROM ({_LIVE_PURCHASES_SQL})),
    s AS (
      SELECT *, last_value(rec IGNORE NULLS) OVER (
                  PARTITION BY key ORDER BY ts, side, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec_at
      FROM m)
    SELECT "partition", "offset", key, {enriched} AS value FROM s WHERE side = 1 {hit}
    """


CURRENT_PROFILES_SQL = _current_profiles_sql()

CURRENT_PROFILES_AS_OF_SQL = _current_profiles_sql(f"ts < {CUTOFF_SQL}")

CURRENT_PROFILES_UPSERT_SQL = f"""
WITH batch AS (
  SELECT * FROM user_profiles WHERE key IS NOT NULL AND ts >= {CUTOFF_SQL}
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC,
                             "offset" DESC) = 1)
SELECT key, value, "partition", "offset", ts FROM batch WHERE value IS NOT NULL
UNION ALL
SELECT * FROM ({_current_profiles_sql(f"ts < {CUTOFF_SQL}")})
WHERE key NOT IN (SELECT key FROM batch)
"""

PURCHASE_COUNT_BY_USER_SQL = f"""
SELECT key, count(*)::BIGINT AS purchases FROM ({_LIVE_PURCHASES_SQL}) GROUP BY key
"""


def _snapshot_sql(join: str) -> str:
    return f"""
    SELECT "partition", "offset", key, {_ENRICHED} AS value FROM (
      SELECT p."partition", p."offset", p.key, p.value, c.value AS profile,
             c.value IS NOT NULL AS matched
      FROM ({_LIVE_PURCHASES_SQL}) p {join} JOIN ({_current_profiles_sql()}) c ON p.key = c.key)
    """


PURCHASE_ENRICHMENT_SNAPSHOT_LEFT_SQL = _snapshot_sql("LEFT")
PURCHASE_ENRICHMENT_SNAPSHOT_INNER_SQL = _snapshot_sql("INNER")
PURCHASE_ENRICHMENT_ASOF_LEFT_SQL = _asof_sql(inner=False)
PURCHASE_ENRICHMENT_ASOF_INNER_SQL = _asof_sql(inner=True)


PURCHASE_ENRICHMENT_BACKFILL_SQL = f"""
WITH later AS (
  SELECT p."partition", p."offset", p.key, p.value, c.value AS profile, c.ts AS profile_ts
  FROM ({_LIVE_PURCHASES_SQL}) p
  JOIN user_profiles c ON c.key = p.key AND c.ts > p.ts AND c.value IS NOT NULL
  ANTI JOIN ({_asof_sql(inner=True)}) m ON m."partition" = p."partition" AND m."offset" = p."offset"
  QUALIFY row_number() OVER (PARTITION BY p."partition", p."offset"
                             ORDER BY c.ts, c."partition", c."offset") = 1)
SELECT "partition", "offset", key, 'Purchase=' || value || ',UserInfo=[' || profile || ']' AS value, profile_ts
FROM later
"""

PROFILE_HISTORY_SQL = """
SELECT "partition", "offset", key, value, ts AS valid_from, next AS valid_to
FROM (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts, "partition", "offset") AS next
      FROM (SELECT DISTINCT * FROM user_profiles WHERE key IS NOT NULL))
WHERE value IS NOT NULL
"""


def write_profile_batch(profiles: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of profile changes into the profile table at ``table_dir``.

    The batch's last record per user - a delete included - goes to the batch's
    own folder, replaced if the same batch is written again.
    """
    latest_changes(profiles).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_profile_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current profiles: per user the change of the latest batch, deletes dropped."""
    schema = "key string, value string, partition int, offset bigint, ts timestamp"
    batches = spark.read.schema(f"{schema}, batch_id bigint").parquet(table_dir)
    latest = latest_by_key(batches, "key", ["batch_id", *LOG_ORDER])
    return latest.select(*PROFILE_COLUMNS)


def write_snapshot_enrichment(purchases: DataFrame, profiles: DataFrame, output_dir: str) -> None:
    """The snapshot job: load the profile table whole, then enrich against it.

    The current profiles are written first and read back, so the lookup uses
    one fixed table; both outputs are written as keyed logs.
    """
    current_profiles(profiles).write.mode("overwrite").parquet(f"{output_dir}/profiles")
    table = purchases.sparkSession.read.parquet(f"{output_dir}/profiles")
    table = table.select("key", F.col("value").alias("_profile"))
    joined = live_purchases(purchases).join(table, on="key", how="left").select(
        "partition",
        "offset",
        "key",
        enriched_value(F.col("value"), F.col("_profile"), F.col("_profile").isNotNull()).alias(
            "value"
        ),
        F.col("_profile").isNotNull().alias("matched"),
    )
    joined.drop("matched").write.mode("overwrite").parquet(f"{output_dir}/enriched_left")
    joined.where(F.col("matched")).drop("matched").write.mode("overwrite").parquet(
        f"{output_dir}/enriched_inner"
    )
