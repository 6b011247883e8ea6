"""Jobs over all topics that are keyed by users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.functions.sql import duckdb_lower
from tablelog.functions.votes import vote_user
from tablelog.plans import colors, purchases
from tablelog.plans.topics import LANDING_COLUMNS, topic_records
from tablelog.sources.records import LOG_ORDER, read_topic

VOTES = colors.TOPIC


def user_overview(profiles: DataFrame, votes: DataFrame, buys: DataFrame) -> DataFrame:
    """One row for each current user: ``key, profile, color, purchases``.

    The three topics are folded together in one shuffle by user, in which a user's
    last profile, last vote and number of purchases each take one field.  So votes
    and purchases cannot multiply a row, and a very active user sends one partial
    row from each task.
    """
    last = lambda value: F.struct(*LOG_ORDER, F.col(value).alias("value"))
    none = F.lit(None).cast("struct<ts:timestamp,partition:int,offset:bigint,value:string>")
    zero = F.lit(0).cast("bigint")
    parts = [
        purchases.profile_changes(profiles).select("key", last("value").alias("p"), none.alias("c"), zero.alias("n")),
        colors.valid_votes(votes).select(F.col("user").alias("key"), none.alias("p"), last("color").alias("c"), zero.alias("n")),
        purchases.live_purchases(buys).select("key", none.alias("p"), none.alias("c"), F.lit(1).cast("bigint").alias("n")),
    ]
    rows = parts[0].union(parts[1]).union(parts[2])
    users = rows.groupBy("key").agg(F.max("p").alias("p"), F.max("c").alias("c"), F.sum("n").alias("purchases"))
    users = users.where("p.value is not null")
    return users.select("key", F.col("p.value").alias("profile"), F.col("c.value").alias("color"), "purchases")


def write_user_overview(profiles: DataFrame, votes: DataFrame, buys: DataFrame, output_dir: str) -> None:
    """The overview as a table sorted by user."""
    rows = user_overview(profiles, votes, buys).repartitionByRange("key").sortWithinPartitions("key")
    rows.write.mode("overwrite").parquet(f"{output_dir}/user_overview")


def without_deleted_users(records: DataFrame) -> DataFrame:
    """Landed records of the user topics without those of deleted users.

    ``records`` are landed ones with their ``topic``.  A user is deleted if the last
    profile record has no value.  All their profiles, purchases and votes go, valid
    or not; records that name no user stay.
    """
    records = topic_records(records)
    profiles = records.where(F.col("topic") == purchases.PROFILES)
    deleted = purchases.latest_changes(profiles).where("value is null").select(F.col("key").alias("_user"))
    voter = F.when(F.col("value").contains(","), vote_user(F.col("value")))
    user = F.when(F.col("topic") == VOTES, voter).otherwise(F.col("key"))
    return records.withColumn("_user", user).join(deleted, "_user", "left_anti").select(*LANDING_COLUMNS)


def run_user_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_overview(*[read_topic(spark, base_dir, t) for t in (purchases.PROFILES, VOTES, purchases.PURCHASES)])


def run_deleted_user_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    topics = [
        read_topic(spark, base_dir, t).withColumn("topic", F.lit(t)) for t in (purchases.PROFILES, purchases.PURCHASES, VOTES)
    ]
    return without_deleted_users(topics[0].unionByName(topics[1]).unionByName(topics[2]))


# Reference SQL (DuckDB) stating what each query returns.
USER_OVERVIEW_SQL = f"""
SELECT p.key, p.value AS profile, c.color, coalesce(n.purchases, 0)::BIGINT AS purchases
FROM ({purchases.CURRENT_PROFILES_SQL}) p
LEFT JOIN ({colors.CURRENT_USER_COLORS_SQL}) c ON c."user" = p.key
LEFT JOIN ({purchases.PURCHASE_COUNT_BY_USER_SQL}) n ON n.key = p.key
"""

DELETED_USER_ERASURE_SQL = f"""
WITH gone AS (
  SELECT key FROM (SELECT * FROM user_profiles WHERE key IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1)
  WHERE value IS NULL)
SELECT DISTINCT 'user_profiles' AS topic, * FROM user_profiles WHERE key IS NULL OR key NOT IN (FROM gone)
UNION ALL
SELECT DISTINCT 'user_purchases', * FROM user_purchases WHERE key IS NULL OR key NOT IN (FROM gone)
UNION ALL
SELECT DISTINCT 'color_votes', * FROM color_votes
WHERE value IS NULL OR strpos(value, ',') = 0 OR {duckdb_lower("split_part(value, ',', 1)")} NOT IN (FROM gone)
"""
