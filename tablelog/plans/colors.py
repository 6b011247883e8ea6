"""Users per current favorite color over the ``color_votes`` topic.

A vote is a record whose value holds a comma: ``user,color[,ignored...]``, both
parts lowercased and never trimmed.  Only votes for an allowed color (red,
blue, green by default) are staged, keyed by user, into a user-to-color log;
the log is read as a table (last vote per user in log order) and its rows are
counted per color.  The allow-list runs before the table, so a vote for another
color leaves the user's earlier vote standing.  A color that loses all its
users stays in the count table at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelog.functions.sql import CUTOFF_SQL, duckdb_lower
from tablelog.functions.votes import DEFAULT_COLORS, vote_color, vote_reject_reason, vote_user
from tablelog.operators.aggregates import (
    count_table_groups,
    regroup_deltas,
    table_count_changelog,
)
from tablelog.operators.scans import DEFAULT_BUCKET_SECONDS, carry_ts, time_bucket
from tablelog.operators.tables import latest_by_key
from tablelog.sources.records import (
    DEFAULT_CUTOFF,
    LOG_ORDER,
    arrived_before,
    arrived_from,
    distinct_records,
    read_topic,
)

TOPIC = "color_votes"


def parse_votes(records: DataFrame, allowed: tuple[str, ...] = DEFAULT_COLORS) -> DataFrame:
    """Every record with ``user``, ``color`` and ``reason`` (null for a valid vote)."""
    value = F.col("value")
    return records.select(
        "partition",
        "offset",
        "ts",
        "value",
        vote_user(value).alias("user"),
        vote_color(value).alias("color"),
        vote_reject_reason(value, allowed).alias("reason"),
    )


def valid_votes(records: DataFrame, allowed: tuple[str, ...] = DEFAULT_COLORS) -> DataFrame:
    """Valid votes, repeated records included: ``partition, offset, ts, user, color``."""
    return (
        parse_votes(records, allowed)
        .where(F.col("reason").isNull())
        .select("partition", "offset", "ts", "user", "color")
    )


def user_color_stage(records: DataFrame, allowed: tuple[str, ...] = DEFAULT_COLORS) -> DataFrame:
    """The cleaned, re-keyed user-to-color log (one row per distinct record)."""
    return distinct_records(valid_votes(records, allowed))


def color_vote_rejects(records: DataFrame, allowed: tuple[str, ...] = DEFAULT_COLORS) -> DataFrame:
    """Records that give no valid vote: ``partition, offset, ts, value, reason``."""
    rejects = (
        parse_votes(records, allowed)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "ts", "value", "reason")
    )
    return distinct_records(rejects)


def current_user_colors(votes: DataFrame) -> DataFrame:
    """Last valid vote per user: ``user, color, partition, offset, ts``.

    One ``max(struct)`` per user, combined map-side: an active user with many
    votes sends one partial row per task.  Repeated records are harmless.
    """
    latest = latest_by_key(votes, "user", LOG_ORDER, value="color")
    return latest.select("user", "color", "partition", "offset", "ts")


def favorite_color_counts_from_votes(votes: DataFrame) -> DataFrame:
    """``color, count`` of current users; colors ever voted for stay at 0.

    One pass: each user keeps the last color, and the few allowed colors used.
    """
    last = F.max(F.struct(*LOG_ORDER, "color"))["color"]
    users = votes.groupBy("user").agg(last.alias("last"), F.collect_set("color").alias("used"))
    each = users.select("last", F.explode("used").alias("color"))
    is_last = (F.col("color") == F.col("last")).cast("bigint")
    return each.groupBy("color").agg(F.sum(is_last).alias("count"))


def favorite_color_counts(
    records: DataFrame, allowed: tuple[str, ...] = DEFAULT_COLORS
) -> DataFrame:
    """``color, count`` of users per current favorite color (0 rows kept)."""
    return favorite_color_counts_from_votes(valid_votes(records, allowed))


def color_vote_deltas(
    records: DataFrame,
    allowed: tuple[str, ...] = DEFAULT_COLORS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Signed changes per vote: ``partition, offset, delta, color``.

    +1 for the vote's color and, when the user voted before, -1 for the color
    of the previous vote (also when it is the same color).
    """
    deltas = _deltas(valid_votes(records, allowed), bucket_seconds)
    return deltas.select("partition", "offset", F.col("delta").cast("int").alias("delta"), "color")


def _deltas(votes: DataFrame, bucket_seconds: int, initial_users: DataFrame | None = None):
    # Copies of a vote are dropped map-side before the shuffle by user.
    votes = distinct_records(votes)
    if initial_users is not None:
        votes = votes.unionByName(
            initial_users.select(
                F.lit(-1).alias("partition"),
                F.lit(-1).cast("bigint").alias("offset"),
                carry_ts().alias("ts"),
                "user",
                "color",
            )
        )
    deltas = regroup_deltas(votes, "user", "color", LOG_ORDER, time_bucket("ts", bucket_seconds))
    if initial_users is not None:
        deltas = deltas.where(F.col("partition") >= 0)
    return deltas


def favorite_color_changelog(
    records: DataFrame,
    allowed: tuple[str, ...] = DEFAULT_COLORS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Count history: ``partition, offset, color, count`` for each change a vote made.

    A vote that moves a user gives a row for the old color and one for the new;
    a repeated vote for the same color gives one row with the count unchanged.
    Colors are few and hot, so the running count is bucketed by minute.
    """
    return changelog_from_votes(valid_votes(records, allowed), bucket_seconds)


def changelog_from_votes(
    votes: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    initial_users: DataFrame | None = None,
    initial_counts: DataFrame | None = None,
) -> DataFrame:
    """The count history of valid votes, optionally continuing an earlier state.

    ``initial_users`` (``user, color``) and ``initial_counts`` (``color,
    count``) are the user table and counts before these votes.
    """
    deltas = _deltas(votes, bucket_seconds, initial_users)
    history = table_count_changelog(
        deltas, "color", LOG_ORDER, time_bucket("ts", bucket_seconds), initial_counts
    )
    return history.select("partition", "offset", "color", "count")




def write_favorite_color_changelog(records: DataFrame, output_dir: str) -> None:
    """Append the count history to the output changelog."""
    favorite_color_changelog(records).write.mode("append").parquet(f"{output_dir}/color_changelog")


def favorite_color_counts_as_of(records: DataFrame, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    """Counts as they stood at ``as_of`` (records strictly before it)."""
    return favorite_color_counts(arrived_before(records, as_of))


def apply_votes(
    users: DataFrame, counts: DataFrame, batch_votes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of valid votes to a user-to-color table and its counts.

    Each voting user's last batch vote replaces their color: the old color
    loses one, the new gains one.  Colors voted for in the batch appear in the
    counts even if they end at 0.  Returns ``(users, counts)`` after the merge.
    """
    last = current_user_colors(batch_votes)
    cols = ["user", "color", "partition", "offset", "ts"]
    new_users = users.select(*cols, F.lit(0).alias("_batch")).unionByName(
        last.select(*cols, F.lit(1).alias("_batch"))
    )
    merged_users = latest_by_key(new_users, "user", ["_batch", *LOG_ORDER], value="color").select(
        "user", "color", "partition", "offset", "ts"
    )
    moved = last.alias("n").join(users.alias("o"), on="user", how="left")
    plus = moved.select(F.col("n.color").alias("color"), F.lit(1).alias("delta"))
    minus = moved.where(F.col("o.color").isNotNull()).select(
        F.col("o.color").alias("color"), F.lit(-1).alias("delta")
    )
    seen = batch_votes.select("color", F.lit(0).alias("delta"))
    current = counts.select("color", F.col("count").alias("delta"))
    merged_counts = (
        current.unionByName(plus)
        .unionByName(minus)
        .unionByName(seen)
        .groupBy("color")
        .agg(F.sum("delta").cast("bigint").alias("count"))
    )
    return merged_users, merged_counts


def favorite_color_upsert(
    records: DataFrame, cutoff: str = DEFAULT_CUTOFF, allowed: tuple[str, ...] = DEFAULT_COLORS
) -> DataFrame:
    """Counts after applying the votes from ``cutoff`` on to the state before it."""
    before = valid_votes(arrived_before(records, cutoff), allowed)
    batch = valid_votes(arrived_from(records, cutoff), allowed)
    _, counts = apply_votes(
        current_user_colors(before), favorite_color_counts_from_votes(before), batch
    )
    return counts


def write_favorite_colors(records: DataFrame, output_dir: str) -> None:
    """The batch job: staged user-to-color log, quarantine and count table."""
    user_color_stage(records).write.mode("overwrite").parquet(f"{output_dir}/user_color_stage")
    color_vote_rejects(records).write.mode("overwrite").parquet(f"{output_dir}/rejects")
    staged = records.sparkSession.read.parquet(f"{output_dir}/user_color_stage")
    favorite_color_counts_from_votes(staged).write.mode("overwrite").parquet(
        f"{output_dir}/color_counts"
    )


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, base_dir, TOPIC)


def run_user_color_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_color_stage(_records(spark, base_dir))


def run_color_vote_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return color_vote_rejects(_records(spark, base_dir))


def run_current_user_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_user_colors(valid_votes(_records(spark, base_dir)))


def run_favorite_color_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return favorite_color_counts(_records(spark, base_dir))


def run_color_vote_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return color_vote_deltas(_records(spark, base_dir))


def run_favorite_color_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return favorite_color_changelog(_records(spark, base_dir))


def run_favorite_color_counts_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return favorite_color_counts_as_of(_records(spark, base_dir))


def run_favorite_color_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return favorite_color_upsert(_records(spark, base_dir))


# Reference SQL (DuckDB) stating what each color query returns.
def _parsed_sql(where: str = "TRUE") -> str:
    user = duckdb_lower("split_part(value, ',', 1)")
    color = duckdb_lower("split_part(value, ',', 2)")
    return f"""
    SELECT "partition", "offset", ts, value, {user} AS "user", {color} AS color,
      CASE WHEN value IS NULL THEN 'null value'
           WHEN strpos(value, ',') = 0 THEN 'no comma'
           WHEN {color} = '' THEN 'empty color'
           WHEN {color} NOT IN ('red', 'blue', 'green') THEN 'color not allowed' END AS reason
    FROM (SELECT DISTINCT * FROM color_votes WHERE {where})
    """


def _votes_sql(where: str = "TRUE") -> str:
    return f"""SELECT "partition", "offset", ts, "user", color FROM ({_parsed_sql(where)})
    WHERE reason IS NULL"""


def _current_sql(where: str = "TRUE") -> str:
    return f"""
    SELECT "user", color, "partition", "offset", ts FROM ({_votes_sql(where)})
    QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, "partition" DESC,
                               "offset" DESC) = 1
    """


def _counts_sql(where: str = "TRUE") -> str:
    return f"""
    SELECT g.color, coalesce(c.n, 0)::BIGINT AS count
    FROM (SELECT DISTINCT color FROM ({_votes_sql(where)})) g
    LEFT JOIN (SELECT color, count(*) AS n FROM ({_current_sql(where)}) GROUP BY color) c
      ON g.color = c.color
    """


def _deltas_sql() -> str:
    return f"""
    SELECT "partition", "offset", ts, color, 1 AS delta FROM v
    UNION ALL
    SELECT "partition", "offset", ts, prev AS color, -1 AS delta FROM v WHERE prev IS NOT NULL
    """


_WITH_PREV = f"""
WITH v AS (SELECT *, lag(color) OVER (PARTITION BY "user" ORDER BY ts, "partition", "offset")
                     AS prev
           FROM ({_votes_sql()}))
"""

USER_COLOR_STAGE_SQL = _votes_sql()

COLOR_VOTE_REJECTS_SQL = f"""
SELECT "partition", "offset", ts, value, reason FROM ({_parsed_sql()}) WHERE reason IS NOT NULL
"""

CURRENT_USER_COLORS_SQL = _current_sql()

FAVORITE_COLOR_COUNTS_SQL = _counts_sql()

FAVORITE_COLOR_COUNTS_AS_OF_SQL = _counts_sql(f"ts < {CUTOFF_SQL}")

FAVORITE_COLOR_UPSERT_SQL = f"""
WITH before AS ({_current_sql(f"ts < {CUTOFF_SQL}")}),
     batch AS ({_current_sql(f"ts >= {CUTOFF_SQL}")}),
     merged AS (SELECT * FROM batch
                UNION ALL SELECT * FROM before WHERE "user" NOT IN (SELECT "user" FROM batch)),
     colors AS (SELECT color FROM ({_counts_sql(f"ts < {CUTOFF_SQL}")})
                UNION SELECT color FROM ({_votes_sql(f"ts >= {CUTOFF_SQL}")}))
SELECT g.color, coalesce(c.n, 0)::BIGINT AS count
FROM colors g LEFT JOIN (SELECT color, count(*) AS n FROM merged GROUP BY color) c
  ON g.color = c.color
"""

COLOR_VOTE_DELTAS_SQL = f"""
{_WITH_PREV}
SELECT "partition", "offset", delta::INTEGER AS delta, color FROM ({_deltas_sql()})
"""

FAVORITE_COLOR_CHANGELOG_SQL = f"""
{_WITH_PREV}
SELECT "partition", "offset", color,
       sum(net) OVER (PARTITION BY color ORDER BY ts, "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM (SELECT "partition", "offset", ts, color, sum(delta) AS net
      FROM ({_deltas_sql()}) GROUP BY ALL)
"""


def write_vote_batch(records: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of votes into the user-to-color table at ``table_dir``.

    The batch's last valid vote per user goes to ``users/batch_id=N`` and the
    colors it voted for to ``colors/batch_id=N``; writing the same batch again
    replaces both, so a rerun leaves the tables unchanged.
    """
    votes = valid_votes(records)
    current_user_colors(votes).write.mode("overwrite").parquet(
        f"{table_dir}/users/batch_id={batch_id}"
    )
    votes.select("color").distinct().write.mode("overwrite").parquet(
        f"{table_dir}/colors/batch_id={batch_id}"
    )


def read_color_tables(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(users, counts)`` after all written batches: each user's color from
    the latest batch that has a vote of theirs, and users per color (0 kept)."""
    schema = "user string, color string, partition int, offset bigint, ts timestamp"
    users = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{table_dir}/users")
    current = latest_by_key(users, "user", ["batch_id", *LOG_ORDER], value="color").select(
        "user", "color", "partition", "offset", "ts"
    )
    seen = spark.read.schema("color string, batch_id bigint").parquet(f"{table_dir}/colors")
    return current, count_table_groups(current, "color", seen)
