"""Structured Streaming forms of the pipelines.

Every ``start_*`` function starts the queries of one streaming job over a
source of topic records (a folder that receives Parquet files, or any
``readStream`` source with the record schema) and returns them; each query has
its own checkpoint under ``checkpoint_dir``, so a stop and restart resumes from
saved progress and state.  A job reads its source once for all its outputs and
takes each record - each (partition, offset) - once, however late a copy comes
(see :mod:`tablelog.streaming.state`).

The ``run_*`` functions run a job to completion over one folder of topic dumps
(``availableNow``) in a fresh folder under the session's shared root, and read
the result back as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelog.functions.sql import CUTOFF_SQL
from tablelog.plans import bank, colors, purchases, topics, words
from tablelog.session import allow_repeated_fields, run_folder
from tablelog.sources.records import (
    DEFAULT_CUTOFF,
    arrived_before,
    arrived_from,
    distinct_records,
    read_records,
    read_topic,
)
from tablelog.streaming import batches
from tablelog.streaming.logs import batches_of, compact
from tablelog.streaming.sinks import read_batches, read_upserted, write_batch, write_changelog
from tablelog.streaming.staged import StagedLog
from tablelog.streaming.state import next_batch, once, read_state

RANGE_SCHEMA = "topic string, partition int, first_offset bigint, last_offset bigint"
WORD_COUNT_SCHEMA = "word string, count bigint"
WORD_HISTORY_SCHEMA = "partition int, offset bigint, position int, word string, count bigint"
BALANCE_SCHEMA = "key string, count bigint, balance bigint, time string, value string"
BALANCE_HISTORY_SCHEMA = f"partition int, offset bigint, {BALANCE_SCHEMA}"
VOTE_SCHEMA = (
    "partition int, offset bigint, ts timestamp, value string, user string, color string, "
    "reason string, valid boolean"
)
STAGED_VOTE_SCHEMA = "partition int, offset bigint, ts timestamp, user string, color string"
COLOR_COUNT_SCHEMA = "color string, count bigint"
COLOR_HISTORY_SCHEMA = "partition int, offset bigint, color string, count bigint"
ENRICHED_SCHEMA = "output string, partition int, offset bigint, key string, value string"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _append(
    df: DataFrame, path: str, checkpoint: str, available_now: bool, name: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .queryName(name)
        .outputMode("append")
        .partitionBy(*partition_by)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def _start(df: DataFrame, step: batches.Step, name: str, checkpoint: str, available_now: bool):
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(step)
    return [_trigger(writer, available_now).start()]


def stream_aggregate(
    records: DataFrame, key: str, aggs, table_dir: str, checkpoint: str, available_now=False
):
    """Keep ``groupBy(key).agg(*aggs)`` over a stream, upserted per trigger.

    Records with a null key are skipped, as a keyed aggregate skips them.
    Returns the started query; :func:`tablelog.streaming.sinks.read_upserted`
    reads the current table.
    """
    state = records.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return write_changelog(state, table_dir, checkpoint, available_now)


def stream_running_aggregate(
    records: DataFrame,
    key: str,
    order: Sequence[str],
    aggs: dict[str, tuple[str, str | None]],
    keep: Sequence[str],
    out_dir: str,
    checkpoint: str,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Every intermediate aggregate value of a stream, one row for each record.

    Rows go to ``{out_dir}/history``; see :func:`tablelog.streaming.batches.running_totals`
    for the arguments.  They do not depend on where batches end, as long as a key's
    records arrive in order.
    """
    step = batches.running_totals(out_dir, key, order, aggs, keep)
    return _start(records, once(step, f"{out_dir}/state/seen"), f"running_{key}", checkpoint, available_now)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped (an ``availableNow`` run has drained)."""
    for q in queries:
        q.awaitTermination()


def _source(spark: SparkSession, source: str | DataFrame, max_files: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return read_records(spark, source, streaming=True, max_files_per_trigger=max_files)


def _job(spark, source, max_files, step, name, out_dir, checkpoint_dir, available_now):
    """One query that runs ``step`` on each batch of records not seen before."""
    records = _source(spark, source, max_files)
    step = once(step, f"{out_dir}/state/seen")
    return _start(records, step, name, f"{checkpoint_dir}/{name}", available_now)


# --- word count -----------------------------------------------------------------

def start_word_count(spark, source, out_dir, checkpoint_dir, available_now=False, max_files=None):
    """Running word counts, merged per trigger, and quarantine, from one read.

    Outputs: ``{out_dir}/word_count`` (upserts per batch, read with
    :func:`read_word_count`) and ``{out_dir}/rejects`` (null lines).
    """
    step = batches.count_words(out_dir)
    return _job(spark, source, max_files, step, "word_count", out_dir, checkpoint_dir, available_now)


def read_word_count(spark, out_dir) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/word_count", WORD_COUNT_SCHEMA, ["word"])


def read_word_count_updates(spark, out_dir) -> DataFrame:
    """Every update emitted, one row per changed word per trigger."""
    return read_batches(spark, f"{out_dir}/word_count", WORD_COUNT_SCHEMA).select(
        "batch_id", "word", "count"
    )


def start_word_count_history(spark, source, out_dir, checkpoint_dir, available_now=False,
                             max_files=None):
    """One output row per token with the word's count so far, in ``{out_dir}/history``."""
    step = batches.word_history(out_dir)
    return _job(spark, source, max_files, step, "word_history", out_dir, checkpoint_dir, available_now)


# --- balances -------------------------------------------------------------------

def start_bank_balance(spark, source, out_dir, checkpoint_dir, available_now=False,
                       max_files=None):
    """Balances kept in state, upserted per trigger, each transaction once.

    Outputs, from one read and parse: ``{out_dir}/balances`` (read with
    :func:`read_balances`) and ``{out_dir}/rejects``.
    """
    allow_repeated_fields(spark)
    step = batches.balances(out_dir)
    return _job(spark, source, max_files, step, "balances", out_dir, checkpoint_dir, available_now)


def read_balances(spark, out_dir) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/balances", BALANCE_SCHEMA, ["key"])


def read_balance_updates(spark, out_dir) -> DataFrame:
    return read_batches(spark, f"{out_dir}/balances", BALANCE_SCHEMA)


def start_bank_balance_history(spark, source, out_dir, checkpoint_dir, available_now=False,
                               max_files=None):
    """One output row per valid transaction with the balance after it, in ``{out_dir}/history``."""
    allow_repeated_fields(spark)
    step = batches.balance_history(out_dir)
    return _job(spark, source, max_files, step, "balance_history", out_dir, checkpoint_dir, available_now)


# --- favorite colors ------------------------------------------------------------

def start_user_color_stage(spark, source, out_dir, checkpoint_dir, available_now=False,
                           max_files=None):
    """First stage: parsed votes appended to ``{out_dir}/votes``, valid ones apart from rejects.

    One query writes both, so the source is read once.  :func:`read_user_colors` and
    :func:`read_vote_rejects` give the two parts.
    """
    parsed = colors.parse_votes(distinct_records(_source(spark, source, max_files)))
    parsed = parsed.withColumn("valid", F.col("reason").isNull())
    return [
        _append(parsed, f"{out_dir}/votes", f"{checkpoint_dir}/votes", available_now,
                "user_color_stage", ["valid"])
    ]


def _staged(votes: DataFrame) -> DataFrame:
    return votes.where("valid").select("partition", "offset", "ts", "user", "color")


def read_user_colors(spark, out_dir) -> DataFrame:
    return _staged(spark.read.schema(VOTE_SCHEMA).parquet(f"{out_dir}/votes"))


def read_vote_rejects(spark, out_dir) -> DataFrame:
    votes = spark.read.schema(VOTE_SCHEMA).parquet(f"{out_dir}/votes")
    return votes.where("not valid").select("partition", "offset", "ts", "value", "reason")


def start_vote_log(spark, source, log: StagedLog, out_dir, checkpoint_dir, available_now=False,
                   max_files=None):
    """First stage for a log that is cut behind its readers: valid votes, each once."""
    step = lambda records, batch_id: log.append(colors.user_color_stage(records), batch_id)
    return _job(spark, source, max_files, step, "vote_log", out_dir, checkpoint_dir, available_now)


def start_color_counts(spark, out_dir, checkpoint_dir, available_now=False, history=False):
    """Second stage: users per color from the staged log, decrements included.

    The staged log is taken in whole committed batches of the first stage (no file
    cap), which keeps each user's votes in order.  Changed counts go to
    ``{out_dir}/color_counts``; with ``history`` the count after every single change
    goes to ``{out_dir}/history`` too.
    """
    votes = _staged(spark.readStream.schema(VOTE_SCHEMA).parquet(f"{out_dir}/votes"))
    step = batches.color_counts(out_dir, history)
    return _start(votes, step, "color_counts", f"{checkpoint_dir}/color_counts", available_now)


def read_color_counts(spark, out_dir) -> DataFrame:
    return read_upserted(spark, f"{out_dir}/color_counts", COLOR_COUNT_SCHEMA, ["color"])


# --- purchase enrichment --------------------------------------------------------

def start_enrichment(spark, purchases_source, profiles_source, out_dir, checkpoint_dir,
                     available_now=False):
    """Enrich purchases from the changing profile stream, as of arrival.

    One query reads both streams and writes left and inner rows to
    ``{out_dir}/enriched``.  Every trigger takes all that has arrived on both: a cap
    on files would let purchases run ahead of the profiles before them.
    """
    sources = {purchases.PROFILES: profiles_source, purchases.PURCHASES: purchases_source}
    columns = ["partition", "offset", "ts", "key", "value"]
    changes, buys = [
        _source(spark, source, None).select(F.lit(topic).alias("topic"), *columns)
        for topic, source in sources.items()
    ]
    step = once(batches.enrichment(out_dir), f"{out_dir}/state/seen", by=("topic", "partition"))
    return _start(changes.unionByName(buys), step, "purchase_enrichment", f"{checkpoint_dir}/enriched", available_now)


def start_static_enrichment(spark, purchases_source, profile_table: DataFrame, out_dir,
                            checkpoint_dir, available_now=False, max_files=None):
    """Enrich purchases against a profile table fixed for the life of the query.

    ``profile_table`` (``key, value``) should be materialized (written or
    checkpointed) before the start, so every batch sees the same snapshot.
    One read of the purchases feeds the left and inner folders.
    """
    step = batches.static_enrichment(out_dir, profile_table)
    return _job(spark, purchases_source, max_files, step, "enriched", out_dir, checkpoint_dir, available_now)


def start_live_enrichment(spark, purchases_source, profile_versions, out_dir, checkpoint_dir,
                          available_now=False, max_files=None):
    """Enrich purchases from a profile table that is published anew every day.

    ``profile_versions`` is the folder that :func:`tablelog.streaming.batches.publish_daily_profiles`
    publishes to; new versions take effect while the query runs.
    """
    step = batches.live_enrichment(out_dir, profile_versions)
    return _job(spark, purchases_source, max_files, step, "live", out_dir, checkpoint_dir, available_now)


def start_intake(spark, records: DataFrame, out_dir, checkpoint_dir, available_now=False):
    """Pass on each record of several topics once, to ``{out_dir}/records``.

    The offsets taken in are kept as ranges, read with :func:`read_offset_ranges`.
    """
    write = lambda fresh, batch_id: write_batch(fresh, f"{out_dir}/records", batch_id)
    step = once(write, f"{out_dir}/state/seen", by=("topic", "partition"))
    return _start(records, step, "intake", f"{checkpoint_dir}/intake", available_now)


def read_offset_ranges(spark, out_dir) -> DataFrame:
    """``topic, partition, first_offset, last_offset`` of all records taken in."""
    seen = f"{out_dir}/state/seen"
    return read_state(spark, seen, next_batch(spark, seen), RANGE_SCHEMA)


# The keyed output logs: columns, key, and the value that a reader of the log gets.
OUTPUT_LOGS = {
    "word_count": (WORD_COUNT_SCHEMA, "word", "count"),
    "color_counts": (COLOR_COUNT_SCHEMA, "color", "count"),
    "balances": (BALANCE_SCHEMA, "key", "value"),
}


def compact_output_logs(spark, out_dir, stopped: bool = False) -> None:
    """Reduce the output logs in a folder to each key's last update.

    Streams may go on meanwhile; if they are ``stopped``, the newest batch is taken too.
    """
    for name, (schema, key, _) in OUTPUT_LOGS.items():
        log = f"{out_dir}/{name}"
        known = batches_of(spark, log)
        compact(spark, log, schema, [key], known[-1] if stopped and known else None)


ENRICHED_OUTPUT = "partition int, offset bigint, key string, value string"


def read_static_enrichment(spark, out_dir) -> DataFrame:
    parts = []
    for name in ("left", "inner"):
        rows = read_batches(spark, f"{out_dir}/{name}", f"{ENRICHED_OUTPUT}, _matched boolean")
        parts.append(
            rows.select(F.lit(name).alias("output"), "partition", "offset", "key", "value")
        )
    return parts[0].unionByName(parts[1])


def read_enrichment(spark, out_dir) -> DataFrame:
    return read_batches(spark, f"{out_dir}/enriched", ENRICHED_SCHEMA).drop("batch_id")


def read_history(spark, out_dir, schema: str) -> DataFrame:
    """All rows that a history job has written."""
    return read_batches(spark, f"{out_dir}/history", schema).drop("batch_id")


# --- run over a folder of dumps (availableNow) ------------------------------------

def _run(spark: SparkSession, name: str):
    root = run_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoints"


def _topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return read_topic(spark, base_dir, topic, streaming=True)


def run_word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "word_count_stream")
    await_all(start_word_count(spark, _topic(spark, base_dir, "text_lines"), out, cp, True))
    return read_word_count(spark, out)


def run_word_count_update_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "word_count_update_stream")
    await_all(start_word_count(spark, _topic(spark, base_dir, "text_lines"), out, cp, True))
    return read_word_count_updates(spark, out)


def run_word_count_stream_history(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "word_count_stream_history")
    lines = _topic(spark, base_dir, "text_lines")
    await_all(start_word_count_history(spark, lines, out, cp, True))
    return read_history(spark, out, WORD_HISTORY_SCHEMA)


def run_bank_balance_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "bank_balance_stream")
    records = _topic(spark, base_dir, "bank_transactions")
    await_all(start_bank_balance(spark, records, out, cp, True))
    return read_balances(spark, out)


def run_bank_balance_update_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "bank_balance_update_stream")
    records = _topic(spark, base_dir, "bank_transactions")
    await_all(start_bank_balance(spark, records, out, cp, True))
    return read_balance_updates(spark, out)


def run_bank_balance_history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "bank_balance_history_stream")
    records = _topic(spark, base_dir, "bank_transactions")
    await_all(start_bank_balance_history(spark, records, out, cp, True))
    return read_history(spark, out, BALANCE_HISTORY_SCHEMA)


def run_user_color_stage_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "user_color_stage_stream")
    await_all(start_user_color_stage(spark, _topic(spark, base_dir, "color_votes"), out, cp, True))
    return read_user_colors(spark, out)


def run_favorite_color_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "favorite_color_stream")
    await_all(start_user_color_stage(spark, _topic(spark, base_dir, "color_votes"), out, cp, True))
    await_all(start_color_counts(spark, out, cp, True))
    return read_color_counts(spark, out)


def run_favorite_color_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "favorite_color_changelog_stream")
    await_all(start_user_color_stage(spark, _topic(spark, base_dir, "color_votes"), out, cp, True))
    await_all(start_color_counts(spark, out, cp, True, history=True))
    return read_history(spark, out, COLOR_HISTORY_SCHEMA)


def run_favorite_color_update_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The color counts as emitted per trigger: only colors a trigger changed,
    with their merged counts (``color, count, batch_id``)."""
    out, cp = _run(spark, "favorite_color_update_stream")
    await_all(start_user_color_stage(spark, _topic(spark, base_dir, "color_votes"), out, cp, True))
    await_all(start_color_counts(spark, out, cp, True))
    return read_batches(spark, f"{out}/color_counts", COLOR_COUNT_SCHEMA)


def run_purchase_enrichment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "purchase_enrichment_stream")
    buys = _topic(spark, base_dir, "user_purchases")
    profiles = _topic(spark, base_dir, "user_profiles")
    await_all(start_enrichment(spark, buys, profiles, out, cp, True))
    return read_enrichment(spark, out)


def run_purchase_enrichment_live_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table is published for each day that has purchases."""
    out, cp = _run(spark, "purchase_enrichment_live_lookup")
    profiles = read_topic(spark, base_dir, "user_profiles")
    buys = purchases.live_purchases(read_topic(spark, base_dir, "user_purchases"))
    day = F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")
    for row in buys.select(F.date_from_unix_date(day).alias("day")).distinct().orderBy("day").collect():
        batches.publish_daily_profiles(profiles, f"{out}/profiles", row.day)
    await_all(start_live_enrichment(
        spark, _topic(spark, base_dir, "user_purchases"), f"{out}/profiles", out, cp, True))
    schema = "partition int, offset bigint, key string, version date, value string"
    return read_batches(spark, f"{out}/left", schema).drop("batch_id")


def run_topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    out, cp = _run(spark, "topic_offset_ranges")
    await_all(start_intake(spark, topics.all_records(spark, base_dir, streaming=True), out, cp, True))
    return read_offset_ranges(spark, out)


def run_output_log_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records arrive in two parts, and the streams' logs are compacted after each."""
    out, cp = _run(spark, "output_log_compaction")
    for arrived in (arrived_before, arrived_from):
        for topic in ("text_lines", "color_votes", "bank_transactions"):
            records = arrived(read_topic(spark, base_dir, topic), DEFAULT_CUTOFF)
            records.write.mode("append").parquet(f"{out}/arrived/{topic}")
        running = [
            *start_word_count(spark, f"{out}/arrived/text_lines", f"{out}/words", f"{cp}/words", True),
            *start_bank_balance(spark, f"{out}/arrived/bank_transactions", f"{out}/bank", f"{cp}/bank", True),
        ]
        await_all(start_user_color_stage(spark, f"{out}/arrived/color_votes", f"{out}/colors", f"{cp}/colors", True))
        await_all(start_color_counts(spark, f"{out}/colors", f"{cp}/colors", True))
        await_all(running)
        for folder in ("words", "colors", "bank"):
            compact_output_logs(spark, f"{out}/{folder}", stopped=True)
    rows = None
    for folder, log, name in (
        ("words", "word_count", "word_count"), ("colors", "color_counts", "favorite_color"), ("bank", "balances", "bank_balance")
    ):
        schema, key, value = OUTPUT_LOGS[log]
        one = read_batches(spark, f"{out}/{folder}/{log}", schema).select(
            F.lit(name).alias("log"), F.col(key).alias("key"), F.col(value).cast("string").alias("value")
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def run_staged_log_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes arrive in two parts.  One reader of the staged log takes both; the other one
    stops after the first part, and catches up once the log has been shortened."""
    out, cp = _run(spark, "staged_log_retention")
    log = StagedLog(spark, f"{out}/votes", STAGED_VOTE_SCHEMA)
    counts, users = f"{out}/counts", f"{out}/users"
    for arrived, readers in (
        (arrived_before, {counts: batches.color_counts, users: batches.user_colors}),
        (arrived_from, {counts: batches.color_counts}),
    ):
        records = arrived(read_topic(spark, base_dir, "color_votes"), DEFAULT_CUTOFF)
        records.write.mode("append").parquet(f"{out}/arrived")
        await_all(start_vote_log(spark, f"{out}/arrived", log, out, cp, True))
        for reader, step in readers.items():
            log.follow(reader, step(reader))
    log.retain([counts, users])
    log.follow(users, batches.user_colors(users))
    return log.read()


def run_purchase_enrichment_static_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile snapshot is written to the run folder before the query
    starts, so every micro-batch joins the same table."""
    out, cp = _run(spark, "purchase_enrichment_static_stream")
    profiles = read_topic(spark, base_dir, "user_profiles")
    purchases.current_profiles(profiles).select("key", "value").write.parquet(f"{out}/profiles")
    snapshot = spark.read.parquet(f"{out}/profiles")
    buys = _topic(spark, base_dir, "user_purchases")
    await_all(start_static_enrichment(spark, buys, snapshot, out, cp, True))
    return read_static_enrichment(spark, out)


# Reference SQL (DuckDB) for the final output of each streaming job: the same
# result as the batch job over all records.
def _both_outputs_sql(left: str, inner: str) -> str:
    return (
        f"SELECT 'left' AS output, * FROM ({left}) "
        f"UNION ALL SELECT 'inner' AS output, * FROM ({inner})"
    )


TOPIC_OFFSET_RANGES_SQL = f"""
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT topic, "partition", "offset",
             "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM ({topics.TOPIC_RECORDS_SQL})))
GROUP BY topic, "partition", run
"""
STAGED_LOG_RETENTION_SQL = f"""
SELECT * FROM ({colors.USER_COLOR_STAGE_SQL}) WHERE ts >= {CUTOFF_SQL}
"""
OUTPUT_LOG_COMPACTION_SQL = f"""
SELECT 'word_count' AS log, word AS key, count::VARCHAR AS value FROM ({words.WORD_COUNT_SQL})
UNION ALL SELECT 'favorite_color', color, count::VARCHAR FROM ({colors.FAVORITE_COLOR_COUNTS_SQL})
UNION ALL SELECT 'bank_balance', key, value FROM ({bank.BANK_BALANCE_SQL})
"""
PURCHASE_ENRICHMENT_LIVE_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT *, (ts AT TIME ZONE 'UTC')::DATE AS version FROM user_purchases
           WHERE key IS NOT NULL AND value IS NOT NULL),
v AS (SELECT d.version, c.key, c.value
      FROM (SELECT DISTINCT version FROM p) d JOIN user_profiles c ON (c.ts AT TIME ZONE 'UTC') < d.version
      WHERE c.key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY d.version, c.key
                                 ORDER BY c.ts DESC, c."partition" DESC, c."offset" DESC) = 1)
SELECT p."partition", p."offset", p.key, p.version,
       'Purchase=' || p.value || ',UserInfo=' || coalesce('[' || v.value || ']', 'null') AS value
FROM p LEFT JOIN v USING (version, key)
"""
WORD_COUNT_STREAM_SQL = words.WORD_COUNT_SQL
WORD_COUNT_STREAM_HISTORY_SQL = words.WORD_COUNT_HISTORY_SQL
BANK_BALANCE_STREAM_SQL = bank.BANK_BALANCE_SQL
BANK_BALANCE_HISTORY_STREAM_SQL = bank.BANK_BALANCE_HISTORY_SQL
USER_COLOR_STAGE_STREAM_SQL = colors.USER_COLOR_STAGE_SQL
FAVORITE_COLOR_STREAM_SQL = colors.FAVORITE_COLOR_COUNTS_SQL
FAVORITE_COLOR_CHANGELOG_STREAM_SQL = colors.FAVORITE_COLOR_CHANGELOG_SQL
PURCHASE_ENRICHMENT_STREAM_SQL = _both_outputs_sql(
    purchases.PURCHASE_ENRICHMENT_ASOF_LEFT_SQL, purchases.PURCHASE_ENRICHMENT_ASOF_INNER_SQL
)
PURCHASE_ENRICHMENT_STATIC_STREAM_SQL = _both_outputs_sql(
    purchases.PURCHASE_ENRICHMENT_SNAPSHOT_LEFT_SQL,
    purchases.PURCHASE_ENRICHMENT_SNAPSHOT_INNER_SQL,
)
