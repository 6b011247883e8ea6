"""What the streaming jobs do with a micro-batch.

Each function here gives a ``foreachBatch`` function.  It runs the batch operators
of :mod:`tablelog.plans` over the batch's records, continued from the state that
the batch before left, and writes output rows and new state to folders of the
batch (see :mod:`tablelog.streaming.state`).  No record passes through Python, and
the bucketed scans spread a very busy account, word or color over many tasks.
Records of a key must arrive in log order across batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelog.functions.enrich import enriched_value
from tablelog.functions.text import line_tokens as tokenize
from tablelog.operators.scans import carry_ts, running_aggregate, time_bucket
from tablelog.operators.tables import upsert_latest
from tablelog.plans import bank, colors, purchases, words
from tablelog.sources.records import LOG_ORDER
from tablelog.streaming.logs import publish, read_versions
from tablelog.streaming.sinks import fan_out_batches, write_batch
from tablelog.streaming.state import StateTable, read_state

EPOCH = dt.date(1970, 1, 1)

Step = Callable[[DataFrame, int], None]

WORD_STATE = "word string, count bigint"
BALANCE_STATE = "key string, count bigint, balance bigint, max_time timestamp"
USER_STATE = "user string, color string, partition int, offset bigint, ts timestamp"
COUNT_STATE = "color string, count bigint"
PROFILE_STATE = "key string, value string, partition int, offset bigint, ts timestamp"


def word_table(out_dir: str) -> StateTable:
    return StateTable(f"{out_dir}/state/words", WORD_STATE, "word")


def balance_table(out_dir: str) -> StateTable:
    return StateTable(f"{out_dir}/state/balances", BALANCE_STATE, "key")


def user_table(out_dir: str) -> StateTable:
    return StateTable(f"{out_dir}/state/users", USER_STATE, "user")


def profile_table(out_dir: str) -> StateTable:
    return StateTable(f"{out_dir}/state/profiles", PROFILE_STATE, "key")


def count_words(out_dir: str) -> Step:
    """Counts of the words in each batch to the ``word_count`` log, null lines to ``rejects``."""

    def step(lines: DataFrame, batch_id: int) -> None:
        write_batch(words.text_line_rejects(lines), f"{out_dir}/rejects", batch_id)
        log = lambda rows: write_batch(rows, f"{out_dir}/word_count", batch_id)
        word_table(out_dir).update(words.word_count(lines), batch_id, words.merge_counts, log)

    return step


def running_totals(
    out_dir: str,
    key: str,
    order: Sequence[str],
    aggs: dict[str, tuple[str, str | None]],
    keep: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Step:
    """Each record with its key's aggregates so far, to ``history``.

    ``aggs`` maps an output column to ``(kind, input column)`` with the kinds
    ``count``, ``sum`` (integers), ``max`` and ``min``; the first column of
    ``order`` is a timestamp.  What a key had before the batch leads its records as
    one more row.  ``finish`` shapes the columns ``keep`` and ``aggs`` for output.
    """
    kinds = {name: "sum" if kind == "count" else kind for name, (kind, _) in aggs.items()}
    total = [getattr(F, kind)(name).alias(name) for name, kind in kinds.items()]

    def step(records: DataFrame, batch_id: int) -> None:
        inputs = {name: F.col(col) if col else F.lit(1).cast("bigint") for name, (_, col) in aggs.items()}
        held = [*order, *[c for c in keep if c not in (key, *order)]]
        rows = records.select(key, *[F.col(c).alias(f"_{c}") for c in held], *[c.alias(n) for n, c in inputs.items()])
        schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (key, *aggs))
        table = StateTable(f"{out_dir}/state/totals", schema, key)
        nothing = {f"_{c}": F.lit(None).cast(records.schema[c].dataType) for c in held} | {f"_{order[0]}": carry_ts()}
        before = table.of_keys(rows, batch_id).withColumns(nothing)
        places = [f"_{c}" for c in order]
        renamed = rows.unionByName(before).withColumnsRenamed({name: f"in_{name}" for name in aggs})
        running = running_aggregate(
            renamed, [key], places, {n: (kind, f"in_{n}") for n, kind in kinds.items()}, time_bucket(places[0])
        )
        found = running.where(F.col(places[0]) > carry_ts())
        out = [F.col(c if c == key else f"_{c}").alias(c) for c in keep]
        write_batch(finish(found.select(*out, *aggs)), f"{out_dir}/history", batch_id)
        merge = lambda old, new: old.unionByName(new).groupBy(key).agg(*total)
        table.update(rows.where(F.col(key).isNotNull()).groupBy(key).agg(*total), batch_id, merge)

    return step


def word_history(out_dir: str) -> Step:
    """The word's count after every token, to ``history``."""
    place = ["partition", "offset", "position"]
    totals = running_totals(out_dir, "word", ["ts", *place], {"count": ("count", None)}, [*place, "word"])

    def step(lines: DataFrame, batch_id: int) -> None:
        tokens = F.posexplode(tokenize(F.col("value"))).alias("position", "word")
        totals(lines.where("value is not null").select("partition", "offset", "ts", tokens), batch_id)

    return step


def _with_transactions(work: Callable[[DataFrame, DataFrame, int], None]) -> Step:
    """Parse a batch once, for valid transactions and rejects alike."""

    def step(records: DataFrame, batch_id: int) -> None:
        parsed = bank.ingest_transactions(records).persist()
        try:
            work(parsed.where("reason is null"), parsed.where("reason is not null"), batch_id)
        finally:
            parsed.unpersist()

    return step


def balances(out_dir: str) -> Step:
    """Balances that a batch changed to the ``balances`` log, invalid records to ``rejects``."""

    def work(valid: DataFrame, rejects: DataFrame, batch_id: int) -> None:
        write_batch(rejects.drop("name", "amount", "time"), f"{out_dir}/rejects", batch_id)
        log = lambda rows: write_batch(bank.format_balances(rows), f"{out_dir}/balances", batch_id)
        balance_table(out_dir).update(bank.state_of(valid), batch_id, bank.merge_balances, log)

    return _with_transactions(work)


def balance_history(out_dir: str) -> Step:
    """The account's balance after every transaction, to ``history``."""
    aggs = {"count": ("count", None), "balance": ("sum", "amount"), "max_time": ("max", "time")}
    keep = ["partition", "offset", "key"]
    totals = running_totals(out_dir, "key", LOG_ORDER, aggs, keep, bank.format_history)
    return _with_transactions(lambda valid, rejects, batch_id: totals(valid, batch_id))


def user_colors(out_dir: str) -> Step:
    """The current color of each user, kept from staged votes in :func:`user_table`."""

    def step(votes: DataFrame, batch_id: int) -> None:
        merge = lambda old, new: upsert_latest(old, new, "user", LOG_ORDER, value="color")
        user_table(out_dir).update(colors.current_user_colors(votes), batch_id, merge)

    return step


def color_counts(out_dir: str, history: bool = False) -> Step:
    """Color counts that a batch of staged votes changed, to the ``color_counts`` log.

    With ``history`` the count after every change goes to ``history`` as well.
    """
    counts_dir = f"{out_dir}/state/counts"

    def step(votes: DataFrame, batch_id: int) -> None:
        votes, table = votes.persist(), user_table(out_dir)
        try:
            users = table.of_keys(votes, batch_id)
            counts = read_state(votes.sparkSession, counts_dir, batch_id, COUNT_STATE)
            if history:
                changes = colors.changelog_from_votes(votes, initial_users=users, initial_counts=counts)
                write_batch(changes, f"{out_dir}/history", batch_id)
            _, after = colors.apply_votes(users, counts, votes)
            # There are as many rows as colors.
            write_batch(after.coalesce(1), counts_dir, batch_id)
            after = read_state(votes.sparkSession, counts_dir, batch_id + 1, COUNT_STATE)
            changed = after.exceptAll(counts).select("color").union(votes.select("color")).distinct()
            write_batch(after.join(changed, "color", "left_semi"), f"{out_dir}/color_counts", batch_id)
            merge = lambda old, new: upsert_latest(old, new, "user", LOG_ORDER, value="color")
            table.update(colors.current_user_colors(votes), batch_id, merge)
        finally:
            votes.unpersist()

    return step


def enrichment(out_dir: str) -> Step:
    """Purchases with the profile as of arrival, to ``enriched``, left and inner.

    The batch holds records of both topics, told apart by the column ``topic``.
    """
    rows = ["partition", "offset", "key", "value"]

    def step(merged: DataFrame, batch_id: int) -> None:
        table = profile_table(out_dir)
        changes = merged.where(F.col("topic") == purchases.PROFILES).drop("topic")
        buys = merged.where(F.col("topic") == purchases.PURCHASES).drop("topic")
        known = table.of_keys(buys.where("key is not null"), batch_id).select("key", "value")
        found = purchases.enrich_asof(buys, changes, initial=known, with_match=True)
        outputs = F.when(F.col("matched"), F.array(F.lit("left"), F.lit("inner"))).otherwise(F.array(F.lit("left")))
        write_batch(found.select(F.explode(outputs).alias("output"), *rows), f"{out_dir}/enriched", batch_id)
        latest = purchases.latest_changes(changes)
        merge = lambda old, new: upsert_latest(old, new, "key", LOG_ORDER)
        table.update(latest, batch_id, merge)

    return step


def publish_daily_profiles(profiles: DataFrame, table_dir: str, day: dt.date) -> None:
    """Publish the profile table as it stood when ``day`` began (UTC)."""
    table = purchases.current_profiles_as_of(profiles, f"{day}T00:00:00Z").select("key", "value")
    publish(table, table_dir, (day - EPOCH).days)


def live_enrichment(out_dir: str, table_dir: str) -> Step:
    """Purchases with the profile published for their own day, to ``left`` and ``inner``.

    A batch reads the versions that its purchases need, so a new one counts without a
    restart, and a batch that runs again sees what it saw before.  Where a version is
    not published yet the batch fails, and a restart takes it up again.
    """
    matched = F.col("_profile").isNotNull()
    write = fan_out_batches({"left": (None, f"{out_dir}/left"), "inner": (F.col("_matched"), f"{out_dir}/inner")})

    def step(buys: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")
        buys = purchases.live_purchases(buys).withColumn("version", day)
        days = sorted(r.version for r in buys.select("version").distinct().collect())
        table = read_versions(buys.sparkSession, table_dir, days, "key string, value string")
        joined = buys.join(table.withColumnRenamed("value", "_profile"), ["key", "version"], "left")
        value = enriched_value(F.col("value"), F.col("_profile"), matched).alias("value")
        version = F.date_from_unix_date("version").alias("version")
        write(joined.select("partition", "offset", "key", version, value, matched.alias("_matched")), batch_id)

    return step


def static_enrichment(out_dir: str, profiles: DataFrame) -> Step:
    """Purchases with the profile in a fixed table, to ``left`` and ``inner``."""
    table = profiles.select("key", F.col("value").alias("_profile"))
    matched = F.col("_profile").isNotNull()
    write = fan_out_batches({"left": (None, f"{out_dir}/left"), "inner": (F.col("_matched"), f"{out_dir}/inner")})

    def step(buys: DataFrame, batch_id: int) -> None:
        value = enriched_value(F.col("value"), F.col("_profile"), matched).alias("value")
        joined = purchases.live_purchases(buys).join(table, on="key", how="left")
        write(joined.select("partition", "offset", "key", value, matched.alias("_matched")), batch_id)

    return step
