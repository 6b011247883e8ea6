"""Streaming jobs equal their batch forms for any in-order split into batches,
with re-delivered rows and a stop and restart from the checkpoint."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelog.plans import bank, colors, purchases, words
from tablelog.sources.records import LOG_ORDER, RECORD_SCHEMA, TOPICS, read_topic
from tablelog.streaming import batches, jobs
from tablelog.streaming.sinks import read_upserted, upsert_batches
from tablelog.streaming.state import StateTable, once
from tests.compare import frames_equal

ARROW_SCHEMA = pa.schema(
    [
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("ts", pa.timestamp("us", tz="UTC")),
        ("key", pa.string()),
        ("value", pa.string()),
    ]
)


def _splits(df, cuts):
    """Rows in log order, cut into consecutive slices at the given fractions."""
    pdf = df.toPandas().sort_values(["ts", "partition", "offset"], kind="stable")
    n = len(pdf)
    bounds = [0, *[int(n * c) for c in cuts], n]
    return [pdf.iloc[a:b] for a, b in zip(bounds, bounds[1:])]


def _drop(folder, name, pdf, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    table = pa.Table.from_pandas(pdf, schema=ARROW_SCHEMA, preserve_index=False)
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def feed(folder, parts, start=0, redeliver=True):
    """Write slices as files with increasing times; re-deliver the first slice last."""
    stamp = time.time() - 10_000 + start * 10
    for i, part in enumerate(parts):
        _drop(folder, f"part-{start + i:04d}", part, stamp + i * 10)
    if redeliver:
        _drop(folder, f"part-{start + len(parts):04d}-again", parts[0].head(50), stamp + 9_000)


def _same(got, want):
    ok, diff = frames_equal(got.toPandas(), want.toPandas())
    assert ok, diff


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_word_count_stream_restart_and_redelivery(spark, small, tmp_path):
    lines = read_topic(spark, small, "text_lines")
    parts = _splits(lines, [0.3, 0.6, 0.8])
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, parts[:2], redeliver=False)
    jobs.await_all(jobs.start_word_count(spark, src, out, cp, available_now=True, max_files=1))
    feed(src, parts[2:], start=2)
    jobs.await_all(jobs.start_word_count(spark, src, out, cp, available_now=True, max_files=1))
    _same(jobs.read_word_count(spark, out), words.word_count(lines))
    updates = jobs.read_word_count_updates(spark, out)
    assert updates.select("batch_id").distinct().count() >= 4


def test_balance_stream_counts_each_transaction_once(spark, small, tmp_path):
    records = read_topic(spark, small, "bank_transactions")
    parts = _splits(records, [0.25, 0.5, 0.75])
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, parts[:1], redeliver=False)
    jobs.await_all(jobs.start_bank_balance(spark, src, out, cp, available_now=True, max_files=1))
    feed(src, parts[1:], start=1)
    jobs.await_all(jobs.start_bank_balance(spark, src, out, cp, available_now=True, max_files=1))
    _same(jobs.read_balances(spark, out), bank.bank_balance(records))
    rejects = spark.read.parquet(f"{out}/rejects").drop("batch_id")
    _same(rejects, bank.transaction_rejects(records))
    assert rejects.count() == bank.transaction_rejects(records).count()


def test_retried_upsert_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    write = upsert_batches(table)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write(first, 0)
    second = spark.createDataFrame([("a", 5)], "k string, n bigint")
    write(second, 1)
    write(second, 1)  # the same batch again, as after a failure past the write
    rows = read_upserted(spark, table, "k string, n bigint", ["k"]).collect()
    assert sorted(map(tuple, rows)) == [("a", 5), ("b", 2)]


def test_word_history_stream_equals_batch_across_restart(spark, small, tmp_path):
    lines = read_topic(spark, small, "text_lines")
    parts = _splits(lines, [0.2, 0.5, 0.7])
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, parts[:2], redeliver=False)
    jobs.await_all(jobs.start_word_count_history(spark, src, out, cp, True, max_files=1))
    feed(src, parts[2:], start=2)
    jobs.await_all(jobs.start_word_count_history(spark, src, out, cp, True, max_files=1))
    _same(jobs.read_history(spark, out, jobs.WORD_HISTORY_SCHEMA), words.word_count_history(lines))


def test_balance_history_stream_equals_batch(spark, small, tmp_path):
    records = read_topic(spark, small, "bank_transactions")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, _splits(records, [0.1, 0.4, 0.9]))
    jobs.await_all(jobs.start_bank_balance_history(spark, src, out, cp, True, max_files=1))
    got = jobs.read_history(spark, out, jobs.BALANCE_HISTORY_SCHEMA)
    _same(got, bank.bank_balance_history(records))


def test_color_streams_equal_batch(spark, small, tmp_path):
    votes = read_topic(spark, small, "color_votes")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, _splits(votes, [0.3, 0.6]))
    jobs.await_all(jobs.start_user_color_stage(spark, src, out, cp, True, max_files=1))
    jobs.await_all(jobs.start_color_counts(spark, out, cp, True, history=True))
    _same(jobs.read_user_colors(spark, out), colors.user_color_stage(votes))
    _same(jobs.read_vote_rejects(spark, out), colors.color_vote_rejects(votes))
    _same(jobs.read_color_counts(spark, out), colors.favorite_color_counts(votes))
    history = jobs.read_history(spark, out, jobs.COLOR_HISTORY_SCHEMA)
    _same(history, colors.favorite_color_changelog(votes))


def test_enrichment_stream_equals_asof_batch(spark, small, tmp_path):
    buys = read_topic(spark, small, "user_purchases")
    profiles = read_topic(spark, small, "user_profiles")
    cut = buys.select(F.percentile_approx("ts", 0.5)).first()[0]
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for name, df in (("buys", buys), ("profiles", profiles)):
        early = df.where(F.col("ts") < F.lit(cut))
        late = df.where(F.col("ts") >= F.lit(cut))
        feed(str(tmp_path / name), [early.toPandas(), late.toPandas()])
    jobs.await_all(
        jobs.start_enrichment(
            spark, str(tmp_path / "buys"), str(tmp_path / "profiles"), out, cp, True
        )
    )
    got = jobs.read_enrichment(spark, out)
    want = (
        purchases.enrich_asof(buys, profiles)
        .select(F.lit("left").alias("output"), "*")
        .unionByName(
            purchases.enrich_asof(buys, profiles, inner=True).select(
                F.lit("inner").alias("output"), "*"
            )
        )
    )
    _same(got, want)


def test_static_enrichment_stream_equals_snapshot(spark, small, tmp_path):
    buys = read_topic(spark, small, "user_purchases")
    profiles = read_topic(spark, small, "user_profiles")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, _splits(buys, [0.5]))
    purchases.current_profiles(profiles).write.parquet(f"{out}/profiles")
    snapshot = spark.read.parquet(f"{out}/profiles")
    jobs.await_all(jobs.start_static_enrichment(spark, src, snapshot, out, cp, True, max_files=1))
    want = (
        purchases.enrich_snapshot_left(buys, profiles)
        .select(F.lit("left").alias("output"), "*")
        .unionByName(
            purchases.enrich_snapshot_inner(buys, profiles).select(
                F.lit("inner").alias("output"), "*"
            )
        )
    )
    _same(jobs.read_static_enrichment(spark, out), want)


def test_color_and_profile_state_over_many_batches(spark, small, tmp_path):
    """The staged votes and the profiles arrive in several runs, each one batch."""
    votes, profiles = read_topic(spark, small, "color_votes"), read_topic(spark, small, "user_profiles")
    buys = read_topic(spark, small, "user_purchases")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    moments = [F.lit(t[0]) for t in profiles.selectExpr(
        "explode(percentile_approx(ts, array(0.2, 0.5, 0.8))) t").orderBy("t").collect()]
    for i, (low, high) in enumerate(zip([None, *moments], [*moments, None])):
        for name, df in (("votes", votes), ("profiles", profiles), ("buys", buys)):
            part = df if low is None else df.where(F.col("ts") >= low)
            part = part if high is None else part.where(F.col("ts") < high)
            feed(f"{tmp_path}/{name}", [part.toPandas()], start=i, redeliver=False)
        jobs.await_all(jobs.start_user_color_stage(spark, f"{tmp_path}/votes", out, cp, True))
        jobs.await_all(jobs.start_color_counts(spark, out, cp, True, history=True))
        jobs.await_all(jobs.start_enrichment(
            spark, f"{tmp_path}/buys", f"{tmp_path}/profiles", f"{out}/buys", f"{cp}/buys", True))
    _same(jobs.read_history(spark, out, jobs.COLOR_HISTORY_SCHEMA), colors.favorite_color_changelog(votes))
    _same(jobs.read_color_counts(spark, out), colors.favorite_color_counts(votes))
    current = colors.current_user_colors(colors.valid_votes(votes))
    _same(batches.user_table(out).read_latest(spark).select(*current.columns), current)
    rows = jobs.read_enrichment(spark, f"{out}/buys").where("output = 'left'").drop("output")
    _same(rows, purchases.enrich_asof(buys, profiles))
    state = batches.profile_table(f"{out}/buys").read_latest(spark)
    _same(state, purchases.current_profiles(profiles))


def test_batch_failing_after_its_write_is_neither_lost_nor_doubled(spark, small, tmp_path):
    from pyspark.errors import StreamingQueryException

    records = read_topic(spark, small, "bank_transactions")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, _splits(records, [0.3, 0.6]), redeliver=False)
    table = f"{out}/balances"
    write = upsert_batches(table)
    failed = []

    def write_then_fail_once(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated failure after the batch was written")

    def start():
        records = jobs.distinct_records(jobs.read_records(spark, src, True, 1))
        state = bank.state_of(bank.ingest_transactions(records).where("reason is null"))
        return (
            bank.format_balances(state).writeStream.outputMode("update")
            .option("checkpointLocation", cp).foreachBatch(write_then_fail_once)
            .trigger(availableNow=True).start()
        )

    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    assert failed == [1]
    start().awaitTermination()
    _same(jobs.read_balances(spark, out), bank.bank_balance(records))


@pytest.mark.parametrize("step", [batches.balances, batches.balance_history])
def test_retried_batch_counts_no_record_twice(spark, small, tmp_path, step):
    """A batch is stopped after it wrote its output and state, and runs again."""
    records = read_topic(spark, small, "bank_transactions")
    out = str(tmp_path)
    run = once(step(out), f"{out}/seen")
    parts = [spark.createDataFrame(p, RECORD_SCHEMA) for p in _splits(records, [0.3, 0.7])]
    for batch_id, part in enumerate([parts[0], parts[1].union(parts[0]), parts[2].union(parts[0])]):
        run(part, batch_id)
        run(part, batch_id)
    if step is batches.balances:
        _same(jobs.read_balances(spark, out), bank.bank_balance(records))
    else:
        _same(jobs.read_history(spark, out, jobs.BALANCE_HISTORY_SCHEMA), bank.bank_balance_history(records))


def test_a_batch_rewrites_only_the_parts_it_changes(spark, tmp_path):
    table = StateTable(str(tmp_path), "word string, count bigint", "word")
    rows = lambda names: spark.createDataFrame([(n, 1) for n in names], table.schema)
    names = [f"w{i}" for i in range(200)]
    for batch_id, changed in enumerate([names, ["w3"], ["w3", "new"], []]):
        table.update(rows(changed), batch_id, words.merge_counts)
    counts = {r.word: r["count"] for r in table.read_latest(spark).collect()}
    assert counts == dict.fromkeys(names, 1) | {"w3": 3, "new": 1}
    written = [len(list(tmp_path.glob(f"data/batch_id={i}/part=*"))) for i in range(4)]
    assert written[0] == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert written[1] == 1 and written[2] in (1, 2) and written[3] == 0


def test_running_aggregates_of_any_stream(spark, small, tmp_path):
    records = read_topic(spark, small, "user_purchases")
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    feed(src, _splits(records, [0.4, 0.8]))
    aggs = {"rows": ("count", None), "total": ("sum", "offset"), "top": ("max", "value"), "least": ("min", "ts")}
    jobs.await_all(jobs.stream_running_aggregate(
        jobs.read_records(spark, src, True, 1), "key", LOG_ORDER, aggs, ["partition", "offset"], out, cp, True))
    got = jobs.read_history(
        spark, out, "partition int, offset bigint, rows bigint, total bigint, top string, least timestamp")
    window = Window.partitionBy("key").orderBy(*LOG_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    want = records.distinct().where("key is not null").select(
        "partition", "offset", F.count("*").over(window).alias("rows"), F.sum("offset").over(window).alias("total"),
        F.max("value").over(window).alias("top"), F.min("ts").over(window).alias("least"))
    _same(got, want)


def test_generic_stream_aggregate_and_stage_through(spark, small, tmp_path):
    from tablelog.streaming.sinks import read_upserted, stage_through

    records = read_topic(spark, small, "user_purchases")
    src, cp = str(tmp_path / "src"), str(tmp_path / "cp")
    feed(src, _splits(records, [0.5]))
    stream = jobs.distinct_records(jobs.read_records(spark, src, True, 1)).where(
        F.col("value").isNotNull()
    )
    query, staged = stage_through(
        stream, str(tmp_path / "stage"), f"{cp}/stage", "partition int, offset bigint, "
        "ts timestamp, key string, value string", available_now=True,
    )
    query.awaitTermination()
    counted = jobs.stream_aggregate(
        staged, "key", [F.count(F.lit(1)).alias("purchases")], str(tmp_path / "counts"),
        f"{cp}/counts", available_now=True,
    )
    counted.awaitTermination()
    got = read_upserted(spark, str(tmp_path / "counts"), "key string, purchases bigint", ["key"])
    _same(got, purchases.purchase_count_by_user(records))


def test_streams_read_dumps_stored_as_folders(spark, small, tmp_path):
    for topic in TOPICS:
        read_topic(spark, small, topic).repartition(3).write.parquet(f"{tmp_path}/{topic}.parquet")
    pairs = [
        (jobs.run_word_count_stream, words.run_word_count),
        (jobs.run_bank_balance_stream, bank.run_bank_balance),
        (jobs.run_favorite_color_stream, colors.run_favorite_color_counts),
    ]
    for stream, batch in pairs:
        _same(stream(spark, str(tmp_path)), batch(spark, small))


def test_a_missing_dump_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_topic(spark, str(tmp_path), "text_lines", streaming=True)
