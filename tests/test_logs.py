"""Compaction of output logs, and tables published as a whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tablelog.operators import joins
from tablelog.plans import purchases, words
from tablelog.sources.records import RECORD_SCHEMA, arrived_before, arrived_from, read_topic
from tablelog.streaming import batches, jobs, logs
from tablelog.streaming.sinks import read_upserted, write_batch
from tests.compare import frames_equal

SCHEMA = "word string, count bigint"


@pytest.fixture()
def log(spark, tmp_path):
    """Three batches of updates; the word ``a`` is in all of them."""
    folder = str(tmp_path / "log")
    for i in range(3):
        write_batch(spark.createDataFrame([("a", i), (f"b{i}", 1)], SCHEMA), folder, i)
    return folder


def content(spark, folder):
    return sorted(map(tuple, read_upserted(spark, folder, SCHEMA, ["word"]).collect()))


def test_compaction_keeps_the_table_and_drops_what_is_superseded(spark, log):
    before = content(spark, log)
    assert logs.compact(spark, log, SCHEMA, ["word"])
    # The newest batch may still be in writing.
    assert logs.superseded(spark, log) == [f"{log}/batch_id=0", f"{log}/batch_id=1"]
    assert not logs.compact(spark, log, SCHEMA, ["word"])
    assert content(spark, log) == before
    assert logs.compact(spark, log, SCHEMA, ["word"], through=2)
    assert content(spark, log) == before
    assert logs.read_log(spark, log, SCHEMA).count() == len(before)
    write_batch(spark.createDataFrame([("a", 9)], SCHEMA), log, 3)
    assert content(spark, log) == [("a", 9), *before[1:]]


def test_a_stopped_compaction_changes_nothing_and_can_run_again(spark, log, monkeypatch):
    before = content(spark, log)

    def stop(*args):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(logs, "_switch", stop)
        with pytest.raises(RuntimeError):
            logs.compact(spark, log, SCHEMA, ["word"])
    assert content(spark, log) == before and logs.superseded(spark, log) == []
    assert logs.compact(spark, log, SCHEMA, ["word"])
    assert content(spark, log) == before
    # The folder of the stopped attempt is of no use any more.
    assert len(logs.superseded(spark, log)) == 3


def test_an_active_reader_finishes_on_what_it_began_with(spark, log):
    reader = read_upserted(spark, log, SCHEMA, ["word"])
    before = content(spark, log)
    logs.compact(spark, log, SCHEMA, ["word"], through=2)
    write_batch(spark.createDataFrame([("a", 9)], SCHEMA), log, 3)
    assert sorted(map(tuple, reader.collect())) == before


def test_a_log_without_batches_is_empty(spark, tmp_path):
    assert content(spark, str(tmp_path / "none")) == []
    assert not logs.compact(spark, str(tmp_path / "none"), SCHEMA, ["word"])


def test_a_stream_goes_on_with_its_compacted_log(spark, data_root, tmp_path):
    lines = read_topic(spark, f"{data_root}/sf0.001", "text_lines")
    for arrived in (arrived_before, arrived_from):
        arrived(lines, "2026-03-16T00:00:00Z").write.mode("append").parquet(f"{tmp_path}/in")
        jobs.await_all(jobs.start_word_count(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/cp", True, 1))
        jobs.compact_output_logs(spark, f"{tmp_path}/out")
    ok, diff = frames_equal(jobs.read_word_count(spark, f"{tmp_path}/out").toPandas(), words.word_count(lines).toPandas())
    assert ok, diff


def test_new_profile_versions_count_while_purchases_stream(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
    profiles = spark.createDataFrame(
        [(0, 1, at(2, 9), "u", "old"), (0, 2, at(3, 9), "u", "new"), (0, 3, at(4, 9), "u", None)], RECORD_SCHEMA
    )
    buy = lambda offset, day: (0, offset, at(day, 12), "u", f"b{offset}")
    run = lambda: jobs.await_all(jobs.start_live_enrichment(
        spark, f"{tmp_path}/in", f"{tmp_path}/profiles", f"{tmp_path}/out", f"{tmp_path}/cp", True))
    for rows, day in (([buy(1, 2)], 2), ([buy(2, 3), buy(1, 2)], 3), ([buy(3, 4)], 4), ([buy(4, 5)], 5)):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        if day == 4:
            # Without its version the batch fails; it is taken up again later.
            with pytest.raises(StreamingQueryException, match="not published yet"):
                run()
        batches.publish_daily_profiles(profiles, f"{tmp_path}/profiles", dt.date(2026, 3, day))
        run()
    found = jobs.read_batches(spark, f"{tmp_path}/out/left", "offset bigint, version date, value string").collect()
    infos = {r.offset: (r.version.day, r.value.split("UserInfo=")[1]) for r in found}
    assert len(found) == 4 and infos == {1: (2, "null"), 2: (3, "[old]"), 3: (4, "[new]"), 4: (5, "null")}
    # A version that is there stays as it is.
    batches.publish_daily_profiles(profiles.limit(0), f"{tmp_path}/profiles", dt.date(2026, 3, 4))
    kept = logs.read_versions(spark, f"{tmp_path}/profiles", [20516], "key string, value string")
    assert [tuple(r) for r in kept.collect()] == [("u", "new", 20516)]


def test_large_tables_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_BROADCAST", 3)
    table = spark.range(4).selectExpr("string(id) key", "id value")
    stream = spark.createDataFrame([("1",)], "key string")
    assert joins.lookup_join(stream, table.limit(3), "key", broadcast=True).count() == 1
    for join in (joins.lookup_join, joins.lookup_left_join):
        assert join(stream, table, "key").count() == 1
        with pytest.raises(ValueError, match="too many"):
            join(stream, table, "key", broadcast=True)


def test_backfill_equals_a_replay_of_generated_logs(spark):
    """Made-up changes and purchases with equal times, deletes and repeated rows."""
    import random

    rng = random.Random(8)
    at = lambda: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=30 * rng.randrange(12))
    changes = [(rng.randrange(2), i, at(), f"u{rng.randrange(3)}", rng.choice([None, f"p{i}"])) for i in range(40)]
    buys = [(rng.randrange(2), i, at(), f"u{rng.randrange(4)}", f"b{i}") for i in range(60)]
    want = {}
    for partition, offset, ts, key, value in buys:
        own = sorted((t, p, o, v) for p, o, t, k, v in changes if k == key)
        before = [v for t, _, _, v in own if t <= ts]
        after = [(v, t) for t, _, _, v in own if t > ts and v]
        if after and not (before and before[-1]):
            want[partition, offset] = (f"Purchase={value},UserInfo=[{after[0][0]}]", after[0][1])
    frame = lambda rows: spark.createDataFrame(rows + rows[:9], RECORD_SCHEMA).repartition(3)
    found = purchases.enrichment_backfill(frame(buys), frame(changes)).collect()
    assert want and len(found) == len(want)
    assert {(r.partition, r.offset): (r.value, r.profile_ts.astimezone(dt.timezone.utc)) for r in found} == want
