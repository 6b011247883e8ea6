"""Staged logs with readers of different pace, and their retention."""

from __future__ import annotations

import os

import pytest

from tablelog.plans import colors
from tablelog.sources.records import arrived_before, arrived_from, read_topic
from tablelog.streaming import batches, jobs, staged
from tests.compare import frames_equal

SCHEMA = "n int"


@pytest.fixture()
def log(spark, tmp_path):
    """Four batches of one row; the log is opened by the run that made them."""
    found = staged.StagedLog(spark, f"{tmp_path}/log", SCHEMA)
    for i in range(4):
        found.append(spark.createDataFrame([(i,)], SCHEMA), i)
    return found


def numbers(rows):
    return sorted(r.n for r in rows.collect())


def take(log, reader, seen, most=99):
    """Follow the log; the reader fails when it is given more than ``most`` batches."""

    def step(rows, batch_id):
        if len(seen) >= most:
            raise RuntimeError("stopped")
        seen.append((batch_id, numbers(rows)))

    log.follow(reader, step)


def test_only_what_all_readers_have_processed_goes(log, tmp_path):
    fast, slow = f"{tmp_path}/fast", f"{tmp_path}/slow"
    quick, late = [], []
    take(log, fast, quick)
    assert log.retain([fast, slow]) == 0 and numbers(log.read()) == [0, 1, 2, 3]
    with pytest.raises(RuntimeError):
        take(log, slow, late, most=2)
    assert log.retain([fast, slow]) == 2 and numbers(log.read()) == [2, 3]
    assert not os.path.exists(f"{log.folder}/batch_id=1") and os.path.exists(f"{log.folder}/batch_id=2")
    assert log.retain([fast, slow]) == 0 and numbers(log.read()) == [2, 3]
    take(log, slow, late)
    assert late == quick == [(i, [i]) for i in range(4)]
    with pytest.raises(LookupError):
        take(log, f"{tmp_path}/new", [])
    assert log.retain([fast, slow]) == 2 and numbers(log.read()) == []
    with pytest.raises(ValueError):
        log.retain([])


def test_a_stopped_retention_can_run_again(log, tmp_path, monkeypatch):
    take(log, f"{tmp_path}/reader", [])

    def stop(*args):
        raise RuntimeError("stopped")

    for part, left in (("mark", [0, 1, 2, 3]), ("remove", [])):
        with monkeypatch.context() as patch:
            patch.setattr(staged, part, stop)
            with pytest.raises(RuntimeError):
                log.retain([f"{tmp_path}/reader"])
        assert numbers(log.read()) == left
    assert len(log.removable()) == 4
    log.retain([f"{tmp_path}/reader"])
    assert numbers(log.read()) == [] and log.removable() == []


def test_folders_of_earlier_runs_stay(spark, log, tmp_path):
    take(log, f"{tmp_path}/reader", [])
    later = staged.StagedLog(spark, log.folder, SCHEMA)
    # A stream that repeats its last batch changes nothing.
    later.append(spark.createDataFrame([(9,)], SCHEMA), 3)
    assert numbers(later.read()) == [0, 1, 2, 3]
    later.append(spark.createDataFrame([(4,)], SCHEMA), 4)
    assert later.retain([f"{tmp_path}/reader"]) == 4 and numbers(later.read()) == [4]
    assert later.removable() == [f"{log.folder}/batch_id={i}" for i in range(4)]
    assert all(map(os.path.exists, later.removable()))


def test_a_slow_reader_ends_with_the_whole_table(spark, data_root, tmp_path):
    votes = read_topic(spark, f"{data_root}/sf0.001", "color_votes")
    log = staged.StagedLog(spark, f"{tmp_path}/votes", jobs.STAGED_VOTE_SCHEMA)
    counts, users = f"{tmp_path}/counts", f"{tmp_path}/users"
    for arrived in (arrived_before, arrived_from):
        arrived(votes, "2026-03-16T00:00:00Z").write.mode("append").parquet(f"{tmp_path}/in")
        jobs.await_all(jobs.start_vote_log(spark, f"{tmp_path}/in", log, f"{tmp_path}/out", f"{tmp_path}/cp", True, 1))
        log.follow(counts, batches.color_counts(counts))
        if arrived is arrived_before:
            log.follow(users, batches.user_colors(users))
    assert log.retain([counts, users]) > 0
    log.follow(users, batches.user_colors(users))
    order = ["user", "color", "partition", "offset", "ts"]
    found = batches.user_table(users).read_latest(spark).select(order)
    ok, diff = frames_equal(found.toPandas(), colors.current_user_colors(colors.valid_votes(votes)).select(order).toPandas())
    assert ok, diff
    ok, diff = frames_equal(jobs.read_color_counts(spark, counts).toPandas(), colors.favorite_color_counts(votes).toPandas())
    assert ok, diff
