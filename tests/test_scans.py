"""The bucketed scans give exactly what a plain per-key window gives.

Inputs are random logs with one very hot key, repeated rows and several
bucket widths, including widths that put every row of a key in one bucket
and widths that give every row a bucket of its own.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelog.operators.scans import carry_last, previous_value, running_aggregate, time_bucket

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _log(spark, seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(12)}"
        ts = START + dt.timedelta(seconds=rng.randrange(0, 3600))
        value = rng.choice([None, rng.randrange(-50, 100)])
        rows.append((key, ts, rng.randrange(3), i, value))
    rows += rng.sample(rows, 30)  # repeated records
    return spark.createDataFrame(rows, "key string, ts timestamp, p int, o bigint, v bigint")


ORDER = ["ts", "p", "o"]


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 60), (3, 600), (4, 100000)])
def test_running_aggregate_matches_window(spark, seed, width):
    df = _log(spark, seed)
    got = running_aggregate(
        df,
        ["key"],
        ORDER,
        {"n": ("count", None), "s": ("sum", "v"), "mx": ("max", "v"), "mn": ("min", "v")},
        time_bucket("ts", width),
    )
    w = Window.partitionBy("key").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    want = df.distinct().select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.sum("v").over(w).alias("s"),
        F.max("v").over(w).alias("mx"),
        F.min("v").over(w).alias("mn"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("seed,width", [(5, 1), (6, 120), (7, 100000)])
def test_previous_value_matches_lag(spark, seed, width):
    df = _log(spark, seed)
    got = previous_value(df, ["key"], ORDER, "v", time_bucket("ts", width), "prev")
    w = Window.partitionBy("key").orderBy(*ORDER)
    want = df.distinct().select("*", F.lag("v").over(w).alias("prev"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("seed,width", [(8, 1), (9, 300), (10, 100000)])
def test_carry_last_matches_last_ignore_nulls(spark, seed, width):
    df = _log(spark, seed).withColumn(
        "rec", F.when(F.col("p") == 0, F.struct(F.col("v").alias("x")))
    )
    got = carry_last(df, ["key"], ORDER, "rec", time_bucket("ts", width), "carried")
    w = Window.partitionBy("key").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    want = df.distinct().select("*", F.last("rec", ignorenulls=True).over(w).alias("carried"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_scan_reads_its_shuffle_once(spark):
    df = _log(spark, 11)
    got = running_aggregate(df, ["key"], ORDER, {"n": ("count", None)}, time_bucket("ts", 60))
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
