"""Small operators: record transforms, tables, lookups and byte encoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelog.operators.aggregates import count_table_groups, regroup_deltas
from tablelog.operators import (
    count_by_key,
    filter_records,
    flat_map_values,
    latest_by_key,
    lookup_join,
    lookup_left_join,
    lookup_table,
    map_values,
    select_key,
    upsert_latest,
)
from tablelog.sources.kafka import long_bytes
from tests.conftest import records


def test_record_transforms(spark):
    df = records(spark, [(1, "k", "a b"), (2, None, "c"), (3, "k", None)])
    out = filter_records(df, F.col("value").isNotNull())
    out = map_values(out, F.upper("value"))
    out = select_key(out, F.coalesce("key", F.lit("none")))
    out = flat_map_values(out, F.split("value", " "))
    rows = sorted((r.offset, r.position, r.key, r.value) for r in out.collect())
    assert rows == [(1, 0, "k", "A"), (1, 1, "k", "B"), (2, 0, "none", "C")]


def test_count_by_key_skips_null_keys(spark):
    df = records(spark, [(1, "a", "x"), (2, "a", "y"), (3, None, "z")])
    assert sorted(map(tuple, count_by_key(df, "key").collect())) == [("a", 2)]


def test_latest_and_upsert(spark):
    log = records(spark, [(1, "a", "1"), (2, "b", "2"), (3, "a", None), (4, "c", "4")])
    table = latest_by_key(log, "key", ["ts", "partition", "offset"])
    assert sorted((r.key, r.value) for r in table.collect()) == [("b", "2"), ("c", "4")]
    changes = records(spark, [(5, "a", "5"), (6, "b", None)])
    merged = upsert_latest(table, changes, "key", ["ts", "partition", "offset"])
    assert sorted((r.key, r.value) for r in merged.collect()) == [("a", "5"), ("c", "4")]


def test_lookup_joins(spark):
    table = lookup_table(records(spark, [(1, "a", "A"), (2, "b", "B"), (3, "b", None)]), "key",
                         ["ts", "partition", "offset"])
    stream = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3)], "key string, n int")
    assert sorted(r.n for r in lookup_join(stream, table, "key").collect()) == [1]
    left = lookup_left_join(stream, table, "key", broadcast=True).collect()
    assert sorted((r.n, r.value) for r in left) == [(1, "A"), (2, None), (3, None)]


def test_long_bytes_are_big_endian(spark):
    df = spark.createDataFrame([(1,), (-1,), (258,)], "n bigint")
    got = [bytes(r.b) for r in df.select(long_bytes(F.col("n")).alias("b")).collect()]
    assert got == [
        (1).to_bytes(8, "big", signed=True),
        (-1).to_bytes(8, "big", signed=True),
        (258).to_bytes(8, "big", signed=True),
    ]


def test_ingest_json_types_fields_and_gives_reasons(spark):
    from tablelog.operators import ingest_json

    # Made-up JSON records, some of them deliberately broken.
    rows = [
        (1, '{"n": 3, "s": "x", "extra": [1]}'),
        (2, '{"s": "y"}'),
        (3, '{"n": null, "s": "z"}'),
        (4, "[1, 2]"),
        (5, '{"n": 1'),
        (6, None),
        (7, '{"n": "7", "s": 5}'),
    ]
    df = spark.createDataFrame(rows, "id int, value string")
    out = ingest_json(df, {"n": "bigint", "s": "string"}, required=["n"])
    got = {r.id: (r.n, r.s, r.reason) for r in out.collect()}
    assert got == {
        1: (3, "x", None),
        2: (None, "y", "missing n"),
        3: (None, "z", None),
        4: (None, None, "not a JSON object"),
        5: (None, None, "not a JSON object"),
        6: (None, None, "null value"),
        7: (7, "5", None),
    }


def test_aggregate_by_key_applies_the_initial_value_once(spark):
    from tablelog.operators import aggregate_by_key

    df = spark.createDataFrame([("a", 5), ("a", -9), ("b", 2), (None, 1)], "k string, v int")
    out = aggregate_by_key(
        df,
        "k",
        [F.sum("v").alias("total"), F.max("v").alias("top")],
        initial={"total": ("add", F.lit(100)), "top": ("greatest", F.lit(3))},
    )
    assert sorted(map(tuple, out.collect())) == [("a", 96, 5), ("b", 102, 3)]


def test_export_json_and_write_records(spark, tmp_path):
    from tablelog.sources.records import export_json, log_order_struct, read_records, write_records

    df = records(spark, [(1, "Ann", "x"), (2, "Bob", None)])
    exported = export_json(df.withColumn("n", F.col("offset") * 10), "key", ["n", "value"])
    assert sorted(map(tuple, exported.collect())) == [
        ("Ann", '{"n":10,"value":"x"}'),
        ("Bob", '{"n":20}'),
    ]
    path = str(tmp_path / "log")
    write_records(df, path)
    write_records(df.limit(1), path, mode="append")
    assert read_records(spark, path).count() == 3
    last = df.select(F.max(log_order_struct("ts", "partition", "offset")).alias("m")).first().m
    assert last.offset == 2


def test_a_delete_only_leaves_its_group(spark):
    log = spark.createDataFrame(
        [(1, "k", "red"), (2, "k", None), (3, "k", "blue")], "at int, key string, color string"
    )
    found = regroup_deltas(log, "key", "color", ["at"], F.lit(0))
    assert sorted(map(tuple, found.collect())) == [(1, "red", 1), (2, "red", -1), (3, "blue", 1)]
    counts = count_table_groups(log.where("at = 3"), "color", log)
    assert sorted(map(tuple, counts.collect())) == [("blue", 1), ("red", 0)]
