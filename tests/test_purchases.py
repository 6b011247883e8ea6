"""Purchase enrichment: as-of arrival and final-snapshot lookups."""

from __future__ import annotations

from tablelog.plans import purchases
from tests.conftest import records

PROFILES = [
    (1, "john", "First=John"),
    (4, "john", "First=Johnny"),
    (7, "bruno", "First=Bruno"),
    (9, "bruno", None),
    (10, "alice", "First=Alice"),
    (11, "alice", None),
]
PURCHASES = [
    (2, "john", "Apples"),
    (3, "bob", "Course"),
    (5, "john", "Oranges"),
    (6, "bruno", "Computer"),
    (8, "bruno", "Books"),
    (12, "alice", "Series"),
]


def _inputs(spark):
    return records(spark, PURCHASES, partition=1), records(spark, PROFILES, partition=0)


def test_asof_left(spark):
    rows = purchases.enrich_asof(*_inputs(spark)).collect()
    assert {r.offset: r.value for r in rows} == {
        2: "Purchase=Apples,UserInfo=[First=John]",
        3: "Purchase=Course,UserInfo=null",
        5: "Purchase=Oranges,UserInfo=[First=Johnny]",
        6: "Purchase=Computer,UserInfo=null",
        8: "Purchase=Books,UserInfo=[First=Bruno]",
        12: "Purchase=Series,UserInfo=null",
    }


def test_asof_inner_is_matched_part(spark):
    rows = purchases.enrich_asof(*_inputs(spark), inner=True).collect()
    assert sorted(r.offset for r in rows) == [2, 5, 8]


def test_snapshot(spark):
    left = {r.offset: r.value for r in purchases.enrich_snapshot_left(*_inputs(spark)).collect()}
    assert left[2] == "Purchase=Apples,UserInfo=[First=Johnny]"
    assert left[8] == "Purchase=Books,UserInfo=null"
    assert len(left) == 6
    inner = purchases.enrich_snapshot_inner(*_inputs(spark)).collect()
    assert sorted(r.offset for r in inner) == [2, 5]


def test_profile_before_purchase_on_equal_time(spark):
    profiles = records(spark, [(5, "u", "First=U")], partition=3)
    buys = records(spark, [(5, "u", "Pen")], partition=0)
    rows = purchases.enrich_asof(buys, profiles).collect()
    assert [r.value for r in rows] == ["Purchase=Pen,UserInfo=[First=U]"]


def test_delete_then_update_revives(spark):
    profiles = records(spark, [(1, "u", "A"), (2, "u", None), (4, "u", "B"), (6, None, "Z")])
    buys = records(spark, [(3, "u", "x"), (5, "u", "y"), (7, None, "z"), (8, "u", None)], 1)
    rows = {r.offset: r.value for r in purchases.enrich_asof(buys, profiles).collect()}
    assert rows == {3: "Purchase=x,UserInfo=null", 5: "Purchase=y,UserInfo=[B]"}
    table = purchases.current_profiles(profiles).collect()
    assert [(r.key, r.value, r.offset) for r in table] == [("u", "B", 4)]


def test_current_profiles_upsert_applies_deletes(spark, data_root):
    df = purchases.read_topic(spark, f"{data_root}/sf0.001", "user_profiles")
    full = sorted(tuple(r) for r in purchases.current_profiles(df).collect())
    assert sorted(tuple(r) for r in purchases.current_profiles_upsert(df).collect()) == full


def test_purchase_counts_sum_to_left_rows(spark, data_root):
    base = f"{data_root}/sf0.001"
    counts = purchases.run_purchase_count_by_user(spark, base)
    total = counts.agg({"purchases": "sum"}).first()[0]
    assert total == purchases.run_purchase_enrichment_asof_left(spark, base).count()


def _replay(profile_rows, purchase_rows):
    """Brute force: walk the merged log in order, keeping the current profiles."""
    merged = [(ts, 0, p, o, k, v) for p, o, ts, k, v in profile_rows]
    merged += [(ts, 1, p, o, k, v) for p, o, ts, k, v in purchase_rows]
    current, out = {}, {}
    for ts, side, p, o, k, v in sorted(set(merged), key=lambda r: r[:4]):
        if side == 0:
            if k is not None:
                current[k] = v
        elif k is not None and v is not None:
            prof = current.get(k)
            text = f"Purchase={v},UserInfo=[{prof}]" if prof is not None else f"Purchase={v},UserInfo=null"
            out[(p, o)] = text
    return out


def test_asof_matches_a_replay_of_generated_logs(spark):
    import random

    from tablelog.sources.records import RECORD_SCHEMA
    from tests.conftest import ts_at

    rng = random.Random(7)
    users = ["a", "b", "B", None]
    profile_rows, purchase_rows = [], []
    for i in range(300):
        ts = ts_at(rng.randrange(40))  # many equal timestamps across both logs
        if rng.random() < 0.4:
            value = rng.choice([None, f"P{i}"])
            profile_rows.append((rng.randrange(2), i, ts, rng.choice(users), value))
        else:
            purchase_rows.append((rng.randrange(2), i, ts, rng.choice(users), rng.choice([None, f"x{i}"])))
    profile_rows += profile_rows[:10]  # repeated records
    purchase_rows += purchase_rows[:10]
    profiles = spark.createDataFrame(profile_rows, RECORD_SCHEMA)
    buys = spark.createDataFrame(purchase_rows, RECORD_SCHEMA)
    got = {(r.partition, r.offset): r.value for r in purchases.enrich_asof(buys, profiles).collect()}
    assert got == _replay(profile_rows, purchase_rows)
