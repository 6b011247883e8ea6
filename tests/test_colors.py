"""Favorite colors: vote parsing, retraction, zero rows and the count history."""

from __future__ import annotations

from tablelog.plans import colors
from tests.conftest import records

VOTES = [
    (1, None, "Ann,Blue"),
    (2, None, "ben,green"),
    (3, None, "ann,RED"),
    (4, None, "cy,red"),
    (5, None, "nocomma"),
    (6, None, "ben,yellow"),
    (7, None, "cy,red"),
    (8, None, "dee, red"),
    (9, None, "eve,green,extra"),
    (10, None, ",green"),
    (11, None, "fay,"),
]

EXPECTED_CHANGELOG = [
    (1, "blue", 1),
    (2, "green", 1),
    (3, "blue", 0),
    (3, "red", 1),
    (4, "red", 2),
    (7, "red", 2),
    (9, "green", 2),
    (10, "green", 3),
]


def test_final_counts_keep_zero_rows(spark):
    counts = colors.favorite_color_counts(records(spark, VOTES)).collect()
    assert sorted((r.color, r["count"]) for r in counts) == [("blue", 0), ("green", 3), ("red", 2)]


def test_changelog_per_vote(spark):
    rows = colors.favorite_color_changelog(records(spark, VOTES)).collect()
    assert sorted((r.offset, r.color, r["count"]) for r in rows) == EXPECTED_CHANGELOG


def test_deltas(spark):
    rows = colors.color_vote_deltas(records(spark, VOTES)).collect()
    got = sorted((r.offset, r.color, r.delta) for r in rows)
    assert got == sorted(
        [
            (1, "blue", 1),
            (2, "green", 1),
            (3, "red", 1),
            (3, "blue", -1),
            (4, "red", 1),
            (7, "red", 1),
            (7, "red", -1),
            (9, "green", 1),
            (10, "green", 1),
        ]
    )


def test_rejects_and_stage_cover_all_records(spark):
    df = records(spark, VOTES + [(12, None, None), (13, None, ","), (14, None, "İpek,Green")])
    rejects = {r.offset: r.reason for r in colors.color_vote_rejects(df).collect()}
    assert rejects == {
        5: "no comma",
        6: "color not allowed",
        8: "color not allowed",
        11: "empty color",
        12: "null value",
        13: "empty color",
    }
    stage = {r.offset: (r.user, r.color) for r in colors.user_color_stage(df).collect()}
    assert stage[1] == ("ann", "blue")
    assert stage[10] == ("", "green")
    assert stage[14] == ("i̇pek", "green")
    assert set(stage) | set(rejects) == set(range(1, 15))


def test_current_user_colors(spark):
    current = colors.current_user_colors(colors.valid_votes(records(spark, VOTES))).collect()
    assert sorted((r.user, r.color, r.offset) for r in current) == [
        ("", "green", 10),
        ("ann", "red", 3),
        ("ben", "green", 2),
        ("cy", "red", 7),
        ("eve", "green", 9),
    ]


def test_upsert_and_as_of(spark, data_root):
    df = colors.read_topic(spark, f"{data_root}/sf0.001", "color_votes")
    full = sorted(tuple(r) for r in colors.favorite_color_counts(df).collect())
    assert sorted(tuple(r) for r in colors.favorite_color_upsert(df).collect()) == full
    counts = colors.favorite_color_counts_as_of(df).collect()
    assert all(r["count"] >= 0 for r in counts)


def test_changelog_last_row_per_color_equals_counts(spark, data_root):
    df = colors.read_topic(spark, f"{data_root}/sf0.001", "color_votes")
    hist = colors.favorite_color_changelog(df).toPandas()
    order = colors.user_color_stage(df).select("partition", "offset", "ts").toPandas()
    hist = hist.merge(order, on=["partition", "offset"]).sort_values(["ts", "partition", "offset"])
    last = hist.groupby("color")["count"].last().to_dict()
    counts = {r.color: r["count"] for r in colors.favorite_color_counts(df).collect()}
    assert last == counts
    assert (hist["count"] >= 0).all()


def _replay_votes(rows):
    """Brute force: apply votes in log order, record each count change."""
    current, counts, history = {}, {}, []
    for p, o, ts, _key, value in sorted(set(rows), key=lambda r: (r[2], r[0], r[1])):
        if value is None or "," not in value:
            continue
        user, color = value.split(",")[0].lower(), (value.split(",") + [""])[1].lower()
        if color not in ("red", "blue", "green"):
            continue
        old = current.get(user)
        current[user] = color
        if old == color:
            history.append((p, o, color, counts[color]))
            continue
        if old is not None:
            counts[old] -= 1
            history.append((p, o, old, counts[old]))
        counts[color] = counts.get(color, 0) + 1
        history.append((p, o, color, counts[color]))
    return sorted(history), counts


def test_changelog_matches_a_replay_of_generated_votes(spark):
    import random

    from tablelog.sources.records import RECORD_SCHEMA
    from tests.conftest import ts_at

    rng = random.Random(11)
    # Made-up votes: a few users, mixed case, invalid and empty parts.
    values = ["ann,red", "ANN,Blue", "bo,green", "Bo,GREEN", "cy,red,x", ",blue", "dee,", "nocomma",
              "eve,yellow", None, "ann,green", "cy,Blue"]
    rows = [(rng.randrange(3), i, ts_at(rng.randrange(30)), None, rng.choice(values))
            for i in range(200)]
    rows += rows[:15]  # repeated records
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    want_history, want_counts = _replay_votes(rows)
    got = sorted(tuple(r) for r in colors.favorite_color_changelog(df).collect())
    assert got == want_history
    counts = {r.color: r["count"] for r in colors.favorite_color_counts(df).collect()}
    assert counts == want_counts
