"""Balances: JSON ingest, coercion, rejects, history and merges."""

from __future__ import annotations

import json

import pytest

from tablelog.plans import bank
from tablelog.sources.records import RECORD_SCHEMA
from tests.conftest import records, ts_at


def tx(name, amount, time):
    return json.dumps({"name": name, "amount": amount, "time": time}, separators=(",", ":"))


BALANCE_ROWS = [
    (1, "Ona", tx("Ona", 10, "2024-01-01T00:00:01Z")),
    (2, "Bram", tx("Bram", 0, "2024-01-01T00:00:02.120Z")),
    (3, "Ona", tx("Ona", 99, "2024-01-01T00:00:05.123999Z")),
    (4, "Ona", tx("Ona", 5, "2024-01-01T00:00:03Z")),
    (5, "Ilse", tx("Ilse", -7, "1969-12-31T23:59:59Z")),
]

EXPECTED_HISTORY = {
    1: '{"count":1,"balance":10,"time":"2024-01-01T00:00:01Z"}',
    2: '{"count":1,"balance":0,"time":"2024-01-01T00:00:02.120Z"}',
    3: '{"count":2,"balance":109,"time":"2024-01-01T00:00:05.123Z"}',
    4: '{"count":3,"balance":114,"time":"2024-01-01T00:00:05.123Z"}',
    5: '{"count":1,"balance":-7,"time":"1970-01-01T00:00:00Z"}',
}


def test_history_values(spark):
    hist = bank.bank_balance_history(records(spark, BALANCE_ROWS)).collect()
    assert {r.offset: r.value for r in hist} == EXPECTED_HISTORY


def test_balance_is_last_history_row(spark):
    rows = {r.key: r.value for r in bank.bank_balance(records(spark, BALANCE_ROWS)).collect()}
    assert rows == {
        "Ona": EXPECTED_HISTORY[4],
        "Bram": EXPECTED_HISTORY[2],
        "Ilse": EXPECTED_HISTORY[5],
    }


# Made-up transaction values exercising each amount coercion.
AMOUNTS = [
    ('{"amount":7.9,"time":"2024-01-01T00:00:00Z"}', 7),
    ('{"amount":-7.9,"time":"2024-01-01T00:00:00Z"}', -7),
    ('{"amount":"7","time":"2024-01-01T00:00:00Z"}', 7),
    ('{"amount":"7.9","time":"2024-01-01T00:00:00Z"}', 7),
    ('{"amount":true,"time":"2024-01-01T00:00:00Z"}', 1),
    ('{"amount":false,"time":"2024-01-01T00:00:00Z"}', 0),
    ('{"amount":"x","time":"2024-01-01T00:00:00Z"}', 0),
    ('{"amount":null,"time":"2024-01-01T00:00:00Z"}', 0),
    ('{"time":"2024-01-01T00:00:00Z","memo":"long text","amount":4200}', 4200),
]


@pytest.mark.parametrize("value,amount", AMOUNTS)
def test_amount_coercion(spark, value, amount):
    typed = bank.transactions_typed(records(spark, [(1, "k", value)])).collect()
    assert [r.amount for r in typed] == [amount]


# Made-up broken records, each with the first reason that applies.
REJECTS = [
    (None, '{"amount":1,"time":"2024-01-01T00:00:00Z"}', "null key"),
    ("k", None, "null value"),
    ("k", '{"amount":1,"time":"2024-01-01T0', "not a JSON object"),
    ("k", "[1,2]", "not a JSON object"),
    ("k", '{"amount":1} trailing', "not a JSON object"),
    ("k", '{"time":"2024-01-01T00:00:00Z"}', "missing amount"),
    ("k", '{"amount":1}', "missing time"),
    ("k", '{"amount":1,"time":"nope"}', "bad time"),
    ("k", '{"amount":1,"time":"2024-01-01"}', "bad time"),
    ("k", '{"amount":1,"time":null}', "bad time"),
    ("k", '{"amount":1,"time":"2024-02-30T00:00:00Z"}', "bad time"),
    ("k", '{"amount":1,"time":5}', "bad time"),
]


@pytest.mark.parametrize("key,value,reason", REJECTS)
def test_reject_reasons(spark, key, value, reason):
    df = records(spark, [(1, key, value)])
    assert [r.reason for r in bank.transaction_rejects(df).collect()] == [reason]
    assert bank.transactions_typed(df).count() == 0


def test_time_truncates_to_milliseconds(spark):
    value = '{"amount":1,"time":"1969-12-31T23:59:59.9999Z"}'
    row = bank.transactions_typed(records(spark, [(1, "k", value)])).first()
    assert row.time.isoformat().startswith("1969-12-31T23:59:59.999")


def test_repeated_records_count_once(spark):
    rows = BALANCE_ROWS + [BALANCE_ROWS[0], BALANCE_ROWS[2]]
    df = records(spark, rows)
    assert {r.key: r["count"] for r in bank.bank_balance(df).collect()}["Ona"] == 3
    assert bank.bank_balance_history(df).count() == 5


def test_upsert_equals_full_balance(spark, data_root):
    df = bank.read_topic(spark, f"{data_root}/sf0.001", "bank_transactions")
    full = sorted(tuple(r) for r in bank.bank_balance(df).collect())
    assert sorted(tuple(r) for r in bank.bank_balance_upsert(df).collect()) == full


def test_time_text_does_not_depend_on_session_zone(spark):
    df = records(spark, BALANCE_ROWS)
    utc = {r.offset: r.value for r in bank.bank_balance_history(df).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = {r.offset: r.value for r in bank.bank_balance_history(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc == EXPECTED_HISTORY


def _replay_balances(rows):
    """Brute force: parse and fold valid transactions in log order per key."""
    import datetime as dt
    import math
    import re

    shape = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    state, out = {}, {}
    for p, o, ts, key, value in sorted(set(rows), key=lambda r: (r[2], r[0], r[1])):
        try:
            obj = json.loads(value) if value is not None else None
        except ValueError:
            continue
        if key is None or not isinstance(obj, dict) or "amount" not in obj or "time" not in obj:
            continue
        t = obj["time"]
        if not isinstance(t, str) or not shape.fullmatch(t):
            continue
        try:
            when = dt.datetime.fromisoformat(t[:19] + "+00:00")
        except ValueError:
            continue
        fraction = t[20:-1] if len(t) > 20 else ""
        ms = int((when - epoch).total_seconds()) * 1000 + int((fraction + "000")[:3])
        a = obj["amount"]
        if isinstance(a, bool):
            amount = int(a)
        elif isinstance(a, (int, float)):
            amount = int(a)
        elif isinstance(a, str):
            try:
                f = float(a)
                amount = int(f) if math.isfinite(f) else 0
            except ValueError:
                amount = 0
        else:
            amount = 0
        c, b, m = state.get(key, (0, 0, 0))
        state[key] = (c + 1, b + amount, max(m, ms))
        c, b, m = state[key]
        text = (epoch + dt.timedelta(milliseconds=m)).strftime("%Y-%m-%dT%H:%M:%S")
        text += "Z" if m % 1000 == 0 else f".{m % 1000:03d}Z"
        out[(p, o)] = json.dumps({"count": c, "balance": b, "time": text}, separators=(",", ":"))
    return out


def test_history_matches_a_replay_of_generated_transactions(spark):
    import random

    rng = random.Random(5)
    # Made-up transaction values, including broken and odd ones.
    amounts = [5, -3, 7.9, "12", "4.5", True, False, None, "x", 1000]
    times = ["2026-03-02T10:00:00Z", "2026-03-01T09:59:59.5Z", "1969-12-31T23:59:59.999Z",
             "2026-03-03T00:00:00.123456789Z", "2026-03-02", "nope", "2026-02-30T00:00:00Z"]
    rows = []
    for i in range(250):
        body = {"name": "n", "amount": rng.choice(amounts), "time": rng.choice(times)}
        if rng.random() < 0.05:
            body.pop("amount")
        value = json.dumps(body)
        if rng.random() < 0.03:
            value = value[:10]
        rows.append((rng.randrange(3), i, ts_at(rng.randrange(40)), rng.choice(["K", "k", "Z", None]),
                     value))
    rows += rows[:12]  # repeated records
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {(r.partition, r.offset): r.value for r in bank.bank_balance_history(df).collect()}
    assert got == _replay_balances(rows)


@pytest.mark.parametrize(
    "text",
    [
        '{"amount":1,"time":"T"} {"amount":2}',
        '{"amount":1,"time":"T"}}',
        '{"amount":1,"time":"T"},"end":0}',
        '{"amount":1,"time":"T"},"x":1',
        '{"amount":1,"time":"T"},{"amount":2}',
        '{"amount":1,"time":"T"},',
        '{"amount":1,"time":"T"}]',
        '{"amount":1,"time":"T"},7],[8',
        '1,"v":{"amount":1,"time":"T"}',
        '1,{"amount":1,"time":"T"}',
        '[{"amount":1,"time":"T"}]',
    ],
)
def test_text_after_an_object_is_rejected(spark, text):
    # Made-up values with something behind the first object.
    text = text.replace("T", "2024-01-01T00:00:00Z", 1)
    rows = bank.transaction_rejects(records(spark, [(1, "a", text)])).collect()
    assert [r.reason for r in rows] == ["not a JSON object"]


def test_the_last_of_repeated_fields_counts(spark):
    text = '{"amount":1,"time":"2024-01-01T00:00:00Z","amount":5}'
    assert bank.transactions_typed(records(spark, [(1, "a", text)])).first().amount == 5


@pytest.mark.parametrize(
    "text, amount", [("7d", 0), ("0x10p0", 0), ("9007199254740993.5", 9007199254740993), (" 1e3 ", 1000)]
)
def test_only_decimal_numbers_count_as_text_amounts(spark, text, amount):
    value = json.dumps({"amount": text, "time": "2024-01-01T00:00:00Z"})
    assert bank.transactions_typed(records(spark, [(1, "a", value)])).first().amount == amount


def test_times_do_not_follow_the_session_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for time in ("2026-11-01T05:30:00Z", "2026-11-01T06:30:00Z"):
            row = bank.bank_balance(records(spark, [(1, "a", tx("a", 1, time))])).first()
            assert row.time == time
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_balances_merge_copies_before_the_first_shuffle(spark):
    plan = bank.bank_balance(records(spark, BALANCE_ROWS))._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "HashAggregate" in below and "parse_json" not in below
