"""Word count: tokenizer rules, per-record history and the batch job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelog.functions.text import line_tokens
from tablelog.plans import words
from tests.conftest import records

TOKEN_CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\nb \n", ["a\nb", "\n"]),
    ("Tab\there", ["tab\there"]),
    ("İstanbul", ["i̇stanbul"]),
    ("ΟΔΟΣ ΟΔΟΣ.", ["οδος", "οδος."]),
    ("ΣΟΦΑΛΟΣ's ΟΔΟΣ.Α", ["σοφαλοσ's", "οδοσ.α"]),
    ("Straße STRASSE", ["straße", "strasse"]),
    ("café café", ["café", "café"]),
]


@pytest.mark.parametrize("value,expected", TOKEN_CASES)
def test_tokenizer(spark, value, expected):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(line_tokens(F.col("value")).alias("t")).first().t == expected


def test_null_line_has_no_tokens_and_is_rejected(spark):
    lines = records(spark, [(1, None, None), (2, None, "x y")])
    assert words.line_tokens(lines).count() == 2
    rejects = words.text_line_rejects(lines).collect()
    assert [(r.offset, r.reason) for r in rejects] == [(1, "null value")]


def test_counts_carry_over_between_lines(spark):
    lines = records(spark, [(1, None, "testing Kafka Streams"), (2, None, "testing Kafka again")])
    history = words.word_count_history(lines).orderBy("offset", "position").collect()
    assert [(r.word, r["count"]) for r in history] == [
        ("testing", 1),
        ("kafka", 1),
        ("streams", 1),
        ("testing", 2),
        ("kafka", 2),
        ("again", 1),
    ]
    counts = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {"testing": 2, "kafka": 2, "streams": 1, "again": 1}


def test_three_spellings_count_one_two_three(spark):
    lines = records(spark, [(1, None, "KAFKA kafka Kafka")])
    history = words.word_count_history(lines).orderBy("position").collect()
    assert [(r.word, r["count"]) for r in history] == [("kafka", 1), ("kafka", 2), ("kafka", 3)]


def test_repeated_records_count_once(spark):
    rows = [(1, None, "a b a"), (1, None, "a b a"), (2, None, "b")]
    lines = records(spark, rows)
    counts = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert counts == {"a": 2, "b": 2}
    history = words.word_count_history(lines)
    assert history.count() == 4
    assert words.line_tokens(lines).count() == 4


def test_upsert_and_as_of_agree_with_full_count(spark, data_root):
    lines = words.read_topic(spark, f"{data_root}/sf0.001", "text_lines")
    full = {r.word: r["count"] for r in words.word_count(lines).collect()}
    merged = {r.word: r["count"] for r in words.word_count_upsert(lines).collect()}
    assert merged == full
    history = words.word_count_history(lines)
    before = lines.where(F.col("ts") < F.to_timestamp(F.lit(words.DEFAULT_CUTOFF)))
    keep = before.select("partition", "offset").distinct()
    last = history.join(keep, ["partition", "offset"]).groupBy("word").agg(F.max("count"))
    as_of = {r.word: r["count"] for r in words.word_count_as_of(lines).collect()}
    assert {r[0]: r[1] for r in last.collect()} == as_of


def test_write_job_writes_counts_and_rejects(spark, tmp_path):
    lines = records(spark, [(1, None, "x y x"), (2, None, None)])
    words.write_word_count(lines, str(tmp_path))
    counts = spark.read.parquet(str(tmp_path / "word_count"))
    assert sorted((r.word, r["count"]) for r in counts.collect()) == [("x", 2), ("y", 1)]
    assert spark.read.parquet(str(tmp_path / "text_line_rejects")).count() == 1


def _split_like_java(text: str) -> list[str]:
    """Brute-force tokens: Python's full lowercase, split at spaces,
    trailing empty pieces dropped, a line of spaces only has none."""
    pieces = text.lower().split(" ")
    while pieces and pieces[-1] == "" and len(pieces) > 1:
        pieces.pop()
    if text != "" and set(text) == {" "}:
        return []
    return pieces


def test_tokenizer_matches_brute_force_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list(" \t\nabcXYZ.,'ΣσςİıßẞÉé́中😀"))
    samples = []

    @settings(max_examples=300, database=None)
    @given(st.text(alphabet, max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in samples], "value string")
    got = [r.t for r in df.select(line_tokens(F.col("value")).alias("t")).collect()]
    assert got == [_split_like_java(t) for t in samples]
