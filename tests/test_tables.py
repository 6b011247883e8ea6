"""Tables merged batch by batch: equal to the full job, unchanged by reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelog.plans import bank, colors, purchases, words
from tablelog.sources.records import read_topic
from tests.compare import frames_equal

CUT = "2026-03-16T00:00:00Z"


def _same(got, want):
    ok, diff = frames_equal(got.toPandas(), want.toPandas())
    assert ok, diff


def _halves(df):
    cut = F.to_timestamp(F.lit(CUT))
    return df.where(F.col("ts") < cut), df.where(F.col("ts") >= cut)


def test_word_count_table(spark, data_root, tmp_path):
    lines = read_topic(spark, f"{data_root}/sf0.001", "text_lines")
    table = str(tmp_path / "t")
    for batch_id, part in enumerate(_halves(lines)):
        words.write_count_batch(part, table, batch_id)
    words.write_count_batch(_halves(lines)[1], table, 1)
    _same(words.read_count_table(spark, table), words.word_count(lines))


def test_balance_table(spark, data_root, tmp_path):
    records = read_topic(spark, f"{data_root}/sf0.001", "bank_transactions")
    table = str(tmp_path / "t")
    for batch_id, part in enumerate(_halves(records)):
        bank.write_balance_batch(part, table, batch_id)
    bank.write_balance_batch(_halves(records)[1], table, 1)
    _same(bank.read_balance_table(spark, table), bank.bank_balance(records))


def test_profile_table(spark, data_root, tmp_path):
    profiles = read_topic(spark, f"{data_root}/sf0.001", "user_profiles")
    table = str(tmp_path / "t")
    for batch_id, part in enumerate(_halves(profiles)):
        purchases.write_profile_batch(part, table, batch_id)
    purchases.write_profile_batch(_halves(profiles)[1], table, 1)
    _same(purchases.read_profile_table(spark, table), purchases.current_profiles(profiles))


def test_color_tables(spark, data_root, tmp_path):
    votes = read_topic(spark, f"{data_root}/sf0.001", "color_votes")
    table = str(tmp_path / "t")
    for batch_id, part in enumerate(_halves(votes)):
        colors.write_vote_batch(part, table, batch_id)
    colors.write_vote_batch(_halves(votes)[1], table, 1)
    users, counts = colors.read_color_tables(spark, table)
    _same(counts, colors.favorite_color_counts(votes))
    _same(users, colors.current_user_colors(colors.valid_votes(votes)))


def test_snapshot_job(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    buys, profiles = read_topic(spark, base, "user_purchases"), read_topic(spark, base, "user_profiles")
    out = str(tmp_path / "out")
    purchases.write_snapshot_enrichment(buys, profiles, out)
    _same(spark.read.parquet(f"{out}/enriched_left"), purchases.enrich_snapshot_left(buys, profiles))
    _same(spark.read.parquet(f"{out}/enriched_inner"),
          purchases.enrich_snapshot_inner(buys, profiles))
