"""Batch jobs that write their tables, and the resumable landing of dumps."""

from __future__ import annotations

import shutil

from tablelog.plans import bank, colors, purchases, topics
from tablelog.sources.records import read_topic
from tests.compare import frames_equal


def _same(got, want):
    ok, diff = frames_equal(got.toPandas(), want.toPandas())
    assert ok, diff


def test_bank_job_writes_all_outputs(spark, data_root, tmp_path):
    records = read_topic(spark, f"{data_root}/sf0.001", "bank_transactions")
    out = str(tmp_path / "bank")
    bank.write_bank_balance(records, out)
    _same(spark.read.parquet(f"{out}/balances"), bank.bank_balance(records))
    typed = spark.read.parquet(f"{out}/transactions").count()
    rejects = spark.read.parquet(f"{out}/rejects").count()
    ids = records.select("partition", "offset").distinct().count()
    assert typed + rejects == ids
    exported = spark.read.json(f"{out}/export")
    assert exported.count() == bank.bank_balance(records).count()


def test_color_job_counts_from_the_staged_log(spark, data_root, tmp_path):
    records = read_topic(spark, f"{data_root}/sf0.001", "color_votes")
    out = str(tmp_path / "colors")
    colors.write_favorite_colors(records, out)
    _same(spark.read.parquet(f"{out}/color_counts"), colors.favorite_color_counts(records))
    staged = spark.read.parquet(f"{out}/user_color_stage").count()
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert staged + rejects == records.select("partition", "offset").distinct().count()


def test_enrichment_job_writes_both_outputs(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    buys, profiles = read_topic(spark, base, "user_purchases"), read_topic(spark, base, "user_profiles")
    out = str(tmp_path / "enriched")
    purchases.write_enrichment(buys, profiles, out)
    _same(spark.read.parquet(f"{out}/enriched_left"), purchases.enrich_asof(buys, profiles))
    _same(spark.read.parquet(f"{out}/enriched_inner"),
          purchases.enrich_asof(buys, profiles, inner=True))


def test_landing_is_exactly_once_across_reruns(spark, data_root, tmp_path):
    source = tmp_path / "dumps"
    source.mkdir()
    for topic in ("text_lines", "color_votes"):
        shutil.copy(f"{data_root}/sf0.001/{topic}.parquet", source / f"{topic}.parquet")
    table, checkpoint = str(tmp_path / "landed"), str(tmp_path / "checkpoint")
    topics.land_topics(spark, str(source), table, checkpoint).awaitTermination()
    for topic in ("bank_transactions", "user_profiles", "user_purchases"):
        shutil.copy(f"{data_root}/sf0.001/{topic}.parquet", source / f"{topic}.parquet")
    topics.land_topics(spark, str(source), table, checkpoint).awaitTermination()
    topics.land_topics(spark, str(source), table, checkpoint).awaitTermination()
    landed = spark.read.parquet(table).select(*topics.LANDING_COLUMNS)
    _same(landed, topics.run_topic_records(spark, f"{data_root}/sf0.001"))
