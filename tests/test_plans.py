"""Physical plan properties the jobs rely on to scale."""

from __future__ import annotations

import pytest

from tablelog.plans import bank, colors, purchases, topics, words

BATCH_QUERIES = [
    words.run_word_count,
    words.run_word_count_history,
    bank.run_bank_balance,
    bank.run_bank_balance_history,
    colors.run_favorite_color_counts,
    colors.run_favorite_color_changelog,
    purchases.run_purchase_enrichment_asof_left,
    purchases.run_purchase_enrichment_snapshot_left,
    topics.run_topic_offset_audit,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_batch_plans_stay_in_the_jvm(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for node in ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "SinglePartition"):
        assert node not in plan


@pytest.mark.parametrize(
    "query",
    [words.run_word_count_as_of, bank.run_bank_balance_as_of, purchases.run_current_profiles_as_of],
    ids=lambda q: q.__name__,
)
def test_cutoff_reaches_the_scan(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ts), LessThan(ts," in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(purchases.run_purchase_count_by_user(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<partition:int,offset:bigint,key:string,value:string>" in plan
