"""Results do not depend on how the input is split, ordered or repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelog.plans import bank, colors, purchases, words
from tablelog.sources.records import read_topic
from tests.compare import frames_equal


def _shuffled(df, seed):
    """The same records, in another order and split, with some rows repeated."""
    copies = df.sample(fraction=0.2, seed=seed)
    return df.unionByName(copies).repartition(7, F.rand(seed))


CASES = [
    ("text_lines", words.word_count),
    ("text_lines", words.word_count_history),
    ("bank_transactions", bank.bank_balance),
    ("bank_transactions", bank.bank_balance_history),
    ("color_votes", colors.favorite_color_counts),
    ("color_votes", colors.favorite_color_changelog),
    ("color_votes", colors.color_vote_deltas),
    ("user_profiles", purchases.current_profiles),
]


@pytest.mark.parametrize("topic,query", CASES, ids=[q.__name__ for _, q in CASES])
def test_result_ignores_input_order_split_and_repeats(spark, data_root, topic, query):
    df = read_topic(spark, f"{data_root}/sf0.001", topic)
    ok, diff = frames_equal(query(_shuffled(df, 3)).toPandas(), query(df).toPandas())
    assert ok, diff


def test_enrichment_ignores_input_order(spark, data_root):
    base = f"{data_root}/sf0.001"
    buys, profiles = read_topic(spark, base, "user_purchases"), read_topic(spark, base, "user_profiles")
    got = purchases.enrich_asof(_shuffled(buys, 5), _shuffled(profiles, 6)).toPandas()
    ok, diff = frames_equal(got, purchases.enrich_asof(buys, profiles).toPandas())
    assert ok, diff


def test_color_counts_sum_to_users_and_never_go_negative(spark, data_root):
    votes = read_topic(spark, f"{data_root}/sf0.01", "color_votes")
    counts = colors.favorite_color_counts(votes).collect()
    users = colors.current_user_colors(colors.valid_votes(votes)).count()
    assert sum(r["count"] for r in counts) == users
    assert colors.favorite_color_changelog(votes).where(F.col("count") < 0).count() == 0


def _pile_of_copies(df, seed):
    """A third of the rows are copies of one record, the rest reshuffled."""
    n = df.count()
    one = df.orderBy(F.rand(seed)).limit(1)
    copies = one.select("*", F.explode(F.array_repeat(F.lit(0), n // 2)).alias("_copy"))
    copies = copies.drop("_copy")
    return df.unionByName(copies).repartition(5, F.rand(seed))


@pytest.mark.parametrize("topic,query", CASES, ids=[q.__name__ for _, q in CASES])
def test_result_ignores_a_pile_of_copies(spark, data_root, topic, query):
    df = read_topic(spark, f"{data_root}/sf0.001", topic)
    ok, diff = frames_equal(query(_pile_of_copies(df, 9)).toPandas(), query(df).toPandas())
    assert ok, diff
